"""Small input tables with nulls, duplicates, ties, boundary values and one hot key each.

All rows, including the malformed CSV lines, are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime
from random import Random

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

NAMES = [
    "Vorlan Ketheby",
    "vorlan  ketheby ",
    "Zo\N{LATIN SMALL LETTER E WITH DIAERESIS} Arn",
    "Zoe\N{COMBINING DIAERESIS}\N{NO-BREAK SPACE}Arn",
    'Bo "Jet" Ley, Jr.',
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}ed",
    "\N{MATHEMATICAL BOLD CAPITAL A}be",
    "",
    None,
]
TITLES = [
    "Plain",
    "",
    "NULL",
    ' a,"b" ',
    "two\nlines\r\n",
    "back\\slash\\",
    "x" * 3000,
    None,
]
RATINGS = [1.0, 5.9, 6.0, 6.1, 7.0, 7.5, 7.9, 8.0, 8.1, 10.0, None, None]
VOTES = [0, -5, 7, 7, 120, INT_MAX, INT_MIN, None]
YEARS = [
    1969,
    1970,
    1970,
    1971,
    1990,
    2014,
    2016,
    2017,
    2018,
    2019,
    2020,
    2021,
    2021,
    2022,
    None,
]
SEASONS = [
    1995,
    1996,
    1997,
    1998,
    2005,
    2015,
    2016,
    2017,
    2018,
    2019,
    2020,
    2021,
    2022,
    2023,
    None,
]
TEAMS = [1, 1, 1, 2, 3, -4, None]
DAYS = [
    date(1997, 1, 5),
    date(2020, 1, 1),
    date(2020, 3, 30),
    date(2020, 3, 31),
    date(2022, 2, 2),
]
LOAD_TIMESTAMPS = [
    datetime(1971, 3, 1),
    datetime(2020, 2, 29, 12),
    datetime(2021, 12, 31, 23, 59, 59, 999_999),
    datetime(2022, 1, 1),
    datetime(2023, 6, 1),
]

INTEGER_TEXTS = ["1", "2", " 3 ", '"4"', "-0", "007", "900"] * 8
INTEGER_TEXTS += [
    "",
    '""',
    " ",
    "+1",
    "1.0",
    "1e3",
    "one",
    "\t5",
    "2147483648",
    "9" * 20,
]
DATE_TEXTS = ["2023-11-05", " 2024-02-29 ", '"2023-12-01"'] * 4
DATE_TEXTS += ["", "2023-02-29", "2023-1-5", "2023-11-05T10"]
FLAG_TEXTS = [
    "true",
    "T",
    " Yes ",
    "y",
    "1",
    "FALSE",
    "f",
    '"no"',
    "N",
    "0",
    "",
    " ",
    "maybe",
    "2",
]
NAME_TEXTS = ["Ann", " Ann ", '"Ley, Jr."', '"Bo ""Jet"""', "a\\", '""""', '""', ""] * 2
NAME_TEXTS += ['"open', 'in"side', '"closed"early', ' "late"']
FEED_FIELDS = {
    "games": [INTEGER_TEXTS, DATE_TEXTS, *[INTEGER_TEXTS] * 4],
    "game_details": [INTEGER_TEXTS, *[INTEGER_TEXTS, NAME_TEXTS] * 2, INTEGER_TEXTS],
    "players": [NAME_TEXTS, INTEGER_TEXTS, FLAG_TEXTS],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, with values in schema column order."""
    random = Random(seed)

    def sample_rows(count: int, *columns: list) -> list[tuple]:
        return [tuple(map(random.choice, columns)) for _ in range(count)]

    def add_row_ids(rows: list[tuple]) -> list[tuple]:
        return [(row_id, *row) for row_id, row in enumerate(rows)]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = (
            rows + random.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 8)
        )
        return random.sample(all_rows, len(all_rows))

    def generate_csv_lines(feed: str) -> list[tuple]:
        records = [",".join(fields) for fields in sample_rows(80, *FEED_FIELDS[feed])]
        lines = [
            "a,header",
            *records,
            records[0],
            f"{records[1]},",
            "1,2",
            "a,header",
            "",
            None,
        ]
        return [
            (feed, f"{feed}.csv", number, line) for number, line in enumerate(lines, 1)
        ]

    actors = [*["hot"] * 20, *[f"a{number}" for number in range(40)], "", None]
    films = [*[f"f{number}" for number in range(150)], "", *[None] * 10]
    players = [*[7] * 12, *range(-2, 20), None]
    names = [*NAMES, *[f"Player {number}" for number in range(15)]]
    points = [11, 12, 25, 40, 11, 10, 0, -3, INT_MAX, None]
    counts = [0, 3, 30, 48, 60, None]
    ops = ["upsert"] * 5 + ["delete", "delete", "UPSERT", "", None]
    cdc_keys = ["hot", "hot", "a1", "a2", "new", None], ["f1", "f1", "f2", "f3", None]
    cdc_times = [datetime(2024, 1, 1, microsecond=micros) for micros in range(60)]
    prices = [
        400_000.0,
        400_000.004,
        400_000.01,
        350_000.0,
        300_000.01,
        5.0,
        -1.0,
        None,
    ]
    order_times = [*[datetime(year, 12, 31, 23) for year in range(1994, 2003)], None]
    event_times = [*[datetime(2024, 2, day, day % 24) for day in range(1, 30)], None]

    cdc_rows = sample_rows(
        250,
        cdc_times,
        ops,
        NAMES,
        cdc_keys[0],
        TITLES,
        [2000, None],
        VOTES,
        cdc_keys[1],
        [7.5, None],
    )
    box_scores = sample_rows(
        900,
        list(range(5, 170)),
        *(TEAMS, ["Ayr", "AYR ", None], players, [*[NAMES[0]] * 3, *NAMES]),
        *(points, counts, counts, counts, [None, "rested"], LOAD_TIMESTAMPS),
    )
    contracts = sample_rows(
        90,
        players[:-1],
        NAMES,
        ["guard", "Guard", None],
        ["rookie", "", None],
        SEASONS,
        SEASONS,
    )
    return {
        "actor_films": add_duplicates(
            sample_rows(
                260,
                NAMES,
                actors,
                TITLES,
                YEARS,
                VOTES,
                films,
                RATINGS,
                LOAD_TIMESTAMPS,
            )
        ),
        "actor_film_changes": add_duplicates(add_row_ids(cdc_rows)),
        "teams": [
            (1, "Owls", "Ayr"),
            (2, None, None),
            (-4, "Owls", "Bel"),
            (9, "Idle", "Cor"),
        ],
        "games": add_duplicates(
            add_row_ids(
                sample_rows(
                    160, [*DAYS, None], SEASONS, TEAMS, TEAMS, [1, 1, 1, 0, 0, 2, None]
                )
            )
        ),
        "game_details": add_duplicates(box_scores),
        "players": add_duplicates(
            sample_rows(
                260,
                names,
                SEASONS,
                [True, True, False, None],
                [1980, 1999, INT_MIN, None],
            )
        ),
        "player_seasons": add_duplicates(
            sample_rows(150, players[:-1], names[:15], TEAMS, SEASONS)
        ),
        "players_scd": add_duplicates(
            [*contracts, (3, None, "center", "trial", 2000, 9999)]
        ),
        "csv_lines": add_row_ids(
            [line for feed in FEED_FIELDS for line in generate_csv_lines(feed)]
        ),
        "customer": add_row_ids(sample_rows(15, NAMES)),
        "orders": add_row_ids(
            sample_rows(
                120, players, [*prices, float("nan"), float("inf")], order_times
            )
        ),
        "events": add_duplicates(add_row_ids(sample_rows(120, event_times, players))),
    }
