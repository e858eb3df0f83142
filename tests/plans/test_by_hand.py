"""Tests for reports on small synthetic datasets with manually calculated expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from annals.catalog import QUERIES
from tests.support import assert_rows_equal, write_inputs

LOADED_AT = datetime(2020, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *args, **tables):
        return QUERIES[name](spark, write_inputs(tmp_path, **tables), *args)

    return run_query


def day(day_of_month):
    return date(2020, 1, day_of_month)


def make_credit(actorid, filmid, year, rating, loaded=None):
    return None, actorid, None, year, 1, filmid, rating, datetime(loaded or year, 6, 1)


def line(game_id, team_id, player_id, pts, loaded_at=LOADED_AT):
    return dict(
        game_id=game_id,
        team_id=team_id,
        player_id=player_id,
        pts=pts,
        loaded_at=loaded_at,
    )


def careers(**players):
    return [
        (name, season, True) for name, seasons in players.items() for season in seasons
    ]


def test_roster_turnover(run):
    stints = {
        1: [(7, 2000), (7, 2001), (7, 2002)],
        2: [(7, 2000), (8, 2001), (7, 2002)],
    }
    stints[3] = [(7, 2002), (7, 2002), (8, 2002)]
    rosters = [(player, None, *stint) for player in stints for stint in stints[player]]
    count_cols = [
        "roster_size",
        "stayed",
        "returned",
        "transferred",
        "debuts",
        "departed",
    ]
    assert_rows_equal(
        run("roster_turnover", player_seasons=rosters).select(
            "team_id", "season", *count_cols
        ),
        [
            (7, 2000, 2, 0, 0, 0, 2, 0),
            (7, 2001, 1, 1, 0, 0, 0, 1),
            (7, 2002, 3, 1, 1, 0, 1, 0),
            (8, 2001, 1, 0, 0, 1, 0, 0),
            (8, 2002, 1, 0, 0, 0, 1, 1),
        ],
    )


def test_film_cast_prior_class(run):
    prior = {
        "star": (1999, 9),
        "resting": (1990, 7.5),
        "unrated": (1999, None),
        "old": (1960, 9),
    }
    credits = [make_credit(actor, None, *film) for actor, film in prior.items()]
    credits += [make_credit(actor, "f", 2000, 1.0) for actor in ("star", *prior)]
    assert_rows_equal(
        run("film_cast_prior_class", actor_films=credits),
        [("f", 2000, 4, 1, 1, 0, 0, 1, 1, 1)],
    )


def test_player_career_survival(run):
    players = careers(early=[1, 2], brief=[2], back=[2, 4], still=[4, 5], new=[5])
    assert_rows_equal(
        run("player_career_survival", 1, 5, players=players),
        [(1, 4, 1, 1, 0.75), (2, 2, 0, 1, 0.75), (3, 1, 1, 0, 0.0)],
    )


def test_player_cohort_retention(run):
    players = [
        *careers(a=[2020, 2021, 2022], b=[2020, 2022], c=[2021]),
        ("b", 2021, None),
    ]
    assert_rows_equal(
        run("player_cohort_retention", players=players),
        [
            *[
                (2020, 0, 2, 2, 2, 1.0),
                (2020, 1, 2, 1, 1, 0.5),
                (2020, 2, 2, 2, 1, 1.0),
            ],
            *[(2021, 0, 1, 1, 1, 1.0), (2021, 1, 1, 0, 0, 0.0)],
        ],
    )


def test_player_comebacks(run):
    players = careers(steady=[2000, 2001], restless=[2000, 2001, 2004, 2006, 2007])
    assert_rows_equal(
        run("player_comebacks", players=players),
        [("restless", 2004, 2, 2, 3), ("restless", 2006, 1, 3, 2)],
    )


def test_career_points_record(run):
    scores = [
        (1, 2, 10),
        (1, 1, 10),
        (2, 2, 0),
        (3, 2, 3),
        (3, 2, 3),
        (4, 1, -2),
        (9, 1, 50),
    ]
    assert_rows_equal(
        run(
            "career_points_record",
            games=[(game, day(game)) for game in (1, 2, 3, 3, 4)],
            game_details=[line(game, 7, player, pts) for game, player, pts in scores],
        ),
        [(day(1), 1, 10, None, None), (day(3), 2, 16, 1, 10)],
    )


def test_game_result_reconciliation(run):
    outcomes = [(1, 9, 8), (1, 8, 9), (0, 8, 8), (2, 9, 8), (1, 9, None), (0, 9, 8)]
    games, lines = [], []
    for game_id, (home_wins, home_pts, visitor_pts) in enumerate(outcomes, 1):
        games.append((game_id, None, None, 7, 8, home_wins))
        lines += [line(game_id, 7, 1, home_pts), line(game_id, 8, 1, visitor_pts)]
    correction = line(6, 8, 1, 10, datetime(2020, 2, 1))
    result_df = run(
        "game_result_reconciliation", games=games, game_details=[*lines, correction]
    )
    assert_rows_equal(
        result_df.select(
            "game_id", "problem", "home_team_wins", "home_points", "visitor_points"
        ),
        [
            (2, "wrong_winner", 1, 8, 9),
            (3, "tied", 0, 8, 8),
            (4, "no_result", 2, 9, 8),
            (5, "no_box_score", 1, 9, None),
        ],
    )


def test_user_daily_states(run):
    visits = [(1, 1), (1, 1), (1, 2), (1, 5), (2, 8)]
    events = [
        (i, datetime(2020, 1, day_num, 12), user)
        for i, (user, day_num) in enumerate(visits)
    ]
    result_df = run("user_daily_states", events=events).selectExpr(
        *("user_id", "day(activity_date)", "daily_state", "day(last_active_date)"),
        *("days_active", "days_active_last_7"),
    )
    assert_rows_equal(
        result_df,
        [
            *[
                (1, 1, "new", 1, 1, 1),
                (1, 2, "retained", 2, 2, 2),
                (1, 3, "churned", 2, 2, 2),
            ],
            *[
                (1, 4, "dormant", 2, 2, 2),
                (1, 5, "returned", 5, 3, 3),
                (1, 6, "churned", 5, 3, 3),
            ],
            *[
                (1, 7, "dormant", 5, 3, 3),
                (1, 8, "dormant", 5, 3, 2),
                (2, 8, "new", 8, 1, 1),
            ],
        ],
    )


def test_actors_bitemporal_history(run):
    credits = [
        make_credit("a", "f", 2018, 9.0),
        make_credit("a", "g", 2019, 9.0, loaded=2022),
    ]
    assert_rows_equal(
        run("actors_bitemporal_history", actor_films=credits).drop(
            "actorid", "quality_class"
        ),
        [
            (2018, None, True, 2018, 2018),
            (2018, 2018, True, 2019, 2021),
            (2019, None, False, 2019, 2021),
            (2018, 2019, True, 2022, 2023),
            (2020, None, False, 2022, 2023),
        ],
    )


def test_player_career_timeline(run):
    contracts = [
        (1, None, "guard", "rookie", 2001, 2**31 - 1),
        (1, None, None, None, 2003, 2003),
    ]
    rosters = [
        (1, None, team, season) for team, season in [(9, 1998), (9, 2001), (10, 2001)]
    ]
    assert_rows_equal(
        run("player_career_timeline", players_scd=contracts, player_seasons=rosters),
        [
            (1, 1998, 1998, False, None, None, "9"),
            (1, 2001, 2001, True, "rookie", "guard", "9,10"),
            (1, 2002, 2002, True, "rookie", "guard", ""),
            (1, 2003, 2003, True, None, None, ""),
            (1, 2004, 2**31 - 1, True, "rookie", "guard", ""),
        ],
    )
