"""Tests that the README stays in sync with the code."""

from __future__ import annotations

import re
import runpy
import shlex
from pathlib import Path

from annals.catalog import QUERIES
from annals.cli import build_parser
from tests.support import assert_rows_equal, create_dataframe

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_readme_lists_every_query():
    assert [name for name in QUERIES if f"`{name}`" not in README] == []


def test_readme_commands_are_valid():
    commands = re.findall(r"^python -m annals (.*)$", README, re.MULTILINE)
    assert commands
    for command in commands:
        build_parser().parse_args(shlex.split(command))


def test_readme_example_runs(spark, tmp_path):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    (tmp_path / "example.py").write_text(example)
    reviews = create_dataframe(
        spark,
        "shop string, month int, review_id int, stars int",
        [("Deli", 2, 1, 5), ("Deli", 2, 2, 5), ("Deli", 12, 3, 1)],
    )
    results = runpy.run_path(str(tmp_path / "example.py"), {"reviews": reviews})
    assert_rows_equal(
        results["history"],
        [("Deli", "loved", 2, 11, 12), ("Deli", "avoided", 12, 12, 12)],
    )
    assert_rows_equal(results["form"].select("stars_last_50"), [(5,), (10,), (11,)])
    assert_rows_equal(results["streaks"].select("streak_length"), [(2,)])
