"""Tests for synthetic tables: value domains, distributions, referential integrity and reproducibility."""

import math
import re
from datetime import date

import pytest

from bankflow.entities import CREDITS, CUSTOMERS, ENTITIES
from bankflow.quality.profiles import check_landing_integrity
from bankflow.synthetic import queries
from tests.support import assert_rows_equal, land_file

TODAY = date(2024, 9, 1)
FIRST_DAY = date(2022, 9, 1)


def assert_share(hits, share):
    hits = list(hits)
    assert sum(hits) / len(hits) == pytest.approx(
        share, abs=5 * math.sqrt(share * (1 - share) / len(hits))
    )


def assert_uniform_choice(values, options):
    values = list(values)
    assert set(values) == set(options)
    for option in options:
        assert_share((value == option for value in values), 1 / len(options))


def assert_uniform_range(values, low, high):
    values = list(values)
    assert low <= min(values) and max(values) <= high
    assert_uniform_choice(
        (min(int(4 * (value - low) / (high - low)), 3) for value in values), range(4)
    )


def assert_uniform_amounts(values, low, high):
    values = list(values)
    assert all(round(value, 2) == value for value in values)
    assert_uniform_range(values, low, high)


def test_landing_integrity_check_detects_duplicate_orphaned_and_malformed_rows(landing):
    # Synthetic input with a duplicate key, an orphaned customer reference and a malformed line.
    land_file(landing, CUSTOMERS, "a.csv", ["c1" + "," * 12])
    land_file(
        landing,
        CREDITS,
        "a.csv",
        ["c1,,,,,,", "c1,,,,,,", "c2,,,,,,", ",,,,,,", ",,,,,,", "", "bad"],
    )
    expected = {CUSTOMERS: (1, 0, 0, 0), CREDITS: (5, 1, 1, 1)}
    assert_rows_equal(
        check_landing_integrity(landing),
        [(entity.name, *expected.get(entity, (0, 0, 0, 0))) for entity in ENTITIES],
    )
