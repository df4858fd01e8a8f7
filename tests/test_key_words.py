"""Tests that primary and foreign key violations are found without shuffling by individual key value."""

import re

from starmart.plans.keys import FOREIGN_KEY, PRIMARY_KEY, find_key_violations
from tests.compare import assert_rows
from tests.plans import formatted_plan
from tests.test_load import build_star_schema


def test_finds_duplicate_and_missing_keys_using_bitsets(spark):
    duplicate_keys = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    incoming = build_star_schema(
        spark, [(1, None, 5, None)], salaries=[*duplicate_keys, 7]
    )
    violations = find_key_violations(
        incoming, build_star_schema(spark, salaries=[*duplicate_keys, 8])
    )
    expected = [(FOREIGN_KEY, 5), *((PRIMARY_KEY, key) for key in duplicate_keys)]
    assert_rows(violations.select("kind", "key_value"), expected)
    assert not re.search(r"hashpartitioning\(.*key_value", formatted_plan(violations))
