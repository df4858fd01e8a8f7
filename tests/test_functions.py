from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import struct

from starmart.functions import dates, measures, messages, numbers, text
from tests.builders import make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, settings):
    """Assert that a function maps each input, of the given types, to its expected value."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(function, input_types: str, cases: dict) -> None:
        ddl = ", ".join(
            f"arg{i} {data_type}" for i, data_type in enumerate(input_types.split())
        )
        input_df = make_df(
            spark,
            ddl,
            *(case if isinstance(case, tuple) else (case,) for case in cases),
        )
        results = (
            input_df.select(function(*input_df.columns)).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_outputs


def test_to_integer_parses_only_plain_decimals_and_truncates_towards_zero(check):
    valid = {
        "12": 12,
        "12.0": 12,
        " 17 ": 17,
        "+3": 3,
        "8.9": 8,
        "-8.9": -8,
        "9" * 15: 10**15 - 1,
    }
    invalid = [
        None,
        "",
        "NaN",
        "1,204",
        "500+",
        "1e3",
        ".5",
        "１２",
        "5\n",
        "\t5",
        "9" * 16,
    ]
    check(numbers.to_integer, "string", valid | dict.fromkeys(invalid))


def test_to_double_parses_only_plain_decimals(check):
    cases = {
        " -0.25": -0.25,
        "1713397508000.0": 1713397508000.0,
        "1e3": None,
        "Infinity": None,
    }
    check(numbers.to_double, "string", cases)


def test_is_set_is_true_only_for_one(check):
    check(numbers.is_set, "int", {1: True, 0: False, 2: False, -1: False, None: False})


def test_power_of_two_bins_are_exact_beyond_double_precision(check):
    cases = {-4: 0, 0: 0, 1: 1, 7: 4, 8: 8, 2**60 - 1: 2**59, 2**63 - 1: 2**62}
    check(numbers.power_of_two_bin, "bigint", cases)


def test_null_tokens_require_exact_match(check):
    unchanged = {token: token for token in ("na", " NA", "none", " ")}
    check(
        text.null_if_missing,
        "string",
        dict.fromkeys([None, *text.NULL_TOKENS]) | unchanged,
    )


def test_trim_and_case_conversion_affect_only_outer_spaces_and_ascii_letters(check):
    check(text.trim_upper, "string", {" usd ": "USD", "straße": "STRAßE", "\ta": "\tA"})
    check(text.trim_lower, "string", {" ÉCOLE  X": "École  x"})


def test_words_returns_distinct_lowercase_tokens(check):
    check(
        text.words,
        "string",
        {"Head Chef, head (Café)": ["head", "chef", "café"], "-": [], None: []},
    )


def test_epoch_millis_are_truncated_to_seconds_or_null_when_out_of_range(check):
    cases = {
        1704067199999.0: datetime(2023, 12, 31, 23, 59, 59),
        1710037800000.0: datetime(2024, 3, 10, 2, 30),
        1709166295.0: datetime(1970, 1, 20, 18, 46, 6),
        253402300799999.0: datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid = dict.fromkeys([None, -0.5, 253402300800000.0, 1e300, inf, nan])
    check(dates.epoch_timestamp, "double", cases | invalid)
    check(
        dates.epoch_date,
        "double",
        {millis: ts.date() for millis, ts in cases.items()} | invalid,
    )


def test_calendar_columns_ignore_daylight_saving(check):
    def build_calendar_struct(column):
        return struct(
            *(part.alias(name) for name, part in dates.calendar_parts(column).items())
        )

    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    parts = dict(
        cal_time="02:30:00",
        cal_date=date(2024, 3, 10),
        cal_month=3,
        cal_quarter=1,
        cal_year=2024,
    )
    check(build_calendar_struct, "timestamp_ntz", {dst_gap_time: parts})
    check(dates.seconds_since_epoch, "timestamp_ntz", {dst_gap_time: 1_710_037_800})
    check(
        dates.year_month, "timestamp_ntz", {datetime(2024, 1, 1): "2024-01", None: None}
    )


def test_date_and_timestamp_parsing_requires_valid_values_in_exact_format(check):
    invalid_dates = [
        "2023-02-30",
        "0000-00-00",
        "2023-2-3",
        "2023",
        "2023-02-03 ",
        "2023-02-03T00:00",
        "NaT",
    ]
    check(
        dates.parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )
    invalid_timestamps = [
        "2024-03-10",
        "2024-03-10 24:00:00",
        "2024-03-10T02:30:00",
        "2024-03-10 02:30:00\n",
    ]
    valid_timestamps = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    check(
        dates.parse_timestamp,
        "string",
        valid_timestamps | dict.fromkeys(invalid_timestamps),
    )


def test_apply_rate_and_rate_state(check):
    rates = {
        (50, 200): 25.0,
        (6, 2): 300.0,
        (None, 5): None,
        (5, None): None,
        (0, 0): None,
        (3, 0): None,
    }
    states = dict(
        zip(rates, ["ok", "ok", "missing", "missing", "undefined", "infinite"])
    )
    check(measures.apply_rate, "bigint bigint", rates)
    check(measures.rate_state, "bigint bigint", states)
    rates_with_inf = rates | {(3, 0): inf, (-3, 0): -inf}
    check(
        lambda *counts: measures.apply_rate(*counts, on_zero="inf"),
        "bigint bigint",
        rates_with_inf,
    )


def test_pay_measures(check):
    ranges = {(30.0, 20.0): 10.0, (1.0, 3.0): -2.0, (None, 1.0): None}
    check(measures.salary_variation, "double double", ranges)
    cases = {
        (10.0, "HOURLY"): 20_800.0,
        (10.0, "MONTHLY"): 120.0,
        (10.0, "SHIFT"): None,
        (10.0, None): None,
    }
    check(measures.annual_pay, "double string", cases)


def test_append_message_parsing_requires_exact_format(check):
    message = "Appended 1250 new rows into DimDates"
    invalid = dict.fromkeys(
        [None, message.lower(), f"{message}\n", message.replace("1250", "1,250")]
    )
    check(messages.append_message, "bigint string", {(1250, "DimDates"): message})
    check(messages.reported_rows, "string", {message: 1250} | invalid)
    check(messages.reported_table, "string", {message: "DimDates"} | invalid)
