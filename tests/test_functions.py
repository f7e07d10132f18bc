"""Tests for rounding, formatting and parsing, using Python's exact arithmetic as the reference."""

import hashlib
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridgap.functions import numeric, parsing
from gridgap.functions.keys import NULL_KEY_PART, generate_surrogate_key
from gridgap.functions.mapping import map_column_values
from gridgap.functions.times import timestamp_literal, utc_now
from tests.support import create_df


def evaluate(spark, data_type, values, column_fn):
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def round_half_away_from_zero(value: Fraction) -> Decimal:
    hundredths = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(hundredths if value > 0 else -hundredths) / 100


MEASURES = st.one_of(
    *(st.decimals(-999, 999, places=places).map(float) for places in (1, 3, 12))
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(MEASURES, min_size=1, max_size=6), min_size=20, max_size=40))
@example(
    [
        [1.005],
        [-1.005],
        [1.0, 1.01],
        [0.004999999999999999],
        [0.0025, 0.0025],
        [1e12 + 0.5, 0.01],
    ]
)
def test_exact_sum_and_mean_match_fraction_arithmetic(spark, groups):
    df = create_df(
        spark,
        "key int, x double",
        [(key, x) for key, values in enumerate(groups) for x in values],
    )
    agg_exprs = numeric.exact_sum("x"), numeric.exact_mean("x", 2)
    for key, total, mean in df.repartition(3).groupBy("key").agg(*agg_exprs).collect():
        expected_total = sum(Fraction(repr(x)) for x in groups[key])
        assert total == expected_total
        assert mean == round_half_away_from_zero(expected_total / len(groups[key]))


def test_doubles_are_rounded_by_their_decimal_representation(spark):
    rounded = evaluate(
        spark, "double", [1.005, -2.675, None], lambda x: numeric.round_decimal(x, 2)
    )
    assert rounded == [Decimal("1.01"), Decimal("-2.68"), None]


def test_percent_of_returns_null_for_zero_or_null_denominator(spark):
    percentages = evaluate(
        spark,
        "double",
        [3.0, 2e6, 0.5, 0.0, None],
        lambda x: numeric.percent_of(F.lit(1), x),
    )
    assert percentages == [Decimal("33.3333"), Decimal("0.0001"), 200, None, None]


def test_clamp_maps_null_to_lower_bound(spark):
    assert evaluate(
        spark, "double", [-1.0, 7.5, 99.0, None], lambda x: numeric.clamp(x, 0, 50)
    ) == [0, 7.5, 50, 0]


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    keys = evaluate(
        spark, "string", ["é", "", None], lambda _: generate_surrogate_key("x", "x")
    )
    assert keys == [
        hashlib.md5(f"{part}-{part}".encode()).hexdigest()
        for part in ("é", "", NULL_KEY_PART)
    ]


def test_unmapped_values_fall_back_to_default(spark):
    assert evaluate(
        spark, "string", ["a", "A", None], lambda _: map_column_values("x", {"a": 1}, 9)
    ) == [1, 9, 9]


def test_to_number_parses_only_finite_decimal_strings(spark):
    valid = {"0": 0, "-1.5": -1.5, " 2 ": 2, ".5": 0.5, "1E3": 1000}
    invalid = ["", "..", "-", "1d", "0x1p3", "NaN", "inf", "1e999", "1,5", None]
    assert evaluate(spark, "string", valid, parsing.to_number) == list(valid.values())
    assert set(evaluate(spark, "string", invalid, parsing.to_number)) == {None}


def test_to_day_parses_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-09T00:00",
        "2024-02-09\n",
        "0000-01-01",
    ]
    assert (
        evaluate(spark, "string", texts, parsing.to_day)
        == [date(2024, 2, 29)] + [None] * 6
    )


def test_parse_count_truncates_numbers_but_rejects_fractional_strings(spark):
    cases = {
        "7": 7,
        '"7"': 7,
        "7.9": 7,
        "-7.9": -7,
        "1e3": 1000,
        "null": 0,
        '""': 0,
        str(2**63 - 1): 2**63 - 1,
    }
    cases |= dict.fromkeys(['"7.9"', '"-"', "true", "[7]", "1e30", str(2**63)])
    assert evaluate(
        spark, "string", cases, lambda x: parsing.parse_count(F.parse_json(x))
    ) == list(cases.values())


def test_timestamps_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    literal, now = (
        spark.range(1).select(timestamp_literal(dst_gap_time), utc_now()).first()
    )
    assert literal == dst_gap_time
    assert abs(
        now.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=5)
