"""Test monetary arithmetic against exact rational results."""

import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from levyline.functions.money import ratio, sum_and_round, sum_money

AMOUNTS = st.decimals(-(10**11), 10**11, places=2)
SPARK_HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def round_half_up(value: Fraction, scale: int) -> Fraction:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**scale)


@SPARK_HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=20, max_size=60))
@example([(Decimal("82549.60"), Decimal(1_000_000)), (Decimal(1), Decimal(0))])
@example([(Decimal(sign), Decimal(20_000)) for sign in (1, -1)])
def test_ratio_rounds_half_up_without_double_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "part decimal(18,2), whole decimal(18,2)")
    actual = [row[0] for row in df.select(ratio("part", "whole", 4)).collect()]
    expected = [
        round_half_up(Fraction(num) / Fraction(denom), 4) if denom else None
        for num, denom in pairs
    ]
    assert actual == expected


def test_sum_money_preserves_18_digit_precision(spark):
    amounts = [Decimal("9999999999999999.97"), Decimal("0.01"), None, Decimal("-0.10")]
    df = spark.createDataFrame(
        [(amount,) for amount in amounts], "amount decimal(18,2)"
    )
    total, empty_total = df.agg(
        sum_money("amount"), sum_money("amount", where=F.lit(False))
    ).first()
    assert (total, empty_total) == (Decimal("9999999999999999.88"), 0)


def test_sum_and_round_rounds_only_after_aggregation(spark):
    df = spark.createDataFrame([(Decimal("-0.001"),)] * 5, "amount decimal(28,8)")
    assert df.agg(sum_and_round("amount")).first()[0] == Decimal("-0.01")
