"""Column expressions against hand-worked values (card numbers are made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch.functions import (
    amount_bucket,
    mask_card,
    mask_card_bin,
    parse_iso,
    round2,
    utc_hour,
    written_hour,
)
from cardwatch.functions.text import matched_terms


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("card,four,six", [
    ("4111111111111111", "4111XXXXXXXX1111", "411111XXXXXX1111"),
    ("1234567890", "1234XX7890", "1234567890"),
    ("12345678", "12345678", "12345678"),
    ("1234567", "XXXX", "1234567"),
    (None, "XXXX", None),
])
def test_masks(spark, card, four, six):
    assert one(spark, mask_card, card) == four
    assert one(spark, mask_card_bin, card) == six


def test_bin_mask_keeps_first_mask(spark):
    assert one(spark, lambda c: mask_card_bin(mask_card(c)), "4111111111111111") == "4111XXXXXXXX1111"


@pytest.mark.parametrize("x,expected", [(1.005, 1.0), (0.125, 0.13), (-0.125, -0.12), (33.336666, 33.34)])
def test_round2_is_half_up_on_binary_value(spark, x, expected):
    assert one(spark, round2, x, "x double") == expected


@pytest.mark.parametrize("amount,bucket", [
    (None, "MICRO_<50"), (49.99, "MICRO_<50"), (50.0, "SMALL_50-200"), (200.0, "MEDIUM_200-1K"),
    (1000.0, "LARGE_1K-5K"), (5000.0, "XLARGE_>5K"), (-3.0, "MICRO_<50"),
])
def test_amount_bucket(spark, amount, bucket):
    assert one(spark, amount_bucket, amount, "x double") == bucket


def test_hour_as_written_and_utc_hour(spark):
    ts = "2024-01-01T03:00:00+09:00"
    assert one(spark, written_hour, ts) == 3
    assert one(spark, lambda c: utc_hour(parse_iso(c)), ts) == 18


@pytest.mark.parametrize("text", ["not-a-time", "", "1700000000", "2026/02/30 25:61:00", "2026-02-30T01:00:00Z",
                                  "2026-02-01T01:00:00"])
def test_invalid_timestamps_do_not_parse(spark, text):
    assert one(spark, parse_iso, text) is None
    assert one(spark, written_hour, text) is None


def test_zulu_and_offsets_parse_to_the_same_instant(spark):
    a = one(spark, lambda c: F.unix_micros(parse_iso(c)), "2026-02-01T00:04:43.013086Z")
    b = one(spark, lambda c: F.unix_micros(parse_iso(c)), "2026-02-01T05:34:43.013086+05:30")
    assert a == b


def test_tokens_match_case_insensitively_without_accent_folding(spark):
    got = one(spark, lambda c: matched_terms(c, ["ralvo", "IŁHDRI", "lodz"]), "  RALVO-Iłhdri Łódź ")
    assert got == ["iłhdri", "ralvo"]
    assert one(spark, lambda c: matched_terms(c, ["ilhdri"]), "Iłhdri") == []
    assert one(spark, lambda c: matched_terms(c, ["İstanbul"]), "Old İstanbul") == ["İstanbul".lower()]
