"""Column expressions: trimming, safe parsing, strict months, rounding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from resalekit.functions import (
    normalize_key,
    parse_month_strict,
    percent_change,
    round_half_away,
    safe_double,
    safe_long,
    trim_text,
)
from resalekit.functions.text import UNICODE_WHITESPACE


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_removes_unicode_whitespace_only_at_the_ends(spark):
    values = [" a ", "\ta\t", " a ", "　a b ", "a  b", None, ""]
    assert one_column(spark, values, trim_text) == ["a", "a", "a", "a b", "a  b", None, ""]


def test_trim_agrees_with_btrim_whatever_character_is_at_the_ends(spark):
    values = [a + "x" + b for a in ("", "!", "~", "\x1f", "\x7f", "\u00e9", "\u2003", "\u200b", "\U0001f600") for b in ("", "~", "\x7f", "\u3000", "\u00e9")]
    assert one_column(spark, values, trim_text) == one_column(spark, values, lambda c: F.btrim(c, F.lit(UNICODE_WHITESPACE)))


def test_months_are_read_like_their_format(spark):
    months = ["2024-02", "1999-12", "0999-01", None]
    assert one_column(spark, months, parse_month_strict) == one_column(spark, months, lambda c: F.try_to_date(c, "yyyy-MM"))
    for wrong in ("2024-13", "2024-00", "2024-2", "2024-02\n", " 2024-02", ""):
        with pytest.raises(Exception, match="invalid sale month"):
            one_column(spark, [wrong], parse_month_strict)


def test_normalize_upper_cases_after_trimming(spark):
    assert one_column(spark, [" kelvara\t", "4 room", "Multi-Generation"], normalize_key) == [
        "KELVARA",
        "4 ROOM",
        "MULTI-GENERATION",
    ]


def test_safe_double_reads_decimals_only(spark):
    values = ["92", " 113.9 ", "560000.0", "-1.5", "1e3", "nan", "NaN", "Infinity", "1d", "n/a", "TBC", "", "1e999", None]
    assert one_column(spark, values, safe_double) == [
        92.0,
        113.9,
        560000.0,
        -1.5,
        1000.0,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_safe_long_reads_whole_numbers_only(spark):
    assert one_column(spark, ["1982", " 1990 ", "1982.0", "19x", "", None], safe_long) == [1982, 1990, None, None, None, None]


def test_parse_month_is_strict(spark):
    import datetime as dt

    assert one_column(spark, ["2024-01", "1999-12", None], parse_month_strict) == [
        dt.date(2024, 1, 1),
        dt.date(1999, 12, 1),
        None,
    ]
    for bad in ["2024-13", "2024-1", " 2024-01", "Jan 2024"]:
        with pytest.raises(Exception, match="invalid sale month"):
            one_column(spark, [bad], parse_month_strict)


def test_round_half_away_from_zero(spark):
    values = [0.5, 1.5, 2.5, -0.5, -2.5, 300000.5, 71.25, -0.0001, 1.004]
    got = one_column(spark, values, lambda c: round_half_away(c, 0), "double")
    assert got == [1.0, 2.0, 3.0, -1.0, -3.0, 300001.0, 71.0, 0.0, 1.0]
    # The stored value of 1.005 is just below 1.005, so it rounds down to 1.0.
    assert one_column(spark, [1.005, 0.125], lambda c: round_half_away(c, 2), "double") == [1.0, 0.13]
    negative_zero = one_column(spark, [-0.001], lambda c: round_half_away(c, 2), "double")[0]
    assert str(negative_zero) == "0.0"


def test_percent_change_guards_zero_and_null(spark):
    df = spark.createDataFrame([(550000.0, 500000.0), (528000.0, 550000.0), (1.0, 0.0), (1.0, None)], "c double, p double")
    got = [r[0] for r in df.select(percent_change(F.col("c"), F.col("p"))).collect()]
    assert got == [10.0, -4.0, None, None]


def test_round_ratio_is_exact_on_true_ties(spark):
    from resalekit.functions import round_ratio

    df = spark.createDataFrame([(107.0, 40.0), (-107.0, 40.0), (1.0, 3.0), (5.0, 0.0), (None, 2.0), (0.0, -4.0)], "n double, d double")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    # 107 / 40 = 2.675 exactly, a tie that rounds away from zero.
    assert got == [2.68, -2.68, 0.33, None, None, 0.0]
    assert str(got[-1]) == "0.0"


def test_bad_month_fails_with_ansi_mode_off(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="invalid sale month"):
            one_column(spark, ["2024-13"], parse_month_strict)
        assert one_column(spark, ["nan", "12"], safe_double) == [None, 12.0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
