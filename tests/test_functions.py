"""Scalar cases for the cleaning functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.functions import (
    NULL_TOKENS,
    null_tokens_to_null,
    parse_mixed_date,
    parse_number,
    strip_edges,
    title_case,
)
from tillstar.plans.clean import clean_values, transaction_type


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_edges_removes_unicode_space_and_separators(spark):
    padded = [" a ", "\ta\n", " a ", "\x1fa\x1c", "a"]
    assert one_column(spark, padded, strip_edges) == ["a"] * 5
    assert one_column(spark, ["   ", "a b"], strip_edges) == ["", "a b"]


def test_title_case_starts_words_after_any_non_letter(spark):
    names = ["o'BRIEN", "mary-jane", "van der MERWE", "mcDONALD", "a1b", "élodie", ""]
    expected = ["O'Brien", "Mary-Jane", "Van Der Merwe", "Mcdonald", "A1B", "Élodie", ""]
    assert one_column(spark, names, title_case) == expected


def test_name_email_tier_and_discount_defaults(spark):
    assert one_column(spark, [None, " ann "], lambda c: clean_values("customer_first_name", c)) == ["unknown", "Ann"]
    assert one_column(spark, ["MJ@Example.com "], lambda c: clean_values("customer_email", c)) == ["mj@example.com"]
    assert one_column(spark, [None, "gold"], lambda c: clean_values("customer_loyalty_tier", c)) == ["Bronze", "gold"]
    assert one_column(spark, [None, "R5", "2"], lambda c: clean_values("transaction_discount", c)) == [0.0, 0.0, 2.0]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("03/04/2024", dt.datetime(2024, 4, 3)),
        ("03-04-2024", dt.datetime(2024, 4, 3)),
        ("03/04/24", dt.datetime(2024, 4, 3)),
        ("3 Apr 2024", dt.datetime(2024, 4, 3)),
        ("April 3, 2024", dt.datetime(2024, 4, 3)),
        ("2024-03-04", dt.datetime(2024, 3, 4)),
        ("2024/03/04", dt.datetime(2024, 3, 4)),
        ("20240304", dt.datetime(2024, 3, 4)),
        ("04/13/2024", dt.datetime(2024, 4, 13)),
        ("03/04/2024 14:05", dt.datetime(2024, 4, 3, 14, 5)),
        ("3/4/2024 9:05:07", dt.datetime(2024, 4, 3, 9, 5, 7)),
        ("2024-03-04T10:11:12", dt.datetime(2024, 3, 4, 10, 11, 12)),
        ("31/02/2024", None),
        ("nan", None),
        ("", None),
        ("never", None),
        ("12345/03/04", None),
    ],
)
def test_mixed_dates(spark, text, expected):
    assert one_column(spark, [text], parse_mixed_date) == [expected]


def test_dates_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York; a zone-free parse keeps it.
        assert one_column(spark, ["10/03/2024 2:30"], parse_mixed_date) == [dt.datetime(2024, 3, 10, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_plain_numbers_only(spark):
    good = ["12.5", "1e3", "+5", ".5", " 7 ", "-3", "2."]
    assert one_column(spark, good, parse_number) == [12.5, 1000.0, 5.0, 0.5, 7.0, -3.0, 2.0]
    bad = ["R12.50", "1,200", "1d", "0x1p3", "NaN", "inf", "", "two", "5%"]
    assert one_column(spark, bad, parse_number) == [None] * len(bad)


def test_null_tokens_exact_match(spark):
    assert one_column(spark, NULL_TOKENS, null_tokens_to_null) == [None] * len(NULL_TOKENS)
    kept = [" N/A", "n/a ", "Null", "none", "0"]
    assert one_column(spark, kept, null_tokens_to_null) == kept


def test_transaction_type(spark):
    assert one_column(spark, [-12.0, 0.0, 50.0, None], transaction_type, "double") == ["Refund", "Sale", "Sale", "Sale"]


def test_result_as_text_forms(spark):
    import datetime as dt

    from tillstar.plans.analytics import result_as_text

    df = spark.createDataFrame(
        [(1, 50.0, dt.datetime(2024, 1, 2, 3, 4, 5)), (2, -12.5, None), (3, 1e7, dt.datetime(2024, 1, 2)), (4, 0.0009, None), (5, None, None)],
        "id long, amount double, at timestamp_ntz",
    )
    got = [tuple(r) for r in result_as_text(df).orderBy("id").collect()]
    assert got == [
        ("1", "50.0", "2024-01-02 03:04:05"),
        ("2", "-12.5", None),
        ("3", "1.0E7", "2024-01-02 00:00:00"),
        ("4", "9.0E-4", None),
        ("5", None, None),
    ]
