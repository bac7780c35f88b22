"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from registry_lake.functions import (
    amount,
    code_format_ok,
    compact_month,
    compact_year,
    date_value,
    field_count,
    id_status,
    is_blank,
    normalize_code,
    split_fields,
    strip_outer_space,
    unquote_field,
    valid_id,
)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_compact_periods(spark):
    values = ["202103", "20210304", "2021", "202113", "", None, "abcd01", "2021ab"]
    assert _one(spark, values, compact_year) == [2021, 2021, 2021, 2021, None, None, None, 2021]
    assert _one(spark, values, compact_month) == [3, 3, None, 13, None, None, 1, None]


def test_date_rule(spark):
    values = ["2021-03-04", "04/03/2021", "2021-03-04 10:11:12", "2021-03-04T10:11", "2021-02-30", "1900-01-01", None, "2021-3-4"]
    got = _one(spark, values, lambda c: F.date_format(date_value(c), "yyyy-MM"))
    assert got == ["2021-03", None, "2021-03", "2021-03", None, "1900-01", None, None]


def test_ids(spark):
    values = ["1", None, "01", "abc", "3000000000", "", " 12", "0"]
    assert _one(spark, values, valid_id) == [False, False, True, True, True, True, True, True]
    assert _one(spark, values, id_status) == [
        "unknown", "missing", "zero_padded", "non_digit", "ordinary", "missing", "non_digit", "zero_padded"
    ]


def test_codes(spark):
    values = ["I21.9", "i219", "I219 ", "ZZZZ", None, "-", " e11\t", "A0"]
    assert _one(spark, values, normalize_code) == ["I219", "I219", "I219", "ZZZZ", None, "-", "E11", "A0"]
    assert _one(spark, values, lambda c: code_format_ok(normalize_code(c))) == [
        True, True, True, False, None, False, True, False
    ]


def test_amounts(spark):
    values = ["1234.50", "1234,50", "0", "", None, "12a", "-5", " 7"]
    assert _one(spark, values, amount) == [1234.5, 1234.5, 0.0, None, None, None, None, None]


def test_split_plain_and_quoted(spark):
    # Made-up delivery lines for the test.
    values = [
        "501,202103,F",
        'a,"Bogotá, D.C.",c',
        "a,b,",
        "",
        'x,"say ""hi""",z',
    ]
    counts = _one(spark, values, lambda c: field_count(c, ","))
    assert counts == [3, 3, 3, 1, 3]
    assert _one(spark, values, lambda c: field_count(c, ",", quoted=False)) == [3, 4, 3, 1, 3]
    fields = _one(spark, values, lambda c: F.transform(split_fields(c, ","), unquote_field))
    assert fields[1] == ["a", "Bogotá, D.C.", "c"]
    assert fields[2] == ["a", "b", None]
    assert fields[4] == ["x", 'say "hi"', "z"]


def test_pipe_is_literal(spark):
    assert _one(spark, ["a|b,c|d", "|"], lambda c: field_count(c, "|")) == [3, 2]


def test_strip_and_blank(spark):
    values = ["  a b \t", " x ", "   ", "", None]
    assert _one(spark, values, strip_outer_space) == ["a b", "x", "", "", None]
    assert _one(spark, values, is_blank) == [False, False, True, True, None]
