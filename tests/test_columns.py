"""Column rules: decimal text, ENA days, path keys, identifiers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltlake.functions import event_month, is_data_file, norm_id, normalize_path, parse_day_or_instant, parse_decimal


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("1.5", 1.5), (" 1.5 ", 1.5), ("1e3", 1000.0), ("-2.25", -2.25), ("+3", 3.0), (".5", 0.5),
    ("7.", 7.0), ("\t42\n", 42.0), ("1,5", None), ("", None), ("abc", None), ("n/d", None),
    ("NaN", None), ("inf", None), ("1.5d", None), ("1_000", None), (None, None),
])
def test_parse_decimal(spark, text, expected):
    assert _one(spark, parse_decimal, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-01-31", dt.datetime(2024, 1, 31)),
    ("2024-01-31 23:00:00", dt.datetime(2024, 1, 31, 23)),
    (" 2024-01-31 ", dt.datetime(2024, 1, 31)),
    ("31/01/2024", None), ("2024-02-30", None), ("", None), ("2024", None), ("2024-01", None),
    ("2024-01-31T23:00:00", None), (None, None),
])
def test_parse_day_or_instant(spark, text, expected):
    assert _one(spark, parse_day_or_instant, text) == expected


def test_parse_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        # 2018-11-04 00:00 does not exist in Sao Paulo (DST start); zoneless keeps it.
        assert _one(spark, parse_day_or_instant, "2018-11-04") == dt.datetime(2018, 11, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("path,expected", [
    ("file:/a b/c.csv", "/a b/c.csv"),
    ("file:/a%20b/c.csv", "/a b/c.csv"),
    ("file:///a%20b/c.csv", "/a b/c.csv"),
    ("file:/x+y.csv", "/x+y.csv"),
    ("file:/bad%zz.csv", "/bad%zz.csv"),
    ("/plain/path", "/plain/path"),
])
def test_normalize_path(spark, path, expected):
    assert _one(spark, normalize_path, path) == expected


def test_norm_id_and_month(spark):
    df = spark.createDataFrame([(" se ", dt.datetime(2024, 3, 1, 5)), (None, None)],
                               "id string, ts timestamp_ntz")
    rows = df.select(norm_id("id").alias("k"), event_month("ts").alias("m")).collect()
    assert [tuple(r) for r in rows] == [("SE", "2024-03"), (None, None)]


def test_is_data_file(spark):
    df = spark.createDataFrame(
        [("_SUCCESS", 0), (".x.crc", 10), ("x.tmp", 0), ("x.csv", 10), ("head.csv", 3), ("big.tmp", 5)],
        "n string, s bigint",
    )
    kept = [r["n"] for r in df.where(is_data_file("n", "s")).collect()]
    assert kept == ["x.csv", "head.csv", "big.tmp"]
