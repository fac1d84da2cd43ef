"""Repeated rows, copied files and the quarantine. All rows are made up for the tests."""

from __future__ import annotations

import glob
import re

from pyspark.sql import functions as F

from voltlake.plans.generation_reports import write_quarantine_split
from voltlake.plans.quality_reports import _content_copies, repeated_rows

NAN = float("nan")


def frame(spark, rows):
    return spark.createDataFrame(rows, "file_path string, a string, b string, value double")


def test_repeats_are_found_without_shuffling_whole_rows(spark):
    found = repeated_rows(frame(spark, [
        ("f", "x", None, NAN), ("f", "x", None, NAN), ("f", None, "x", NAN), ("f", "x", None, 0.0), ("f", "x", None, -0.0),
        ("g", "x", None, NAN), ("g", "", None, None), ("g", None, "", None), ("g", None, None, None),
    ]), "d")
    assert [tuple(r) for r in found.collect()] == [("d", "f", 5, 2)]
    keys = re.findall(r"hashpartitioning\((.*?)\)", found._jdf.queryExecution().executedPlan().toString())
    assert keys and not any(re.search(r"\b(a|b|value)#", k) for k in keys)


def test_copies_have_the_same_rows_as_often(spark):
    one, two = ("x", None, NAN), (None, "y", 1.0)
    files = {"a": [one, one, two], "b": [two, one, one], "c": [one, two, two], "d": [one, two], "e": [one, one, two], "f": []}
    rows = frame(spark, [(f, *r) for f, found in files.items() for r in found])
    listing = spark.createDataFrame([(f,) for f in files if f != "e"], "file_path string")
    found = _content_copies(rows, listing, "feed")
    assert [tuple(r) for r in found.collect()] == [("feed", "b", "a", 3)]
    keys = re.findall(r"hashpartitioning\((.*?)\)", found._jdf.queryExecution().executedPlan().toString())
    assert not any(re.search(r"\b(a|b|value)#", k) for k in keys)


def test_rows_of_one_reason_are_written_by_many_tasks(spark, scratch):
    rows = spark.range(40).repartition(4).select(
        F.lit("1 a").alias("id_ons"), F.lit(1.0).alias("val_geracao"), F.timestamp_seconds("id").cast("timestamp_ntz").alias("din_instante")
    )
    write_quarantine_split(rows, f"{scratch}/checked")
    assert len(glob.glob(f"{scratch}/checked/reason=ok/*.parquet")) == 4
    assert spark.read.parquet(f"{scratch}/checked").count() == 40
