"""Tables that are appended to and rewritten. All rows are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from voltlake.plans.tables import Lake, in_folders

SCHEMA = in_folders(StructType([
    StructField("id", StringType()), StructField("value", IntegerType()), StructField("event_month", StringType()),
]), ("id",))
PARTS = ("id", "event_month")


@pytest.fixture()
def lake(spark, scratch):
    lake = Lake(spark, f"{scratch}/a lake")
    lake.ensure("t", SCHEMA)
    return lake


def rows_of(lake) -> Counter:
    return Counter(tuple(r) for r in lake.read("t").collect())


def frame(spark, rows):
    return spark.createDataFrame(rows, "id string, value int, event_month string")


def test_odd_partition_values_come_back(spark, lake):
    rows = [(v, i, "2024-01") for i, v in enumerate(["", None, "'", "''", "'a'", " ", "01", "a/b=c", "é", "%20"])] + [("x", 9, None)]
    lake.append("t", frame(spark, rows), PARTS)
    assert rows_of(Lake(spark, lake.root)) == Counter(rows)
    assert lake.read("t").where("id = ''").count() == 1
    assert lake.read_since("t", ("id",), "2024-01").count() == 10


def test_rewritten_files_are_read_once(spark, lake):
    for value in range(3):
        lake.append("t", frame(spark, [("a", value, "2024-01"), ("", value, "2024-02")]), PARTS)
    before = lake.read("t")
    stored = lake.read_with_files("t").where("id = 'a'").checkpoint()
    lake.replace("t", stored.select("data_file").distinct(), stored.withColumn("value", F.col("value") + 10).coalesce(1), PARTS)
    want = Counter([("a", v + 10, "2024-01") for v in range(3)] + [("", v, "2024-02") for v in range(3)])
    assert rows_of(lake) == want
    assert before.where("id = 'a'").agg(F.max("value")).first()[0] == 2  # a reader that started earlier
    assert lake.files("t").count() == 4 and lake.files("t").select("folder").distinct().count() == 2
    lake.append("t", frame(spark, [("a", 99, "2024-01")]), PARTS)
    assert rows_of(lake) == want + Counter([("a", 99, "2024-01")])
    assert lake.read_since("t", ("id",), "2024-02").count() == 3
    again = lake.read_with_files("t").where("value = 10").checkpoint()
    lake.replace("t", again.select("data_file"), again.limit(0), PARTS)
    assert rows_of(lake) == Counter([("a", 99, "2024-01")] + [("", v, "2024-02") for v in range(3)])


def test_a_rewrite_that_stops_changes_nothing(spark, lake):
    lake.append("t", frame(spark, [("a", 1, "2024-01")]), PARTS)
    broken = lake.read("t").withColumn("value", F.raise_error("stopped").cast("int"))
    with pytest.raises(Exception, match="stopped"):
        lake.replace("t", lake.files("t"), broken, PARTS)
    assert rows_of(lake) == Counter([("a", 1, "2024-01")])
    assert lake.files("t").count() == 1


def test_large_appends_make_few_files(spark, lake):
    small = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(small, "10k")
    try:
        rows = spark.range(0, 60_000, 1, 8).select(
            F.concat(F.lit("p"), F.col("id") % 40).alias("id"), F.col("id").cast("int").alias("value"), F.lit("2024-01").alias("event_month"))
        lake.append("t", rows, PARTS)
    finally:
        spark.conf.unset(small)
    assert lake.read("t").count() == 60_000
    assert lake.files("t").count() <= 40 + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_all_months_are_listed_by_one_job(spark, scratch):
    schema = in_folders(StructType([StructField(c, StringType()) for c in ("area", "state", "event_month", "note")]), ("area", "state"))
    lake = Lake(spark, scratch)
    lake.ensure("t", schema)
    assert lake.files("t").isEmpty() and lake.read_with_files("t").columns[-1] == "data_file"
    rows = [(a, s, f"2024-0{m}", "x") for a in "ab" for s in "cd" for m in range(1, 5)]
    lake.append("t", spark.createDataFrame(rows, schema), ("area", "state", "event_month"))
    threshold, jobs = "spark.sql.sources.parallelPartitionDiscovery.threshold", spark.sparkContext.statusTracker()
    spark.conf.set(threshold, "3")  # folders that the driver lists by itself
    spark.sparkContext.setJobGroup("listing", "lists a table")
    try:
        table = lake.read("t")
        listings = len(jobs.getJobIdsForGroup("listing"))
    finally:
        spark.conf.unset(threshold)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert listings == 1 and Counter(tuple(r) for r in table.select("area", "state", "event_month", "note").collect()) == Counter(rows)


def test_a_write_creates_no_files_beside_the_data_files(spark, lake):
    lake.append("t", frame(spark, [(str(i), i, "2024-01") for i in range(5)]), PARTS)
    stored = lake.read_with_files("t").checkpoint()
    lake.replace("t", stored.select("data_file").distinct(), stored.coalesce(1), PARTS)
    found = [name for at, _, names in os.walk(lake.path("t")) if "event_month=" in at for name in names]
    assert len(found) == 10 and all(name.endswith(".parquet") for name in found)


def test_files_hold_all_columns_and_fully_replaced_writes_are_not_listed(spark, lake):
    for value in range(3):
        lake.append("t", frame(spark, [(i, value, "2024-01") for i in ("a", "it's", "")]), PARTS)
    found = [f"{at}/{name}" for at, _, names in os.walk(lake.path("t")) if "event_month=" in at for name in names]
    assert len(found) == 9 and all(pq.read_schema(f).names == ["id", "value", "event_month"] for f in found)
    old = lake.read_with_files("t").where("value < 2 OR id = 'a'").checkpoint()
    lake.replace("t", old.select("data_file"), old.coalesce(1), PARTS)
    assert rows_of(lake) == Counter((i, v, "2024-01") for i in ("a", "it's", "") for v in range(3))
    done, left, gone = lake._replacements("t")
    assert (len(done), len(left), len(gone)) == (4, 2, 1)


def test_rows_are_read_once_for_a_write(spark, lake):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lake.append("t", spark.range(0, 1000, 1, 4).select(
        F.lit("a").alias("id"), F.col("id").cast("int").alias("value"), F.lit("2024-01").alias("event_month")
    ).mapInArrow(counted, "id string, value int, event_month string"), PARTS)
    assert read.value == 1000 and lake.read("t").count() == 1000
