"""Results must not depend on the session's zone, on a file's width or on how much
history a series has. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from voltlake.functions import utc_instant, zoneless
from voltlake.operators.conform import after_watermark
from voltlake.sources.readers import list_files, read_csv_by_header
from voltlake.streaming.hourly import hour_start


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_marks_hold_in_any_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    mark = dt.datetime(2025, 3, 1, 12)
    rows = spark.sql(
        "SELECT TIMESTAMP_NTZ '2025-03-01 11:00:00' AS t UNION ALL SELECT TIMESTAMP_NTZ '2025-03-01 12:00:00'"
        " UNION ALL SELECT TIMESTAMP_NTZ '2025-03-01 13:45:10.5'"
    )
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        (late,) = after_watermark(rows, F.col("t"), mark).select("t", hour_start("t"), F.unix_seconds(utc_instant(mark))).collect()
        assert rows.where(F.col("t") == zoneless(mark)).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert late[0] == dt.datetime(2025, 3, 1, 13, 45, 10, 500000) and late[1] == dt.datetime(2025, 3, 1, 13)
    assert late[2] == mark.replace(tzinfo=dt.timezone.utc).timestamp()


def test_wide_csv_keeps_its_values(spark, scratch):
    extra = [f"extra_column_number_{i}" for i in range(60)]
    with open(os.path.join(scratch, "wide.csv"), "w") as file:
        file.write(";".join([*extra, "B", "a"]) + "\n" + ";".join(["x"] * len(extra) + ["2", "1"]) + "\n")
    files = list_files(spark, scratch)
    (row,) = read_csv_by_header(spark, files, [r[0] for r in files.select("file_path").collect()], ["a", "b"]).collect()
    assert (row.a, row.b) == ("1", "2")
