"""The plant dimension and the ledger's sizes on small tables written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from voltlake.operators.ledger import fill_sizes
from voltlake.plans.generation_reports import plant_dimension

PLANT = "id_ons string, nom_usina string, id_estado string, id_subsistema string, nom_tipocombustivel string, ceg string"
LEDGER = "job_name string, file_path string, ingestion_time timestamp_ntz, status string, file_size long, file_modified_at timestamp_ntz"
LISTING = "file_path string, size_bytes long, modified_at timestamp_ntz"


def test_plant_dimension_takes_the_value_of_most_rows(spark, scratch):
    rows = [
        ("A", "Alfa", "SP", "SE", "Gas", "C1"),
        (" A ", "ALFA ", "SP", "SE", "Gas", "C1"),
        ("A", "ALFA", "sp", "SE", "Oil", "C1"),
        ("B", "Beta", "SP", "SE", None, " c1"),
        ("D", " ", None, None, None, None),
        (None, "Gamma", "SP", "SE", "Gas", "C1"),
    ]
    for times in (1, 2):  # repeated rows change nothing
        root = f"{scratch}/{times}"
        spark.createDataFrame(rows * times, PLANT).write.parquet(f"{root}/generation_rows.parquet")
        assert sorted(tuple(r) for r in plant_dimension(spark, root).collect()) == [
            ("A", 2, "ALFA", "SP", "SE", "Gas", "C1", 2),
            ("D", 1, None, None, None, None, None, 0),
        ]


def test_fill_sizes_only_fills_gaps_of_unchanged_files(spark):
    early, run, late = (dt.datetime(2026, 1, d) for d in (1, 2, 3))
    ledger = spark.createDataFrame([
        ("j", "file:/a%20b", run, "SUCCESS", None, None),
        ("j", "file:/a b", run, "SUCCESS", 5, None),
        ("j", "file:/a b", run, "FAILED", None, None),
        ("j", "file:/late", run, "SUCCESS", None, None),
    ], LEDGER)
    listing = spark.createDataFrame([("file:///a%20b", 9, early), ("file:/late", 9, late)], LISTING)
    filled = fill_sizes(ledger, listing)
    expected = [(9, early), (5, early), (None, None), (None, None)]
    assert sorted(map(str, ((r.file_size, r.file_modified_at) for r in filled.collect()))) == sorted(map(str, expected))
    assert sorted(map(str, fill_sizes(filled, listing).collect())) == sorted(map(str, filled.collect()))
    with pytest.raises(Exception, match="two listed files"):
        fill_sizes(ledger, listing.unionByName(spark.createDataFrame([("file:/a b", 8, early)], LISTING))).collect()
