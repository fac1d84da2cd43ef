"""The curated generation table. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from voltlake.plans.curated import CURATED, merge_months, month_changes
from voltlake.plans.tables import Lake

DDL = ("id_ons string, din_instante timestamp_ntz, nom_usina string, id_subsistema string, "
       "nom_tipocombustivel string, val_geracao double, source_file string, modified_at timestamp_ntz")


def version(plant: str, month: int, value: float | None, file: str, published: int) -> tuple:
    return plant, dt.datetime(2024, month, 1, 5), "Usina", "SE", "Hidrica", value, file, dt.datetime(2025, published, 1)


def stored(lake: Lake) -> list[tuple]:
    return sorted((r["id_ons"], r["din_instante"].month, str(r["val_geracao"]), r["source_file"], r["versions"])
                  for r in lake.read(CURATED).collect())


def test_order_of_files_and_repeats_do_not_matter(spark, scratch):
    rows = [
        version("P1", 1, 10.0, "f1", 1), version("P1", 1, 12.0, "f2", 2), version("P1", 1, float("nan"), "f2", 2),
        version("P2", 1, None, "f3", 3), version("P2", 2, 1.0, "f3", 3),
    ]
    df = spark.createDataFrame(rows, DDL)
    one, two = Lake(spark, f"{scratch}/a"), Lake(spark, f"{scratch}/b")
    merge_months(one, df)
    merge_months(two, df.where("source_file = 'f3'"))
    assert merge_months(two, df.where("source_file <> 'f3'")) == ["2024-01"]
    assert merge_months(two, df) == []
    want = [("P1", 1, "nan", "f2", 3), ("P2", 1, "None", "f3", 1), ("P2", 2, "1.0", "f3", 1)]
    assert stored(one) == stored(two) == want


def test_only_touched_months_get_new_files(spark, scratch):
    lake = Lake(spark, scratch)
    merge_months(lake, spark.createDataFrame([version("P1", m, 1.0, "f1", 1) for m in (1, 2, 3)], DDL))
    before = lake.read_with_files(CURATED)
    later = spark.createDataFrame([version("P1", 2, 5.0, "f2", 2), version("P2", 2, 2.0, "f2", 2), version("P2", 4, None, "f2", 2)], DDL)
    assert merge_months(lake, later) == ["2024-02", "2024-04"]
    changes = sorted(tuple(r) for r in month_changes(before, lake.read_with_files(CURATED), later).collect())
    assert changes == [
        ("2024-01", 1, 0, 0, 1.0, False), ("2024-02", 2, 1, 1, 7.0, True),
        ("2024-03", 1, 0, 0, 1.0, False), ("2024-04", 1, 1, 0, None, True),
    ]


def test_a_merge_survives_a_stop_and_takes_republished_files(spark, scratch, monkeypatch):
    def stop(*args):
        raise RuntimeError("stopped")

    lake = Lake(spark, scratch)
    for value, published in ((10.0, 1), (99.0, 2)):
        rows = spark.createDataFrame([version("P1", 1, value, "f1", published)], DDL)
        with monkeypatch.context() as m:
            m.setattr(Lake, "replace", stop)
            with pytest.raises(RuntimeError):
                merge_months(lake, rows)
        merge_months(lake, rows)
        assert stored(lake) == [("P1", 1, str(value), "f1", published)]
