"""Bronze, silver, download and repair scenarios on small files written here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from voltlake.plans.bronze import BronzeFailed, appended_rows, run_bronze
from voltlake.plans.datasets import ENA, LOAD
from voltlake.plans.refresh import reconcile
from voltlake.plans.state import JobState
from voltlake.plans.tables import Lake
from voltlake.sources.manifest import period_manifest

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def _write_csv(path, header, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([header, *lines]) + "\n")


def _write_load(path, measure_type, rows, reverse=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    ids, names, times, vals = zip(*rows)
    arrays = {
        "id_subsistema": pa.array(ids, pa.string()),
        "nom_subsistema": pa.array(names, pa.string()),
        "din_instante": pa.array(times, pa.timestamp("us")),
        "val_cargaenergiahomwmed": pa.array(vals, pa.string() if measure_type == "string" else pa.float64()),
    }
    order = list(arrays)[::-1] if reverse else list(arrays)
    pq.write_table(pa.table({k: arrays[k] for k in order}), path)


ENA_HEADER = ";".join(f.name for f in ENA.bronze_schema.fields)


def test_bronze_ena_matches_fields_by_header_and_is_idempotent(spark, scratch):
    raw = f"{scratch}/raw"
    _write_csv(f"{raw}/a/ena_2020.csv", ENA_HEADER, ["SE;SUDESTE;2020-01-02;100.5;90;80; 70 ", "NE;;2020-01-03;n/d;1,5;;3"])
    # Reordered, upper-case header: values must follow the names, not the positions.
    shuffled = "ENA_DATA;id_subsistema;nom_subsistema;ena_armazenavel_regiao_mwmed;ena_bruta_regiao_mwmed;" \
               "ena_bruta_regiao_percentualmlt;ena_armazenavel_regiao_percentualmlt"
    _write_csv(f"{raw}/b/ena 2021.csv", shuffled, ["2021-05-06;SL;SUL;11;22;33;44"])
    _write_csv(f"{raw}/b/ena_vazio.csv", ENA_HEADER, [])
    state = JobState(Lake(spark, f"{scratch}/lake"))
    first = run_bronze(spark, ENA, raw, state, T0)
    assert (first.status, first.files, first.rows) == ("SUCCESS", 3, 3)
    rows = {r["id_subsistema"]: r for r in appended_rows(state, ENA, T0).collect()}
    assert rows["SE"]["ena_armazenavel_regiao_percentualmlt"] == " 70 "
    assert rows["NE"]["nom_subsistema"] is None and rows["NE"]["ena_bruta_regiao_mwmed"] == "n/d"
    sl = rows["SL"]
    assert (sl["ena_data"], sl["ena_bruta_regiao_mwmed"], sl["ena_armazenavel_regiao_mwmed"]) == ("2021-05-06", "22", "11")
    assert sl["source_file"].endswith("ena%202021.csv")
    second = run_bronze(spark, ENA, raw, state, T0 + dt.timedelta(hours=1))
    assert (second.status, second.files, second.rows) == ("SUCCESS", 0, 0)
    runs = state.runs().where(F.col("job_name") == ENA.bronze_job)
    assert runs.where("status = 'RUNNING'").count() == 0 and runs.count() == 2


def test_bronze_missing_column_fails_the_run(spark, scratch):
    raw = f"{scratch}/raw"
    _write_csv(f"{raw}/ena_x.csv", "id_subsistema;nom_subsistema", ["SE;S"])
    state = JobState(Lake(spark, f"{scratch}/lake"))
    with pytest.raises(BronzeFailed, match="ena_data"):
        run_bronze(spark, ENA, raw, state, T0)
    assert state.last_run_status(ENA.bronze_job) == "FAILED"


def test_reconcile_restores_ledger_so_rerun_adds_nothing(spark, scratch):
    raw = f"{scratch}/raw"
    _write_load(f"{raw}/a.parquet", "string", [("SE", "S", dt.datetime(2024, 1, 1), "1")])
    state = JobState(Lake(spark, f"{scratch}/lake"))
    run_bronze(spark, LOAD, raw, state, T0)
    # Simulate a stop after the data append: the ledger row is lost, the run stays open.
    lake = state.lake
    ledger = lake.read("processed_files")
    lake2 = Lake(spark, f"{scratch}/lake2")
    state2 = JobState(lake2)
    state2.ensure()
    lake2.ensure("bronze_load", lake.schema("bronze_load"))
    lake2.append("bronze_load", lake.read("bronze_load"), ("id_subsistema", "event_month"))
    state2.start_run(LOAD.bronze_job)
    assert ledger.count() == 1
    added = reconcile(spark, LOAD, state2, raw).collect()
    assert [(r["job_name"], r["kind"]) for r in added] == [("bronze_load", "ledger")]
    assert run_bronze(spark, LOAD, raw, state2).rows == 0


def test_ensure_inferred_table(spark, scratch):
    from voltlake.plans.tables import ensure_inferred_table

    lake = Lake(spark, f"{scratch}/lake")
    os.makedirs(f"{scratch}/empty")
    assert ensure_inferred_table(lake, "t0", f"{scratch}/empty", "csv") is False and not lake.exists("t0")
    _write_csv(f"{scratch}/raw/a.csv", "id_subsistema;val", ["SE;1.5", "NE;2"])
    assert ensure_inferred_table(lake, "t", f"{scratch}/raw", "csv") is True
    assert [f.name for f in lake.schema("t").fields] == [
        "id_subsistema", "val", "ingestion_timestamp", "source_file", "event_month"]
    assert lake.schema("t")["val"].dataType.simpleString() == "double"
    assert ensure_inferred_table(lake, "t", f"{scratch}/raw", "csv") is False
    with pytest.raises(ValueError):
        ensure_inferred_table(lake, "t2", f"{scratch}/raw", "xml")
