"""Bronze tables built from what files hold, rewritten files, late rows, compaction, and
streams that share a table with batch runs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from voltlake.plans import bronze as bronze_module
from voltlake.plans.bronze import reingest_changed, run_bronze, partition_columns
from voltlake.plans.datasets import ENA, GENERATION, GENERATION_COLUMNS, bronze_name
from voltlake.plans.state import JobState, now
from voltlake.plans.tables import Lake

ENA_HEADER = [f.name for f in ENA.bronze_schema.fields]
ODD_NAMES = ["a[1]", "b{2}", "c*", "d?", "e]}", "f 100%20", "g\\1"]


@pytest.fixture()
def state(spark, scratch):
    return JobState(Lake(spark, f"{scratch}/lake"))


def write_generation(path: str, rows: list[tuple], later: int = 0, **more) -> None:
    """``rows`` of (hour, plant, value); ``later`` seconds on the file's clock."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    columns = {c: pa.array(["x"] * len(rows), pa.string()) for c in GENERATION_COLUMNS}
    columns["din_instante"] = pa.array([None if h is None else dt.datetime(2026, 1, 1) + dt.timedelta(hours=h) for h, _, _ in rows],
                                       pa.timestamp("us"))
    columns["id_ons"] = pa.array([p for _, p, _ in rows], pa.string())
    columns["val_geracao"] = pa.array([v for _, _, v in rows], pa.float64())
    pq.write_table(pa.table(columns | {k: pa.array([v] * len(rows)) for k, v in more.items()}), path)
    os.utime(path, (1_770_000_000 + later,) * 2)


def stored(state) -> Counter:
    rows = state.lake.read(bronze_name(GENERATION)).select("id_ons", "val_geracao").collect()
    return Counter(tuple(r) for r in rows)


def test_files_with_pattern_characters_are_read_once(spark, scratch, state):
    for i, name in enumerate(ODD_NAMES):
        os.makedirs(f"{scratch}/csv", exist_ok=True)
        with open(f"{scratch}/csv/{name}.csv", "w", encoding="utf-8") as f:
            f.write(f"{';'.join(ENA_HEADER)}\nSE;S;2026-01-01;{i};1;1;1\n")
        write_generation(f"{scratch}/parquet/{name}.parquet", [(0, name, float(i))])
    assert run_bronze(spark, ENA, f"{scratch}/csv", state).rows == len(ODD_NAMES)
    assert run_bronze(spark, GENERATION, f"{scratch}/parquet", state).rows == len(ODD_NAMES)
    assert run_bronze(spark, GENERATION, f"{scratch}/parquet", state).rows == 0
    assert stored(state) == Counter((n, float(i)) for i, n in enumerate(ODD_NAMES))


def grow(folder: str) -> None:
    write_generation(f"{folder}/a.parquet", [(0, "a", 1.0), (1, "a", 2.0), (2, "new", 3.0)], later=60)


def test_rewritten_files_replace_their_rows(spark, scratch, state):
    raw = f"{scratch}/raw"
    write_generation(f"{raw}/a.parquet", [(0, "a", 1.0), (1, "a", 9.0)])
    write_generation(f"{raw}/b.parquet", [(0, "b", 5.0)] * 2)
    run_bronze(spark, GENERATION, raw, state)
    grow(raw)
    assert run_bronze(spark, GENERATION, raw, state).rows == 0
    assert reingest_changed(spark, GENERATION, raw, state) == 1
    want = Counter({("a", 1.0): 1, ("a", 2.0): 1, ("new", 3.0): 1, ("b", 5.0): 2})
    assert stored(state) == want
    assert reingest_changed(spark, GENERATION, raw, state) == 0
    assert run_bronze(spark, GENERATION, raw, state).rows == 0 and stored(state) == want


@pytest.mark.parametrize("stops_at", ["replace", "ledger"])
def test_reingestion_that_stops_is_made_good(spark, scratch, state, monkeypatch, stops_at):
    raw = f"{scratch}/raw"
    write_generation(f"{raw}/a.parquet", [(0, "a", 1.0), (1, "a", 9.0)])
    run_bronze(spark, GENERATION, raw, state)
    grow(raw)

    def stop(*args, **more):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(*((Lake, "replace") if stops_at == "replace" else (bronze_module, "ledger_entries")), stop)
        with pytest.raises(RuntimeError, match="stopped"):
            reingest_changed(spark, GENERATION, raw, state)
    assert state.last_run_status(GENERATION.bronze_job) == "FAILED"
    assert reingest_changed(spark, GENERATION, raw, state) == 1
    assert stored(state) == Counter([("a", 1.0), ("a", 2.0), ("new", 3.0)])
