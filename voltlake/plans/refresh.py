"""Restart repair and the all-datasets refresh.

``reconcile`` repairs the state a stop between a data append and its state
append leaves behind: ledger rows are rebuilt from bronze lineage and the
mark from silver's largest event time, so the next runs add no duplicates.

``refresh_all`` takes every dataset from feed to silver. Feeds are validated
before anything is fetched; a failed stage is reported and the later stages
still run on whatever has landed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.ledger import SUCCESS
from voltlake.plans.bronze import BronzeFailed, reconcile_ledger, run_bronze
from voltlake.plans.datasets import DatasetSpec, bronze_name
from voltlake.plans.silver import SilverFailed, reconcile_mark, run_silver
from voltlake.plans.state import JobState, now
from voltlake.sources.fetch import download, filesystem_for
from voltlake.sources.manifest import period_manifest, validate_feeds
from voltlake.sources.readers import list_files

STATE_ROWS = "job_name string, kind string, value string"


def reconcile(spark: SparkSession, spec: DatasetSpec, state: JobState, raw_dir: str,
              at: dt.datetime | None = None) -> DataFrame:
    """Repair a dataset's state after an unfinished run; returns the state
    rows added as ``(job_name, kind, value)``: 'ledger' rows name files,
    'mark' rows give the new mark as ``YYYY-MM-DD HH:MM:SS``."""
    at = at or now()
    state.ensure()
    added = spark.createDataFrame([], STATE_ROWS)
    lake = state.lake
    if state.last_run_status(spec.bronze_job) not in (None, SUCCESS) and lake.exists(bronze_name(spec)):
        entries = reconcile_ledger(spark, spec, state, lake.read(bronze_name(spec)), list_files(spark, raw_dir), at)
        added = added.unionByName(entries.select(
            "job_name", F.lit("ledger").alias("kind"), F.col("file_path").alias("value")
        ))
    if state.last_run_status(spec.silver_job) not in (None, SUCCESS):
        mark = reconcile_mark(spark, spec, state, at)
        if mark is not None:
            added = added.unionByName(spark.createDataFrame(
                [(spec.silver_job, "mark", mark.strftime("%Y-%m-%d %H:%M:%S"))], STATE_ROWS
            ))
    return added


@dataclass
class StageResult:
    dataset: str
    stage: str
    status: str
    rows: int
    error: str | None = None
    #: Silver stages: ``(column, nulls, total_rows)`` of what was appended.
    null_profile: list[tuple[str, int, int]] = field(default_factory=list)


class InvalidFeeds(RuntimeError):
    pass


def refresh_all(spark: SparkSession, feeds: DataFrame, specs: list[DatasetSpec], as_of: str,
                raw_root: str, state: JobState) -> list[StageResult]:
    """Download, bronze and silver for every spec, in that order per dataset."""
    problems = validate_feeds(feeds, as_of).collect()
    own = {s.feed_name for s in specs}
    bad = [r for r in problems if r["feed_name"] in own]
    if bad:
        raise InvalidFeeds("; ".join(f"{r['feed_name']}: {r['problem']}" for r in bad))
    state.ensure()
    destinations = {r["feed_name"]: r["destination"] for r in
                    feeds.where(F.col("feed_name").isin(list(own))).select("feed_name", "destination").collect()}
    results: list[StageResult] = []
    for spec in specs:
        raw_dir = f"{raw_root.rstrip('/')}/{destinations[spec.feed_name].strip('/')}"
        fs, local = filesystem_for(raw_dir)
        fs.create_dir(local, recursive=True)
        try:
            got = download(period_manifest(feeds.where(F.col("feed_name") == spec.feed_name), as_of), raw_root)
            results.append(StageResult(spec.name, "download", SUCCESS if got.ok else "FAILED", got.landed))
        except Exception as exc:
            results.append(StageResult(spec.name, "download", "FAILED", 0, f"{type(exc).__name__}: {exc}"))
        try:
            b = run_bronze(spark, spec, raw_dir, state)
            results.append(StageResult(spec.name, "bronze", b.status, b.rows))
        except BronzeFailed as exc:
            results.append(StageResult(spec.name, "bronze", "FAILED", 0, exc.result.error))
        try:
            s = run_silver(spark, spec, state)
        except SilverFailed as exc:
            s = exc.result
        results.append(StageResult(spec.name, "silver", s.status, s.rows, s.error, s.null_profile))
    return results


def results_frame(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.dataset, r.stage, r.status, r.rows) for r in results],
        "dataset string, stage string, status string, rows bigint",
    )


def null_profiles_frame(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    """Missing values in each silver column among the rows that a refresh appended."""
    return spark.createDataFrame(
        [(r.dataset, *column) for r in results for column in r.null_profile],
        "dataset string, column string, nulls bigint, total_rows bigint",
    )


def exit_status(results: list[StageResult]) -> int:
    """Process exit status of a refresh: 1 when any stage failed, else 0."""
    return 1 if any(r.status != SUCCESS for r in results) else 0
