"""Job state: file ledger, run log and high-water marks as append-only tables.

* ``processed_files``: one row per successful file ingestion.
* ``job_runs``: a run appends a RUNNING event when it starts and a final
  event (SUCCESS or FAILED, with its end time) under the same ``run_id``; the
  current state of a run is its latest event.
* ``job_watermark``: every advance of a mark is a new row; the current mark
  of a job is its latest row.

No table is rewritten in place, so a crash can only leave an event missing,
never a half-updated table; :func:`reconcile` repairs the missing events.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from voltlake.functions import normalize_path
from voltlake.operators.ledger import SUCCESS
from voltlake.plans.state_reports import current_marks
from voltlake.plans.tables import Lake

LEDGER = "processed_files"
RUNS = "job_runs"
MARKS = "job_watermark"

LEDGER_SCHEMA = StructType([
    StructField("job_name", StringType()),
    StructField("file_path", StringType()),
    StructField("ingestion_time", TimestampNTZType()),
    StructField("status", StringType()),
    StructField("file_size", LongType()),
    StructField("file_modified_at", TimestampNTZType()),
])
RUNS_SCHEMA = StructType([
    StructField("job_name", StringType()),
    StructField("start_time", TimestampNTZType()),
    StructField("end_time", TimestampNTZType()),
    StructField("status", StringType()),
    StructField("run_id", LongType()),
])
MARKS_SCHEMA = StructType([
    StructField("job_name", StringType()),
    StructField("table_name", StringType()),
    StructField("last_processed_timestamp", TimestampNTZType()),
    StructField("updated_at", TimestampNTZType()),
])


def now() -> dt.datetime:
    """Wall-clock time as a zoneless UTC timestamp."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class JobState:
    lake: Lake

    def ensure(self) -> None:
        """Create the three control tables if absent."""
        self.lake.ensure(LEDGER, LEDGER_SCHEMA)
        self.lake.ensure(RUNS, RUNS_SCHEMA)
        self.lake.ensure(MARKS, MARKS_SCHEMA)

    # --- run log -------------------------------------------------------
    def _append_run(self, job: str, start, end, status: str, run_id: int) -> None:
        spark = self.lake.spark
        row = spark.createDataFrame([(job, start, end, status, run_id)], RUNS_SCHEMA)
        self.lake.append(RUNS, row)

    def start_run(self, job: str, start: dt.datetime | None = None) -> tuple[int, dt.datetime]:
        start = start or now()
        run_id = time.time_ns() // 1000
        self._append_run(job, start, None, "RUNNING", run_id)
        return run_id, start

    def finish_run(self, job: str, run_id: int, start: dt.datetime, status: str) -> None:
        self._append_run(job, start, now(), status, run_id)

    @contextmanager
    def logged_run(self, job: str) -> Iterator[dt.datetime]:
        """A run that is RUNNING inside the ``with`` block and then SUCCESS, or FAILED
        if the block raises. Gives its start."""
        run_id, start = self.start_run(job)
        try:
            yield start
        except BaseException:
            self.finish_run(job, run_id, start, "FAILED")
            raise
        self.finish_run(job, run_id, start, SUCCESS)

    def runs(self) -> DataFrame:
        """Current state of every run: the latest event per run_id (a final
        event outranks RUNNING); rows without a run_id stand alone."""
        events = self.lake.read(RUNS)
        keyed = events.where(F.col("run_id").isNotNull())
        latest = keyed.groupBy("run_id").agg(
            F.max(F.struct(
                (F.col("status") != "RUNNING").alias("final"), "end_time", "status", "job_name", "start_time",
            )).alias("w")
        ).select("w.job_name", "w.start_time", "w.end_time", "w.status", "run_id")
        return latest.unionByName(events.where(F.col("run_id").isNull()))

    def last_run_status(self, job: str) -> str | None:
        """Status of the job's latest run (called before a run starts, this
        is the previous run), or None for a job that never ran."""
        row = (
            self.runs().where(F.col("job_name") == job)
            .orderBy(F.col("start_time").desc(), F.col("run_id").desc_nulls_last())
            .select("status").limit(1).collect()
        )
        return row[0]["status"] if row else None

    # --- ledger ----------------------------------------------------------
    def ledger(self) -> DataFrame:
        return self.lake.read(LEDGER)

    def record_files(self, entries: DataFrame) -> None:
        self.lake.append(LEDGER, entries)

    # --- marks -----------------------------------------------------------
    def marks(self) -> DataFrame:
        return self.lake.read(MARKS)

    def current_mark(self, job: str) -> dt.datetime | None:
        row = current_marks(self.marks().where(F.col("job_name") == job)).select(
            "last_processed_timestamp"
        ).collect()
        return row[0][0] if row else None

    def append_mark(self, job: str, table_label: str, mark: dt.datetime, at: dt.datetime | None = None) -> None:
        spark = self.lake.spark
        row = spark.createDataFrame([(job, table_label, mark, at or now())], MARKS_SCHEMA)
        self.lake.append(MARKS, row)


def seed_control_tables(state: JobState, ledger: DataFrame | None = None, runs: DataFrame | None = None,
                        marks: DataFrame | None = None) -> None:
    """Load existing control rows (e.g. from an earlier deployment)."""
    state.ensure()
    for name, df in ((LEDGER, ledger), (RUNS, runs), (MARKS, marks)):
        if df is not None:
            state.lake.append(name, df)


def unrecorded_sources(bronze: DataFrame, ledger: DataFrame, job: str) -> DataFrame:
    """Distinct bronze ``source_file`` values the job's SUCCESS ledger lacks.

    After a stop between the data append and the ledger append these are the
    files whose rows landed but were never recorded.
    """
    done = (
        ledger.where((F.col("job_name") == job) & (F.col("status") == SUCCESS))
        .select(normalize_path("file_path").alias("path")).distinct()
    )
    files = bronze.select("source_file").distinct()
    return files.join(done, normalize_path(files["source_file"]) == done["path"], "left_anti")
