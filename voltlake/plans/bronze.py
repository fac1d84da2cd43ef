"""Bronze job: ingest new raw files of one dataset in a single append.

Steps, for any dataset spec:

1. open a run (RUNNING event);
2. if the job's previous run did not succeed, rebuild missing ledger rows
   from bronze ``source_file`` (a stop between data and ledger append);
3. list the raw folder and anti-join the ledger: only new paths are kept;
4. read every new file in one plan (CSV by header, Parquet by footer group),
   align to the bronze schema and add lineage;
5. append all rows in one write, partitioned by the spec's identity columns
   and the event month; row count observed on the write;
6. append one SUCCESS ledger row per ingested file, then close the run.

A run with no new file appends nothing and closes as SUCCESS.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from voltlake.functions import event_month, listed_path, normalize_path, parse_day_or_instant, utc_instant, zoneless
from voltlake.operators.conform import MissingColumnsError, add_lineage
from voltlake.operators.ledger import SUCCESS, changed_files, ledger_entries, new_files
from voltlake.plans.datasets import DatasetSpec, bronze_name
from voltlake.plans.state import JobState, unrecorded_sources
from voltlake.plans.tables import Lake, by_folder, in_folders
from voltlake.sources.schema_infer import columns_of_files
from voltlake.sources.tables import shared_dir
from voltlake.sources.readers import list_files, missing_header_columns, read_csv_by_header, scan_parquet_grouped

LINEAGE = [StructField("source_file", StringType()), StructField("ingestion_timestamp", TimestampType())]


@dataclass
class BronzeResult:
    job: str
    status: str
    files: int = 0
    rows: int = 0
    run_time: dt.datetime | None = None
    repaired_files: int = 0
    error: str | None = None
    new_paths: list[str] = field(default_factory=list)
    # The rows this run appended, as the plan that produced them: a pure
    # function of the new files' content, so it can be re-read without
    # listing the (possibly large) bronze table.
    batch: DataFrame | None = None


def bronze_table_schema(spec: DatasetSpec, found: StructType | None = None) -> StructType:
    """Bronze columns: the dataset's, others ``found`` in its files, lineage, then the
    event month."""
    declared = {f.name for f in spec.bronze_schema.fields}
    more = [f for f in found.fields if f.name not in declared] if found is not None else []
    return in_folders(StructType(
        list(spec.bronze_schema.fields) + more + LINEAGE + [StructField("event_month", StringType())]
    ), spec.partition_columns)


def ensure_bronze(spark: SparkSession, spec: DatasetSpec, files: DataFrame, lake: Lake) -> bool:
    """Create the bronze table unless it exists, with every column that any of ``files``
    (``file_path``) has, so that none is lost. Returns whether it was created."""
    if lake.exists(bronze_name(spec)):
        return False
    return lake.ensure(bronze_name(spec), bronze_table_schema(spec, columns_of_files(spark, files, spec.file_format)))


def stored_columns(spec: DatasetSpec, lake: Lake) -> StructType:
    """The columns of the bronze table that come from raw files."""
    own = {f.name for f in LINEAGE} | {"event_month"}
    return StructType([f for f in lake.schema(bronze_name(spec)).fields if f.name not in own])


def partition_columns(spec: DatasetSpec) -> tuple[str, ...]:
    return (*spec.partition_columns, "event_month")


def event_time_of(spec: DatasetSpec, df: DataFrame):
    col = F.col(spec.event_time)
    dtype = df.schema[spec.event_time].dataType
    return parse_day_or_instant(col) if isinstance(dtype, StringType) else col


def read_new_files(spark: SparkSession, spec: DatasetSpec, files: DataFrame, paths: list[str],
                   target: StructType | None = None) -> DataFrame:
    """All rows of the new files, aligned to ``target`` (default: the dataset's
    columns), with the scan's ``source_file``. A file must have the dataset's
    columns; others that it lacks are NULL."""
    target = target or spec.bronze_schema
    needed = [f.name for f in spec.bronze_schema.fields]
    if spec.file_format == "csv":
        missing = missing_header_columns(files, needed)
        if missing:
            raise MissingColumnsError(f"files lack header column(s): {missing[:5]}")
        return read_csv_by_header(spark, files, paths, [f.name for f in target.fields])
    if spec.file_format == "parquet":
        return scan_parquet_grouped(spark, files, lambda df: align_to_schema_keep(df, target, needed))
    raise ValueError(f"unknown file format {spec.file_format!r}")


def align_to_schema_keep(df: DataFrame, target: StructType, needed: list[str]) -> DataFrame:
    """Align raw columns as bronze stores them (text stays text: a double
    measure becomes its decimal text), keeping ``source_file``."""
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    missing = [name for name in needed if name.lower() not in by_lower]
    if missing:
        raise MissingColumnsError(f"batch lacks target column(s): {', '.join(missing)}")
    cols = []
    for f in target.fields:
        src = by_lower.get(f.name.lower())
        c = F.col(f"`{src.name}`") if src else F.lit(None)
        cols.append((c if src and src.dataType == f.dataType else c.try_cast(f.dataType)).alias(f.name))
    return df.select(*cols, "source_file")


def reconcile_ledger(spark: SparkSession, spec: DatasetSpec, state: JobState, bronze: DataFrame,
                     listing: DataFrame, at: dt.datetime) -> DataFrame:
    """Record files whose rows are in bronze but not in the ledger.

    Returns the ledger rows appended, checkpointed to the shared folder so the
    answer does not change once the ledger has grown.
    """
    missing = unrecorded_sources(bronze, state.ledger(), spec.bronze_job)
    entries = missing.join(listing, normalize_path(missing["source_file"]) == normalize_path(listing["file_path"]),
                           "left").select(
        F.lit(spec.bronze_job).alias("job_name"),
        F.coalesce(listing["file_path"], missing["source_file"]).alias("file_path"),
        zoneless(at).alias("ingestion_time"),
        F.lit(SUCCESS).alias("status"),
        listing["size_bytes"].alias("file_size"),
        listing["modified_at"].alias("file_modified_at"),
    ).checkpoint()
    if not entries.isEmpty():
        state.record_files(entries)
    return entries


def with_lineage(spec: DatasetSpec, rows: DataFrame, run_time: dt.datetime) -> DataFrame:
    """``rows`` (with ``source_file``) as the bronze table stores them."""
    batch = add_lineage(rows, run_time, F.col("source_file"))
    return batch.withColumn("event_month", event_month(event_time_of(spec, batch)))


def run_bronze(spark: SparkSession, spec: DatasetSpec, raw_dir: str, state: JobState,
               run_time: dt.datetime | None = None) -> BronzeResult:
    """Ingest the new files of ``raw_dir`` into the spec's bronze table."""
    lake = state.lake
    state.ensure()
    shared_dir(spark)
    previous = state.last_run_status(spec.bronze_job)
    run_id, start = state.start_run(spec.bronze_job)
    run_time = run_time or start
    result = BronzeResult(spec.bronze_job, "RUNNING", run_time=run_time)
    try:
        listing = list_files(spark, raw_dir)
        ensure_bronze(spark, spec, listing, lake)
        if previous is not None and previous != SUCCESS:
            result.repaired_files = reconcile_ledger(
                spark, spec, state, lake.read(bronze_name(spec)), listing, run_time
            ).count()
        # Materialised once: the ledger this anti-join reads is appended below.
        # Only new paths reach the driver, as the file readers take a path list.
        new_rows = new_files(listing, state.ledger(), spec.bronze_job).select(
            "file_path", "size_bytes", "modified_at"
        ).collect()
        new = spark.createDataFrame(new_rows, "file_path string, size_bytes bigint, modified_at timestamp_ntz")
        paths = [r["file_path"] for r in new_rows]
        result.new_paths = paths
        if paths:
            rows = read_new_files(spark, spec, new, paths, stored_columns(spec, lake))
            batch = with_lineage(spec, rows, run_time)
            obs = Observation(f"bronze_{spec.name}_{run_id}")
            lake.append(bronze_name(spec), batch, partition_columns(spec), obs, [F.count(F.lit(1)).alias("rows")])
            result.rows = int(obs.get.get("rows", 0))
            result.batch = batch.select(*[f.name for f in spec.bronze_schema.fields], "source_file",
                                        "ingestion_timestamp")
            state.record_files(ledger_entries(new, spec.bronze_job, run_time))
        result.files = len(paths)
        state.finish_run(spec.bronze_job, run_id, start, SUCCESS)
        result.status = SUCCESS
    except Exception as exc:
        state.finish_run(spec.bronze_job, run_id, start, "FAILED")
        result.status = "FAILED"
        result.error = f"{type(exc).__name__}: {exc}"
        raise BronzeFailed(result) from exc
    return result


def reingest_changed(spark: SparkSession, spec: DatasetSpec, raw_dir: str, state: JobState,
                     run_time: dt.datetime | None = None) -> int:
    """Replace the bronze rows of files that were rewritten after their ingestion.

    Only data files that hold such rows are written anew; rows of other raw files in
    them stay as they are. Readers see the old rows until all new ones are stored. A
    stop before the ledger is written leaves the files listed as changed, and the next
    run replaces their rows again. Returns the number of raw files read.
    """
    lake, name = state.lake, bronze_name(spec)
    shared_dir(spark)
    state.ensure()
    with state.logged_run(spec.bronze_job) as start:
        listing = list_files(spark, raw_dir)
        rows = changed_files(listing, state.ledger(), spec.bronze_job).select(
            "file_path", F.col("listed_size").alias("size_bytes"), F.col("listed_modified_at").alias("modified_at")
        ).collect()
        if not rows:
            return 0
        run_time = run_time or start
        changed = spark.createDataFrame(rows, "file_path string, size_bytes bigint, modified_at timestamp_ntz")
        raw = changed.select(listed_path("file_path").alias("raw_file"))
        stored = lake.read_with_files(name)
        of_changed = normalize_path("source_file") == F.col("raw_file")
        touched = stored.join(raw, of_changed, "left_semi").select("data_file").distinct().checkpoint()
        kept = lake.read_files(name, touched).join(raw, of_changed, "left_anti").drop("data_file")
        fresh = with_lineage(
            spec, read_new_files(spark, spec, changed, [r["file_path"] for r in rows], stored_columns(spec, lake)), run_time
        )
        parts = partition_columns(spec)
        with by_folder(kept.unionByName(fresh), parts) as dealt:
            lake.replace(name, touched, dealt, parts)
        state.record_files(ledger_entries(changed, spec.bronze_job, run_time))
        return len(rows)


class BronzeFailed(RuntimeError):
    def __init__(self, result: BronzeResult):
        super().__init__(result.error)
        self.result = result


def appended_rows(state: JobState, spec: DatasetSpec, run_time) -> DataFrame:
    """Rows a bronze run appended: its ``ingestion_timestamp`` is the run's."""
    t = state.lake.read(bronze_name(spec))
    cols = [f.name for f in spec.bronze_schema.fields] + ["source_file", "ingestion_timestamp"]
    return t.where(F.col("ingestion_timestamp") == utc_instant(run_time)).select(*cols)

