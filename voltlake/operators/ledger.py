"""File ledger operators: which listed files are new, changed, orphaned.

The ledger (``processed_files``) is an append-only table of ingestion events.
A file is identified by its path alone, but the same file is spelled three
ways (``file:/a b``, ``file:/a%20b``, ``file:///a%20b``) by different Spark
APIs, so every comparison goes through :func:`normalize_path`.

All operators are joins and aggregations over the listing and the ledger; no
path list is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions import is_data_file, normalize_path, zoneless

SUCCESS = "SUCCESS"


def data_files(raw_files: DataFrame, feed_name: str | None = None) -> DataFrame:
    """Listing entries a reader treats as data (not hidden, not empty)."""
    df = raw_files
    if feed_name is not None:
        df = df.where(F.col("feed_name") == F.lit(feed_name))
    return df.where(is_data_file("file_name", "size_bytes"))


def successful_paths(ledger: DataFrame, job_name: str) -> DataFrame:
    """Distinct normalised paths a job ingested with status exactly SUCCESS."""
    return (
        ledger.where((F.col("job_name") == F.lit(job_name)) & (F.col("status") == F.lit(SUCCESS)))
        .select(normalize_path("file_path").alias("path"))
        .distinct()
    )


def new_files(listing: DataFrame, ledger: DataFrame, job_name: str) -> DataFrame:
    """Listed files the job has not ingested successfully (left anti-join)."""
    done = successful_paths(ledger, job_name)
    return listing.join(done, normalize_path(listing["file_path"]) == done["path"], "left_anti")


def changed_files(listing: DataFrame, ledger: DataFrame, job_name: str) -> DataFrame:
    """Ingested files whose listing is larger/smaller or newer than recorded.

    The recorded state is the latest SUCCESS row (ties: larger size) that has a
    size or a modification time; older rows without either say nothing.
    """
    recorded = (
        ledger.where(
            (F.col("job_name") == F.lit(job_name))
            & (F.col("status") == F.lit(SUCCESS))
            & (F.col("file_size").isNotNull() | F.col("file_modified_at").isNotNull())
        )
        .groupBy(normalize_path("file_path").alias("path"))
        .agg(F.max(F.struct("ingestion_time", "file_size", "file_modified_at")).alias("r"))
    )
    joined = listing.join(recorded, normalize_path(listing["file_path"]) == recorded["path"])
    return joined.where(
        (F.col("size_bytes") != F.col("r.file_size"))
        | (F.col("modified_at") > F.col("r.file_modified_at"))
    ).select(
        "file_path",
        F.col("r.file_size").alias("recorded_size"),
        F.col("size_bytes").alias("listed_size"),
        F.col("r.file_modified_at").alias("recorded_modified_at"),
        F.col("modified_at").alias("listed_modified_at"),
    )


def ledger_state(ledger: DataFrame) -> DataFrame:
    """Current ledger: one row per (job, normalised path) of SUCCESS rows."""
    return (
        ledger.where(F.col("status") == F.lit(SUCCESS))
        .groupBy("job_name", normalize_path("file_path").alias("path"))
        .agg(
            F.max("ingestion_time").alias("last_ingestion_time"),
            F.count(F.lit(1)).alias("recorded_rows"),
            F.count_distinct("file_path").alias("spellings"),
            F.max(
                F.when(F.col("file_size").isNotNull(), F.struct("ingestion_time", "file_size"))
            ).getField("file_size").alias("file_size"),
        )
    )


def orphan_entries(ledger: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Ledger keys (any status) whose file is not in the listing any more."""
    listed = raw_files.select(normalize_path("file_path").alias("path")).distinct()
    keys = ledger.groupBy("job_name", normalize_path("file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.max("ingestion_time").alias("last_ingestion_time"),
    )
    return keys.join(listed, "path", "left_anti").select(
        "job_name", "path", "ledger_rows", "last_ingestion_time"
    )


def _listing_with_jobs(raw_files: DataFrame, jobs: dict[str, str]) -> DataFrame:
    """Data files of the given feeds, each tagged with its bronze job."""
    mapping = F.create_map(*[F.lit(x) for kv in jobs.items() for x in kv])
    return data_files(raw_files).where(F.col("feed_name").isin(list(jobs))).withColumn(
        "job_name", mapping[F.col("feed_name")]
    )


def _with_success_flag(listing: DataFrame, ledger: DataFrame, jobs: dict[str, str]) -> DataFrame:
    done = (
        ledger.where((F.col("status") == F.lit(SUCCESS)) & F.col("job_name").isin(list(jobs.values())))
        .select(F.col("job_name").alias("done_job"), normalize_path("file_path").alias("done_path"))
        .distinct()
        .withColumn("ingested", F.lit(True))
    )
    cond = (listing["job_name"] == done["done_job"]) & (
        normalize_path(listing["file_path"]) == done["done_path"]
    )
    return listing.join(done, cond, "left").withColumn("ingested", F.coalesce("ingested", F.lit(False)))


def file_backlog(raw_files: DataFrame, ledger: DataFrame, jobs: dict[str, str]) -> DataFrame:
    """Per bronze job: files listed, already ingested, still new; bytes new."""
    flagged = _with_success_flag(_listing_with_jobs(raw_files, jobs), ledger, jobs)
    counts = flagged.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("files_listed"),
        F.count_if("ingested").alias("files_processed"),
        F.count_if(~F.col("ingested")).alias("files_new"),
        F.sum(F.when(~F.col("ingested"), F.col("size_bytes"))).alias("bytes_new"),
    )
    spark = raw_files.sparkSession
    all_jobs = spark.range(1).select(F.explode(F.array(*[F.lit(j) for j in jobs.values()])).alias("job_name"))
    return all_jobs.join(counts, "job_name", "left").select(
        "job_name",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
          for c in ("files_listed", "files_processed", "files_new", "bytes_new")],
    )


def ledger_entries(new: DataFrame, job_name: str, run_time) -> DataFrame:
    """The SUCCESS rows a bronze run appends for the files it ingested."""
    return new.select(
        F.lit(job_name).alias("job_name"),
        "file_path",
        zoneless(run_time).alias("ingestion_time"),
        F.lit(SUCCESS).alias("status"),
        F.col("size_bytes").alias("file_size"),
        F.col("modified_at").alias("file_modified_at"),
    )


def ingestion_lag(raw_files: DataFrame, ledger: DataFrame, jobs: dict[str, str]) -> DataFrame:
    """Per feed: files, ingested, pending and hours from publication to the
    first SUCCESS ingestion at or after the file's modification time."""
    listing = _listing_with_jobs(raw_files, jobs).select(
        "feed_name", "job_name", "file_path", "modified_at",
        normalize_path("file_path").alias("path"),
    )
    ok = ledger.where(F.col("status") == F.lit(SUCCESS)).select(
        F.col("job_name").alias("l_job"),
        normalize_path("file_path").alias("l_path"),
        "ingestion_time",
    )
    cond = (
        (listing["job_name"] == ok["l_job"])
        & (listing["path"] == ok["l_path"])
        & (ok["ingestion_time"] >= listing["modified_at"])
    )
    first = (
        listing.join(ok, cond, "left")
        .groupBy("feed_name", "file_path", "modified_at")
        .agg(F.min("ingestion_time").alias("first_ingestion"))
    )
    lag_hours = F.timestamp_diff("MICROSECOND", F.col("modified_at"), F.col("first_ingestion")) / 3.6e9
    return first.groupBy("feed_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count("first_ingestion").alias("ingested"),
        (F.count(F.lit(1)) - F.count("first_ingestion")).alias("pending"),
        F.avg(lag_hours).alias("avg_lag_hours"),
        F.max(lag_hours).alias("max_lag_hours"),
    )


def fill_sizes(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """``ledger`` with missing sizes and modification times of ingested files
    taken from ``listing``.

    A file modified after its ingestion is no longer what was ingested, so it
    fills nothing. Two listed files for one ledger row are an error.
    """
    files = listing.groupBy(normalize_path("file_path").alias("_path")).agg(
        F.collect_list(F.struct("modified_at", "size_bytes")).alias("_files")  # spellings of one path
    )
    gap = (F.col("status") == F.lit(SUCCESS)) & (F.col("file_size").isNull() | F.col("file_modified_at").isNull())
    found = F.filter("_files", lambda f: f["modified_at"] <= F.col("ingestion_time"))
    only = F.when(F.size(found) > 1, F.raise_error("two listed files for one ledger row")).otherwise(F.get(found, F.lit(0)))
    fills = {"file_size": "size_bytes", "file_modified_at": "modified_at"}
    filled = ledger.join(files, normalize_path(ledger["file_path"]) == files["_path"], "left").withColumn(
        "_file", F.when(gap & F.col("_files").isNotNull(), only)
    )
    return filled.select(*[
        F.coalesce(F.col(c), F.col("_file")[fills[c]]).alias(c) if c in fills else F.col(c) for c in ledger.columns
    ])


def ledger_differences(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files that only one of the bronze tables and their ledger knows.

    ``stored`` has ``job_name, file_path, rows``: how many rows of a file the
    job's table holds.
    """
    def side(df: DataFrame, stored_rows, ledger_rows) -> DataFrame:
        return df.select("job_name", normalize_path("file_path").alias("path"),
                         stored_rows.cast("long").alias("bronze_rows"), ledger_rows.cast("long").alias("ledger_rows"))

    both = side(stored, F.col("rows"), F.lit(0)).unionByName(
        side(ledger.where(F.col("status") == F.lit(SUCCESS)), F.lit(0), F.lit(1))
    )
    return both.groupBy("job_name", "path").agg(
        F.sum("bronze_rows").alias("bronze_rows"), F.sum("ledger_rows").alias("ledger_rows")
    ).where("bronze_rows = 0 OR ledger_rows = 0").select(
        "job_name", "path",
        F.when(F.col("ledger_rows") == 0, "not_in_ledger").otherwise("no_bronze_rows").alias("problem"),
        "bronze_rows", "ledger_rows",
    )
