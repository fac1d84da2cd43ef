"""Reports over the control tables: marks, runs, and silver replays.

The mark log and run log are append-only; their current state is derived on
read. The replay reports answer what the high-water-mark rule does to files
that arrive one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.functions import parse_decimal
from voltlake.operators.ledger import data_files
from voltlake.operators.merge import latest_per_key, merge_update, merge_upsert
from voltlake.plans.load_reports import _DEC
from voltlake.sources.tables import read_input

MARK_COLUMNS = ["job_name", "table_name", "last_processed_timestamp", "updated_at"]
UPSERT_CUTOFF = "2026-01-01 00:00:00"
CLOSE_JOB = "silver_ena_subsystem"
CLOSE_STATUS = "FAILED"
CLOSE_END_TIME = "2026-12-31 00:00:00"
STALE_AS_OF = "2026-12-31 00:00:00"


def current_marks(marks: DataFrame) -> DataFrame:
    """Current row per job: latest updated_at, then larger mark (NULL lowest),
    then larger table_name; ``marks`` counts the job's log rows."""
    cur = latest_per_key(
        marks, ["job_name"],
        [F.col("updated_at"), F.col("last_processed_timestamp"), F.col("table_name")],
        ["table_name", "last_processed_timestamp", "updated_at"],
    )
    return cur.withColumnRenamed("_n", "marks")


def current_watermarks(spark: SparkSession, root: str) -> DataFrame:
    return current_marks(read_input(spark, root, "job_watermark")).select(*MARK_COLUMNS, "marks")


CURRENT_WATERMARKS_SQL = """
SELECT job_name, table_name, last_processed_timestamp, updated_at, marks FROM (
  SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY updated_at DESC,
                               last_processed_timestamp DESC NULLS LAST, table_name DESC) AS rn,
         count(*) OVER (PARTITION BY job_name) AS marks
  FROM job_watermark)
WHERE rn = 1
"""


def upsert_watermarks(spark: SparkSession, root: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Marks before ``cutoff`` as the target table, later ones as the batch."""
    log = read_input(spark, root, "job_watermark")
    ts = F.lit(cutoff).cast("timestamp_ntz")
    target = current_marks(log.where(F.col("updated_at") < ts)).select(*MARK_COLUMNS)
    source = current_marks(log.where(F.col("updated_at") >= ts)).select(*MARK_COLUMNS)
    return merge_upsert(target, source, ["job_name"])


UPSERT_WATERMARKS_SQL = f"""
WITH r AS (
  SELECT *, updated_at >= TIMESTAMP '{UPSERT_CUTOFF}' AS is_src,
         row_number() OVER (PARTITION BY job_name, updated_at >= TIMESTAMP '{UPSERT_CUTOFF}'
                            ORDER BY updated_at DESC, last_processed_timestamp DESC NULLS LAST,
                                     table_name DESC) AS rn
  FROM job_watermark
), s AS (SELECT * FROM r WHERE is_src AND rn = 1),
t AS (SELECT * FROM r WHERE NOT is_src AND rn = 1)
SELECT job_name, table_name, last_processed_timestamp, updated_at FROM s
UNION ALL
SELECT job_name, table_name, last_processed_timestamp, updated_at FROM t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.job_name = t.job_name)
"""


def close_runs(runs: DataFrame, job_name: str, status: str, end_time) -> DataFrame:
    """Give every RUNNING row of the job a final status and end time."""
    matches = (F.col("job_name") == F.lit(job_name)) & (F.col("status") == F.lit("RUNNING"))
    return merge_update(runs, matches, {
        "status": F.lit(status),
        "end_time": F.lit(end_time).cast("timestamp_ntz"),
    })


def close_running_runs(spark: SparkSession, root: str, job_name: str = CLOSE_JOB, status: str = CLOSE_STATUS,
                       end_time: str = CLOSE_END_TIME) -> DataFrame:
    runs = read_input(spark, root, "job_runs").select("job_name", "start_time", "end_time", "status", "run_id")
    return close_runs(runs, job_name, status, end_time)


CLOSE_RUNNING_RUNS_SQL = f"""
SELECT job_name, start_time,
       CASE WHEN job_name = '{CLOSE_JOB}' AND status = 'RUNNING' THEN TIMESTAMP '{CLOSE_END_TIME}' ELSE end_time END AS end_time,
       CASE WHEN job_name = '{CLOSE_JOB}' AND status = 'RUNNING' THEN '{CLOSE_STATUS}' ELSE status END AS status,
       run_id
FROM job_runs
"""


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Per job: run counts by status, durations, and the latest run's status."""
    runs = read_input(spark, root, "job_runs")
    dur = F.when(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull(),
        F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")) / 1e6,
    )
    # Latest start wins; ties: larger run_id, then the smallest status.
    w = Window.partitionBy("job_name").orderBy(
        F.col("start_time").desc_nulls_last(), F.col("run_id").desc_nulls_last(), F.col("status").asc_nulls_last()
    )
    last = runs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "job_name", F.col("status").alias("last_status")
    )
    agg = runs.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "RUNNING").alias("running"),
        F.avg(dur).alias("avg_seconds"),
        F.max(dur).alias("max_seconds"),
        F.max("start_time").alias("last_start"),
    )
    return agg.join(last, "job_name")


RUN_HISTORY_SQL = """
WITH l AS (
  SELECT job_name, status AS last_status FROM (
    SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY start_time DESC NULLS LAST,
                                 run_id DESC NULLS LAST, status ASC) AS rn FROM job_runs)
  WHERE rn = 1
)
SELECT job_name, count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status = 'RUNNING') AS running,
       avg(date_diff('microsecond', start_time, end_time) / 1e6) AS avg_seconds,
       max(date_diff('microsecond', start_time, end_time) / 1e6) AS max_seconds,
       max(start_time) AS last_start, any_value(l.last_status) AS last_status
FROM job_runs JOIN l USING (job_name) GROUP BY job_name
"""


def stale_running_runs(spark: SparkSession, root: str, as_of: str = STALE_AS_OF, max_hours: int = 6) -> DataFrame:
    """RUNNING rows older than ``max_hours`` at ``as_of``, with what came after.

    Counts of later runs come from running totals over the job's runs ordered
    by start time (a range frame includes ties), not from a self-join.
    """
    runs = read_input(spark, root, "job_runs")
    by_job = Window.partitionBy("job_name")
    upto = Window.partitionBy("job_name").orderBy("start_time").rangeBetween(Window.unboundedPreceding, 0)
    ok = F.when(F.col("status") == "SUCCESS", 1).otherwise(0)
    flagged = runs.select(
        "job_name", "run_id", "start_time", "status",
        (F.count("start_time").over(by_job) - F.count("start_time").over(upto)).alias("later_runs"),
        (F.sum(ok).over(by_job) - F.sum(ok).over(upto)).alias("_later_ok"),
    )
    limit = F.lit(as_of).cast("timestamp_ntz") - F.make_interval(hours=F.lit(max_hours))
    return flagged.where((F.col("status") == "RUNNING") & (F.col("start_time") < limit)).select(
        "job_name", "run_id", "start_time", F.col("later_runs").cast("bigint").alias("later_runs"),
        (F.col("_later_ok") > 0).alias("later_success"),
    )


STALE_RUNNING_RUNS_SQL = f"""
SELECT r.job_name, r.run_id, r.start_time,
       (SELECT count(*) FROM job_runs x WHERE x.job_name = r.job_name AND x.start_time > r.start_time) AS later_runs,
       EXISTS (SELECT 1 FROM job_runs x WHERE x.job_name = r.job_name AND x.start_time > r.start_time
               AND x.status = 'SUCCESS') AS later_success
FROM job_runs r
WHERE r.status = 'RUNNING' AND r.start_time < TIMESTAMP '{STALE_AS_OF}' - INTERVAL 6 HOUR
"""


def replay_plan(rows: DataFrame, listing: DataFrame, ts: str) -> DataFrame:
    """Per file in publication order: ``run_no`` and the mark before it.

    The mark before file r is the largest non-NULL time of files 1..r-1, a
    running maximum over per-file maxima (one row per file, not per row).
    """
    per_file = rows.groupBy("file_path").agg(F.max(ts).alias("_fmax"))
    files = listing.select("file_path", "modified_at").join(per_file, "file_path", "left")
    order = Window.orderBy("modified_at", "file_path")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return files.select(
        "file_path",
        F.row_number().over(order).cast("int").alias("run_no"),
        F.max("_fmax").over(before).alias("mark_before"),
    )


def replay_kept(rows: DataFrame, plan: DataFrame, ts: str) -> DataFrame:
    """Rows the silver run of each file keeps under the strict-``>`` rule."""
    joined = rows.join(plan, "file_path")
    keep = F.col("mark_before").isNull() | (F.col(ts) > F.col("mark_before"))
    return joined.withColumn("_kept", keep & (F.col("mark_before").isNull() | F.col(ts).isNotNull()))


def _load_replay(spark, root):
    listing = data_files(read_input(spark, root, "raw_files"), "load")
    rows = read_input(spark, root, "load_rows").join(listing.select("file_path"), "file_path", "left_semi")
    plan = replay_plan(rows, listing, "din_instante")
    return replay_kept(rows, plan, "din_instante"), plan


def silver_replay_load(spark: SparkSession, root: str) -> DataFrame:
    kept, _ = _load_replay(spark, root)
    return kept.where("_kept").select(
        "run_no", F.col("file_path").alias("source_file"), "id_subsistema", "nom_subsistema", "din_instante",
        parse_decimal("val_cargaenergiahomwmed").alias("val_cargaenergiahomwmed"),
    )


_PLAN_SQL = """
WITH f AS (
  SELECT file_path, modified_at FROM raw_files
  WHERE feed_name = 'load' AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') AND size_bytes > 0
), m AS (
  SELECT f.file_path, f.modified_at, (SELECT max(din_instante) FROM load_rows l WHERE l.file_path = f.file_path) AS fmax
  FROM f
), p AS (
  SELECT file_path, CAST(row_number() OVER (ORDER BY modified_at, file_path) AS INT) AS run_no,
         max(fmax) OVER (ORDER BY modified_at, file_path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
  FROM m
)"""

SILVER_REPLAY_LOAD_SQL = _PLAN_SQL + f"""
SELECT p.run_no, l.file_path AS source_file, l.id_subsistema, l.nom_subsistema, l.din_instante,
       {_DEC.format(c='l.val_cargaenergiahomwmed')} AS val_cargaenergiahomwmed
FROM load_rows l JOIN p USING (file_path)
WHERE p.mark_before IS NULL OR l.din_instante > p.mark_before
"""


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    kept, plan = _load_replay(spark, root)
    counts = kept.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_kept").alias("kept"),
        F.count_if(F.col("mark_before").isNotNull() & F.col("din_instante").isNotNull()
                   & (F.col("din_instante") <= F.col("mark_before"))).alias("late"),
        F.count_if(F.col("mark_before").isNotNull() & F.col("din_instante").isNull()).alias("null_time"),
    )
    zero = F.lit(0).cast("bigint")
    return plan.join(counts, "file_path", "left").select(
        "file_path", "run_no", "mark_before",
        *[F.coalesce(c, zero).alias(c) for c in ("rows", "kept", "late", "null_time")],
    )


LATE_ROWS_REPORT_SQL = _PLAN_SQL + """
SELECT p.file_path, p.run_no, p.mark_before, count(l.file_path) AS rows,
       count(l.file_path) FILTER (WHERE p.mark_before IS NULL OR l.din_instante > p.mark_before) AS kept,
       count(l.file_path) FILTER (WHERE p.mark_before IS NOT NULL AND l.din_instante <= p.mark_before) AS late,
       count(l.file_path) FILTER (WHERE p.mark_before IS NOT NULL AND l.din_instante IS NULL) AS null_time
FROM p LEFT JOIN load_rows l USING (file_path)
GROUP BY p.file_path, p.run_no, p.mark_before
"""
