"""Reports over the feed table, the folder listing and the file ledger.

Each ``*(spark, root)`` function reads the tables stored under ``root`` and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over tables of the same names; the tests compare the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators import ledger as L
from voltlake.plans.datasets import BRONZE_JOB_OF_FEED, SPECS
from voltlake.sources import manifest
from voltlake.sources.tables import read_input

# Defaults of the parameterised reports.
AS_OF = "2026-12-31"
FEED = "generation"
JOB = BRONZE_JOB_OF_FEED[FEED]
RUN_TIME = "2026-12-31 00:00:00"

# Path key in SQL: no 'file:'/'file://' prefix, percent escapes decoded.
_NORM = "url_decode(regexp_replace({c}, '^file:(//)?', ''))"
_DATA = "NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') AND size_bytes > 0"


def period_manifest(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return manifest.period_manifest(read_input(spark, root, "feeds"), as_of)


PERIOD_MANIFEST_SQL = """
WITH f AS (
  SELECT *, least(max_year, 2026) AS cmax FROM feeds WHERE min_year <= least(max_year, 2026)
), y AS (
  SELECT f.*, unnest(generate_series(min_year, cmax)) AS year FROM f
), m AS (
  SELECT y.*, unnest(CASE WHEN monthly_from IS NOT NULL AND year >= monthly_from
                          THEN generate_series(1, 12) ELSE [NULL] END) AS month
  FROM y
), s AS (
  SELECT *, CAST(year AS VARCHAR)
            || CASE WHEN month IS NULL THEN '' ELSE '_' || lpad(CAST(month AS VARCHAR), 2, '0') END
            || '.' || extension AS suffix
  FROM m
)
SELECT feed_name, CAST(year AS INT) AS year, CAST(month AS INT) AS month,
       regexp_extract(url_prefix, '[^/]*$') || suffix AS file_name,
       url_prefix || suffix AS url, destination
FROM s
"""


def validate_feeds(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return manifest.validate_feeds(read_input(spark, root, "feeds"), as_of)


VALIDATE_FEEDS_SQL = """
SELECT feed_name, problem, min_year, clamped_max_year FROM (
  SELECT feed_name, min_year,
         CAST(CASE WHEN max_year IS NULL THEN NULL ELSE least(max_year, 2026) END AS INT) AS clamped_max_year,
         CASE WHEN url_prefix IS NULL OR trim(url_prefix) = '' THEN 'missing_prefix'
              WHEN min_year IS NULL OR max_year IS NULL THEN 'missing_years'
              WHEN min_year > least(max_year, 2026) THEN 'empty_range' END AS problem
  FROM feeds)
WHERE problem IS NOT NULL
"""


def list_raw_files(spark: SparkSession, root: str, feed_name: str = FEED) -> DataFrame:
    return L.data_files(read_input(spark, root, "raw_files"), feed_name).select(
        "file_path", "file_name", "size_bytes", "modified_at"
    )


LIST_RAW_FILES_SQL = f"""
SELECT file_path, file_name, size_bytes, modified_at FROM raw_files
WHERE feed_name = '{FEED}' AND {_DATA}
"""


def _listing(spark, root, feed_name):
    return L.data_files(read_input(spark, root, "raw_files"), feed_name)


def new_files(spark: SparkSession, root: str, feed_name: str = FEED, job_name: str = JOB) -> DataFrame:
    return L.new_files(_listing(spark, root, feed_name), read_input(spark, root, "processed_files"),
                       job_name).select("file_path", "file_name", "size_bytes")


NEW_FILES_SQL = f"""
SELECT file_path, file_name, size_bytes FROM raw_files r
WHERE feed_name = '{FEED}' AND {_DATA}
  AND NOT EXISTS (
    SELECT 1 FROM processed_files p
    WHERE p.job_name = '{JOB}' AND p.status = 'SUCCESS'
      AND {_NORM.format(c='p.file_path')} = {_NORM.format(c='r.file_path')})
"""


def changed_files(spark: SparkSession, root: str, feed_name: str = FEED, job_name: str = JOB) -> DataFrame:
    return L.changed_files(_listing(spark, root, feed_name), read_input(spark, root, "processed_files"),
                           job_name)


CHANGED_FILES_SQL = f"""
WITH rec AS (
  SELECT {_NORM.format(c='file_path')} AS path, file_size, file_modified_at,
         row_number() OVER (PARTITION BY {_NORM.format(c='file_path')}
                            ORDER BY ingestion_time DESC, file_size DESC NULLS LAST) AS rn
  FROM processed_files
  WHERE job_name = '{JOB}' AND status = 'SUCCESS'
    AND (file_size IS NOT NULL OR file_modified_at IS NOT NULL)
)
SELECT r.file_path, rec.file_size AS recorded_size, r.size_bytes AS listed_size,
       rec.file_modified_at AS recorded_modified_at, r.modified_at AS listed_modified_at
FROM raw_files r JOIN rec ON rec.path = {_NORM.format(c='r.file_path')} AND rec.rn = 1
WHERE r.feed_name = '{FEED}' AND {_DATA}
  AND (r.size_bytes <> rec.file_size OR r.modified_at > rec.file_modified_at)
"""


def file_backlog(spark: SparkSession, root: str) -> DataFrame:
    return L.file_backlog(read_input(spark, root, "raw_files"), read_input(spark, root, "processed_files"),
                          BRONZE_JOB_OF_FEED)


FILE_BACKLOG_SQL = f"""
WITH jobs(feed_name, job_name) AS (
  VALUES ('ena', 'bronze_ena_subsystem'), ('load', 'bronze_load'), ('generation', 'bronze_generation')
), listed AS (
  SELECT j.job_name, r.file_path, r.size_bytes,
         EXISTS (SELECT 1 FROM processed_files p
                 WHERE p.job_name = j.job_name AND p.status = 'SUCCESS'
                   AND {_NORM.format(c='p.file_path')} = {_NORM.format(c='r.file_path')}) AS done
  FROM raw_files r JOIN jobs j USING (feed_name)
  WHERE {_DATA}
)
SELECT j.job_name,
       CAST(count(l.file_path) AS BIGINT) AS files_listed,
       CAST(count(l.file_path) FILTER (WHERE l.done) AS BIGINT) AS files_processed,
       CAST(count(l.file_path) FILTER (WHERE NOT l.done) AS BIGINT) AS files_new,
       CAST(coalesce(sum(l.size_bytes) FILTER (WHERE NOT l.done), 0) AS BIGINT) AS bytes_new
FROM jobs j LEFT JOIN listed l USING (job_name)
GROUP BY j.job_name
"""


def orphan_ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    return L.orphan_entries(read_input(spark, root, "processed_files"), read_input(spark, root, "raw_files"))


ORPHAN_LEDGER_ENTRIES_SQL = f"""
SELECT job_name, {_NORM.format(c='file_path')} AS path, count(*) AS ledger_rows,
       max(ingestion_time) AS last_ingestion_time
FROM processed_files p
WHERE NOT EXISTS (SELECT 1 FROM raw_files r
                  WHERE {_NORM.format(c='r.file_path')} = {_NORM.format(c='p.file_path')})
GROUP BY 1, 2
"""


def ledger_state(spark: SparkSession, root: str) -> DataFrame:
    return L.ledger_state(read_input(spark, root, "processed_files"))


LEDGER_STATE_SQL = f"""
SELECT job_name, {_NORM.format(c='file_path')} AS path,
       max(ingestion_time) AS last_ingestion_time,
       count(*) AS recorded_rows,
       count(DISTINCT file_path) AS spellings,
       arg_max(file_size, (ingestion_time, file_size)) FILTER (WHERE file_size IS NOT NULL) AS file_size
FROM processed_files WHERE status = 'SUCCESS'
GROUP BY 1, 2
"""


def ledger_entries_for_batch(spark: SparkSession, root: str, feed_name: str = FEED, job_name: str = JOB,
                             run_time: str = RUN_TIME) -> DataFrame:
    new = L.new_files(_listing(spark, root, feed_name), read_input(spark, root, "processed_files"), job_name)
    return L.ledger_entries(new, job_name, run_time)


LEDGER_ENTRIES_FOR_BATCH_SQL = f"""
SELECT '{JOB}' AS job_name, file_path, TIMESTAMP '{RUN_TIME}' AS ingestion_time, 'SUCCESS' AS status,
       size_bytes AS file_size, modified_at AS file_modified_at
FROM ({NEW_FILES_SQL.replace('SELECT file_path, file_name, size_bytes FROM', 'SELECT * FROM')})
"""


def ingestion_lag(spark: SparkSession, root: str) -> DataFrame:
    return L.ingestion_lag(read_input(spark, root, "raw_files"), read_input(spark, root, "processed_files"),
                           BRONZE_JOB_OF_FEED)


INGESTION_LAG_SQL = f"""
WITH jobs(feed_name, job_name) AS (
  VALUES ('ena', 'bronze_ena_subsystem'), ('load', 'bronze_load'), ('generation', 'bronze_generation')
), f AS (
  SELECT r.feed_name, r.file_path, r.modified_at,
         (SELECT min(p.ingestion_time) FROM processed_files p
          WHERE p.job_name = j.job_name AND p.status = 'SUCCESS'
            AND {_NORM.format(c='p.file_path')} = {_NORM.format(c='r.file_path')}
            AND p.ingestion_time >= r.modified_at) AS first_ingestion
  FROM raw_files r JOIN jobs j USING (feed_name) WHERE {_DATA}
)
SELECT feed_name, count(*) AS files, count(first_ingestion) AS ingested,
       count(*) - count(first_ingestion) AS pending,
       avg(epoch_us(first_ingestion) - epoch_us(modified_at)) / 3.6e9 AS avg_lag_hours,
       max(epoch_us(first_ingestion) - epoch_us(modified_at)) / 3.6e9 AS max_lag_hours
FROM f GROUP BY feed_name
"""


def parquet_schema_groups(spark: SparkSession, root: str, feed_name: str = FEED) -> DataFrame:
    """Files of a feed grouped by physical schema, as recorded in the listing."""
    listing = _listing(spark, root, feed_name)
    measure = F.regexp_extract("physical_schema", r"(val_cargaenergiahomwmed|val_geracao):([^,]+)", 2)
    return listing.groupBy("physical_schema").agg(
        F.first(F.when(measure != "", measure), ignorenulls=True).alias("measure_type"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("rows_hint"),
        F.min("file_path").alias("first_file"),
    ).select("physical_schema", "measure_type", "files", "rows_hint", "first_file")


PARQUET_SCHEMA_GROUPS_SQL = f"""
SELECT physical_schema,
       nullif(regexp_extract(physical_schema, '(val_cargaenergiahomwmed|val_geracao):([^,]+)', 2), '') AS measure_type,
       count(*) AS files, sum(size_bytes) AS rows_hint, min(file_path) AS first_file
FROM raw_files WHERE feed_name = '{FEED}' AND {_DATA}
GROUP BY physical_schema
"""


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Listed data files whose physical schema is not the dataset's standard
    layout, classified as 'names', 'case', 'type' or 'order'."""
    listing = L.data_files(read_input(spark, root, "raw_files")).where(
        F.col("physical_schema").isNotNull()
    )
    std = F.create_map(*[F.lit(x) for s in SPECS.values() for x in (s.feed_name, s.standard_layout)])
    sep = F.when(F.col("feed_name") == "ena", F.lit(";")).otherwise(F.lit(","))
    df = listing.select("file_path", "feed_name", "physical_schema", std[F.col("feed_name")].alias("std"), sep.alias("sep"))
    df = df.where(F.col("std").isNotNull() & (F.col("physical_schema") != F.col("std")))
    parts = F.split(F.col("physical_schema"), F.col("sep"))
    std_parts = F.split(F.col("std"), F.col("sep"))

    def names(arr):
        return F.transform(arr, lambda x: F.split(x, ":")[0])

    def sorted_set(arr):
        return F.array_sort(F.array_distinct(arr))

    kind = (
        F.when(
            sorted_set(F.transform(names(parts), F.lower)) != sorted_set(F.transform(names(std_parts), F.lower)),
            F.lit("names"),
        )
        .when(sorted_set(names(parts)) != sorted_set(names(std_parts)), F.lit("case"))
        .when(sorted_set(parts) != sorted_set(std_parts), F.lit("type"))
        .otherwise(F.lit("order"))
    )
    return df.select("file_path", "feed_name", kind.alias("kind"))


_STD = {s.feed_name: s.standard_layout for s in SPECS.values()}
SCHEMA_DRIFT_SQL = f"""
WITH f AS (
  SELECT file_path, feed_name, physical_schema,
         CASE feed_name WHEN 'ena' THEN '{_STD['ena']}' WHEN 'load' THEN '{_STD['load']}'
                        WHEN 'generation' THEN '{_STD['generation']}' END AS std,
         CASE feed_name WHEN 'ena' THEN ';' ELSE ',' END AS sep
  FROM raw_files WHERE {_DATA} AND physical_schema IS NOT NULL
), p AS (
  SELECT *, string_split(physical_schema, sep) AS a, string_split(std, sep) AS b FROM f
  WHERE std IS NOT NULL AND physical_schema <> std
), n AS (
  SELECT *,
    list_sort(list_distinct(list_transform(a, lambda x: split_part(x, ':', 1)))) AS an,
    list_sort(list_distinct(list_transform(b, lambda x: split_part(x, ':', 1)))) AS bn,
    list_sort(list_distinct(list_transform(a, lambda x: lower(split_part(x, ':', 1))))) AS al,
    list_sort(list_distinct(list_transform(b, lambda x: lower(split_part(x, ':', 1))))) AS bl
  FROM p
)
SELECT file_path, feed_name,
       CASE WHEN al <> bl THEN 'names' WHEN an <> bn THEN 'case'
            WHEN list_sort(list_distinct(a)) <> list_sort(list_distinct(b)) THEN 'type'
            ELSE 'order' END AS kind
FROM n
"""


def backfill_ledger_sizes(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with sizes and times that older rows lack, so that later
    rewrites of those files are noticed."""
    return L.fill_sizes(read_input(spark, root, "processed_files"), L.data_files(read_input(spark, root, "raw_files")))


BACKFILL_LEDGER_SIZES_SQL = f"""
SELECT p.job_name, p.file_path, p.ingestion_time, p.status,
       coalesce(p.file_size, r.size_bytes) AS file_size,
       coalesce(p.file_modified_at, r.modified_at) AS file_modified_at
FROM processed_files p LEFT JOIN (SELECT * FROM raw_files WHERE {_DATA}) r
  ON p.status = 'SUCCESS' AND (p.file_size IS NULL OR p.file_modified_at IS NULL)
 AND {_NORM.format(c='r.file_path')} = {_NORM.format(c='p.file_path')} AND r.modified_at <= p.ingestion_time
"""

_TABLE_OF_FEED = {"ena": "ena_lines", "load": "load_rows", "generation": "generation_rows"}


def bronze_ledger_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per bronze job, files with stored rows that the ledger lacks and ledger
    files without stored rows."""
    listing = read_input(spark, root, "raw_files")
    stored = reduce(DataFrame.unionByName, [
        read_input(spark, root, table).groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
        .join(L.data_files(listing, feed).select("file_path"), "file_path", "left_semi")
        .withColumn("job_name", F.lit(BRONZE_JOB_OF_FEED[feed]))
        for feed, table in _TABLE_OF_FEED.items()
    ])
    ledger = read_input(spark, root, "processed_files").where(F.col("job_name").isin(*BRONZE_JOB_OF_FEED.values()))
    return L.ledger_differences(stored, ledger)


_STORED_SQL = " UNION ALL ".join(
    f"SELECT '{BRONZE_JOB_OF_FEED[feed]}' AS job_name, file_path FROM {table} WHERE file_path IN "
    f"(SELECT file_path FROM raw_files WHERE feed_name = '{feed}' AND {_DATA})"
    for feed, table in _TABLE_OF_FEED.items()
)
BRONZE_LEDGER_CONSISTENCY_SQL = f"""
WITH b AS (
  SELECT job_name, {_NORM.format(c='file_path')} AS path, count(*) AS n FROM ({_STORED_SQL}) GROUP BY 1, 2
), l AS (
  SELECT job_name, {_NORM.format(c='file_path')} AS path, count(*) AS n FROM processed_files
  WHERE status = 'SUCCESS' GROUP BY 1, 2
)
SELECT job_name, path, CASE WHEN l.n IS NULL THEN 'not_in_ledger' ELSE 'no_bronze_rows' END AS problem,
       coalesce(b.n, 0) AS bronze_rows, coalesce(l.n, 0) AS ledger_rows
FROM b FULL JOIN l USING (job_name, path) WHERE b.n IS NULL OR l.n IS NULL
"""
