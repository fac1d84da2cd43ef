"""Data-quality reports over the raw rows of the three datasets.

The raw tables stand for the content of the published files; these reports
size what the silver casts lose, what repeats, and how names drift.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.functions import norm_id, parse_day_or_instant, parse_decimal, strip_ws
from voltlake.operators.conform import ENA_MEASURES
from voltlake.operators.ledger import data_files
from voltlake.operators.quality import null_profile as profile_nulls
from voltlake.plans.ena_reports import _DAY
from voltlake.plans.load_reports import _DEC, _TRIM
from voltlake.sources.tables import read_input

AS_OF = "2026-12-31 00:00:00"


def _checked_values(spark: SparkSession, root: str, measures_only: bool) -> DataFrame:
    """(dataset, column_name, raw, converted) for every checked raw value,
    one scan per table (columns are unpivoted with an explode)."""
    ena = read_input(spark, root, "ena_lines")
    cols = list(ENA_MEASURES) if measures_only else ["ena_data", *ENA_MEASURES]

    def entry(c, conv):
        return F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"), conv.alias("converted"))

    ena_vals = ena.select(
        F.lit("ena").alias("dataset"),
        F.explode(F.array(*[
            entry(c, parse_day_or_instant(c).cast("string") if c == "ena_data" else parse_decimal(c).cast("string"))
            for c in cols
        ])).alias("v"),
    )
    load_vals = read_input(spark, root, "load_rows").select(
        F.lit("load").alias("dataset"),
        F.explode(F.array(entry("val_cargaenergiahomwmed",
                                parse_decimal("val_cargaenergiahomwmed").cast("string")))).alias("v"),
    )
    return ena_vals.unionByName(load_vals).select(
        "dataset", "v.column_name", "v.raw", "v.converted"
    ).where(F.col("raw").isNotNull())


def cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Present raw values that convert to NULL, grouped by trimmed text."""
    vals = _checked_values(spark, root, measures_only=False)
    return (
        vals.where(F.col("converted").isNull())
        .groupBy("dataset", "column_name", strip_ws("raw").alias("failed_text"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )


_CHECKED_SQL = "\n  UNION ALL\n".join(
    [f"  SELECT 'ena' AS dataset, 'ena_data' AS column_name, ena_data AS raw, "
     f"{_DAY.format(c='ena_data')} IS NULL AS failed FROM ena_lines WHERE ena_data IS NOT NULL"]
    + [f"  SELECT 'ena', '{m}', {m}, {_DEC.format(c=m)} IS NULL FROM ena_lines WHERE {m} IS NOT NULL"
       for m in ENA_MEASURES]
    + ["  SELECT 'load', 'val_cargaenergiahomwmed', val_cargaenergiahomwmed, "
       f"{_DEC.format(c='val_cargaenergiahomwmed')} IS NULL FROM load_rows WHERE val_cargaenergiahomwmed IS NOT NULL"]
)

CAST_FAILURES_SQL = f"""
SELECT dataset, column_name, {_TRIM.format(c='raw')} AS failed_text, count(*) AS failures
FROM ({_CHECKED_SQL}) WHERE failed GROUP BY 1, 2, 3
"""


def decimal_comma_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Per measure: present, failed, and failed values a decimal comma would save."""
    vals = _checked_values(spark, root, measures_only=True)
    t = strip_ws("raw")
    failed = F.col("converted").isNull()
    comma_form = (F.length(t) - F.length(F.replace(t, F.lit(","), F.lit(""))) == 1) & ~t.contains(".")
    recovered = F.when(failed & comma_form, parse_decimal(F.replace(t, F.lit(","), F.lit("."))))
    return vals.groupBy("dataset", "column_name").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(failed).alias("failed"),
        F.count(recovered).alias("recoverable"),
        F.coalesce(F.sum(recovered), F.lit(0.0)).alias("recoverable_sum"),
    )


DECIMAL_COMMA_RECOVERY_SQL = f"""
WITH v AS (SELECT * FROM ({_CHECKED_SQL}) WHERE column_name <> 'ena_data'),
r AS (
  SELECT *, {_TRIM.format(c='raw')} AS t FROM v
)
SELECT dataset, column_name, count(*) AS present, count(*) FILTER (WHERE failed) AS failed,
       count(*) FILTER (WHERE failed AND length(t) - length(replace(t, ',', '')) = 1 AND NOT contains(t, '.')
                        AND {_DEC.format(c="replace(t, ',', '.')")} IS NOT NULL) AS recoverable,
       coalesce(sum({_DEC.format(c="replace(t, ',', '.')")})
                FILTER (WHERE failed AND length(t) - length(replace(t, ',', '')) = 1 AND NOT contains(t, '.')), 0)
         AS recoverable_sum
FROM r GROUP BY 1, 2
"""


def row_digest(columns: list[str]) -> list[Column]:
    """128 bits that stand for a row: two 64-bit hashes, each with the place of its
    NULLs, of the columns in opposite orders. NaN equals NaN, 0.0 equals -0.0."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(nulls, *columns).alias("_h1"), F.xxhash64(*reversed(columns), nulls).alias("_h2")]


def repeated_rows(df: DataFrame, dataset: str) -> DataFrame:
    """Files with rows equal in every column (NULL = NULL, NaN = NaN).

    Rows are compared by 128-bit digests within their file, so that only these are
    shuffled; among a billion rows of a file two different ones share a digest with a
    chance below 1 in 10^20."""
    content = [c for c in df.columns if c != "file_path"]
    groups = df.select("file_path", *row_digest(content)).groupBy("file_path", "_h1", "_h2").agg(F.count(F.lit(1)).alias("n"))
    return (
        groups.groupBy("file_path")
        .agg(F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("extra_rows"))
        .where(F.col("extra_rows") > 0)
        .select(F.lit(dataset).alias("dataset"), "file_path", "rows", "extra_rows")
    )


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return repeated_rows(read_input(spark, root, "load_rows"), "load").unionByName(
        repeated_rows(read_input(spark, root, "generation_rows"), "generation")
    )


def _dup_sql(table: str, dataset: str) -> str:
    return f"""
  SELECT '{dataset}' AS dataset, file_path, sum(n) AS rows, sum(n - 1) AS extra_rows
  FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY file_path HAVING sum(n - 1) > 0"""


DUPLICATE_ROWS_SQL = (
    "SELECT dataset, file_path, CAST(rows AS BIGINT) AS rows, CAST(extra_rows AS BIGINT) AS extra_rows FROM ("
    + _dup_sql("load_rows", "load") + "\n  UNION ALL" + _dup_sql("generation_rows", "generation") + ")"
)


def _content_copies(rows: DataFrame, listing: DataFrame, feed: str) -> DataFrame:
    """Pairs of listed files with equal multisets of rows.

    Each file gets an order-independent fingerprint (row count, two sums of 64-bit row
    hashes), for which only one row per file and task is shuffled. Rows of files that
    share a fingerprint are then compared exactly with those of the group's smallest
    path: each distinct row must occur as often in both. Only the output pairs are formed.
    """
    content = [c for c in rows.columns if c != "file_path"]
    listed = rows.join(F.broadcast(listing.select("file_path")), "file_path", "left_semi")
    prints = listed.select("file_path", *row_digest(content)).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("_h1").cast("decimal(20,0)")).alias("h1"),
        F.sum(F.col("_h2").cast("decimal(20,0)")).alias("h2"),
    )
    same_print = Window.partitionBy("rows", "h1", "h2")
    alike = prints.select(
        "file_path", "rows", F.min("file_path").over(same_print).alias("rep"), F.count(F.lit(1)).over(same_print).alias("alike")
    ).where("alike > 1").drop("alike")
    # One shuffle brings equal rows of a group together; the rest happens in place.
    key = ["rep", "_h1"]
    counted = listed.join(F.broadcast(alike), "file_path").withColumn("_h1", row_digest(content)[0]).repartition(*key).groupBy(
        *key, *content, "file_path", "rows"
    ).agg(F.count(F.lit(1)).alias("n"))
    in_rep = F.max(F.when(F.col("file_path") == F.col("rep"), F.col("n"))).over(Window.partitionBy(*key, *content))
    joined = counted.withColumn("same", F.coalesce(F.col("n") == in_rep, F.lit(False))).groupBy("file_path", "rep", "rows").agg(
        F.bool_and("same").alias("same")
    ).where(F.col("same") & (F.col("file_path") != F.col("rep")))
    verified = joined.select("file_path", "rep", "rows")
    cls = verified.select("rep", "rows").distinct().select(
        F.col("rep").alias("file_path"), F.col("rep"), "rows"
    ).unionByName(verified)
    x = cls.alias("x")
    y = cls.alias("y")
    return (
        x.join(y, (F.col("x.rep") == F.col("y.rep")) & (F.col("x.file_path") > F.col("y.file_path")))
        .where(F.col("x.rows") > 0)
        .select(
            F.lit(feed).alias("feed_name"),
            F.col("x.file_path").alias("file_path"),
            F.col("y.file_path").alias("same_as"),
            F.col("x.rows").alias("rows"),
        )
    )


def copied_files(spark: SparkSession, root: str) -> DataFrame:
    raw = read_input(spark, root, "raw_files")
    out = []
    for feed, table in (("load", "load_rows"), ("generation", "generation_rows")):
        out.append(_content_copies(read_input(spark, root, table), data_files(raw, feed), feed))
    return out[0].unionByName(out[1])


def subsystem_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of each subsystem name per normalised id; the most used one
    (ties: smallest text) is canonical."""
    parts = []
    for table in ("ena_lines", "load_rows", "generation_rows"):
        df = read_input(spark, root, table).where(
            F.col("id_subsistema").isNotNull() & F.col("nom_subsistema").isNotNull()
        )
        parts.append(
            df.groupBy(norm_id("id_subsistema").alias("id"), "nom_subsistema").agg(F.count(F.lit(1)).alias("n"))
        )
    counts = reduce(DataFrame.unionByName, parts).groupBy("id", "nom_subsistema").agg(F.sum("n").alias("rows"))
    w = Window.partitionBy("id").orderBy(F.desc("rows"), F.asc("nom_subsistema"))
    return counts.withColumn("canonical", F.row_number().over(w) == 1)


SUBSYSTEM_NAME_VARIANTS_SQL = f"""
WITH u AS (
  SELECT id_subsistema, nom_subsistema FROM ena_lines
  UNION ALL SELECT id_subsistema, nom_subsistema FROM load_rows
  UNION ALL SELECT id_subsistema, nom_subsistema FROM generation_rows
), c AS (
  SELECT upper({_TRIM.format(c='id_subsistema')}) AS id, nom_subsistema, count(*) AS rows
  FROM u WHERE id_subsistema IS NOT NULL AND nom_subsistema IS NOT NULL GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY id ORDER BY rows DESC, nom_subsistema ASC) = 1 AS canonical FROM c
"""


def null_profile(spark: SparkSession, root: str, table: str = "generation_rows") -> DataFrame:
    return profile_nulls(read_input(spark, root, table))


NULL_PROFILE_SQL = """
SELECT "column", nulls, total_rows FROM (UNPIVOT (
  SELECT count(*) - count(file_path) AS file_path, count(*) - count(din_instante) AS din_instante,
         count(*) - count(id_subsistema) AS id_subsistema, count(*) - count(nom_subsistema) AS nom_subsistema,
         count(*) - count(id_estado) AS id_estado, count(*) - count(nom_estado) AS nom_estado,
         count(*) - count(cod_modalidadeoperacao) AS cod_modalidadeoperacao,
         count(*) - count(nom_tipousina) AS nom_tipousina,
         count(*) - count(nom_tipocombustivel) AS nom_tipocombustivel,
         count(*) - count(nom_usina) AS nom_usina, count(*) - count(id_ons) AS id_ons,
         count(*) - count(ceg) AS ceg, count(*) - count(val_geracao) AS val_geracao,
         count(*) AS total_rows
  FROM generation_rows
) ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME "column" VALUE nulls)
"""


def dataset_freshness(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Latest event time per dataset, its lag behind ``as_of`` in whole hours,
    and rows without a usable time."""
    sources = [
        ("load", read_input(spark, root, "load_rows").select(F.col("din_instante").alias("t"))),
        ("generation", read_input(spark, root, "generation_rows").select(F.col("din_instante").alias("t"))),
        ("ena", read_input(spark, root, "ena_lines").select(parse_day_or_instant("ena_data").alias("t"))),
    ]
    frames = [
        df.agg(
            F.max("t").alias("max_event_time"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("t").isNull()).alias("null_time"),
        ).select(F.lit(name).alias("dataset"), "*")
        for name, df in sources
    ]
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    return reduce(DataFrame.unionByName, frames).select(
        "dataset",
        "max_event_time",
        F.floor(F.timestamp_diff("SECOND", F.col("max_event_time"), as_of_ts) / 3600).cast("bigint").alias("lag_hours"),
        "rows",
        "null_time",
    )


DATASET_FRESHNESS_SQL = f"""
WITH t AS (
  SELECT 'load' AS dataset, din_instante AS t FROM load_rows
  UNION ALL SELECT 'generation', din_instante FROM generation_rows
  UNION ALL SELECT 'ena', {_DAY.format(c='ena_data')} FROM ena_lines
)
SELECT dataset, max(t) AS max_event_time,
       CAST(floor(date_diff('second', max(t), TIMESTAMP '{AS_OF}') / 3600) AS BIGINT) AS lag_hours,
       count(*) AS rows, count(*) - count(t) AS null_time
FROM t GROUP BY dataset
"""
