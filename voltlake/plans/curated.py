"""The curated generation table: one value per plant and hour, the latest published.

Later files repeat and correct the hours of earlier ones. The table keeps the winning
value of each hour, stored by month, so that a merge rewrites only the months that its
files touch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from voltlake.functions import event_month, strip_ws, usable_measure
from voltlake.operators.ledger import data_files
from voltlake.plans.load_reports import _TRIM
from voltlake.plans.tables import Lake
from voltlake.sources.tables import fresh_dir, read_input, shared_dir

CURATED, MERGED_FILES = "curated_generation", "curated_generation_files"

CURATED_SCHEMA = StructType([
    StructField("id_ons", StringType()),
    StructField("din_instante", TimestampNTZType()),
    StructField("nom_usina", StringType()),
    StructField("id_subsistema", StringType()),
    StructField("nom_tipocombustivel", StringType()),
    StructField("val_geracao", DoubleType()),
    StructField("source_file", StringType()),
    StructField("modified_at", TimestampNTZType()),
    StructField("versions", LongType()),
    StructField("event_month", StringType()),
])
MERGED_SCHEMA = StructType([
    StructField("merge", StringType()),
    StructField("source_file", StringType()),
    StructField("modified_at", TimestampNTZType()),
])


def published_generation(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the listed generation files that name a plant and an hour, with their file
    and its modification time."""
    listing = data_files(read_input(spark, root, "raw_files"), "generation").select("file_path", "modified_at")
    return (
        read_input(spark, root, "generation_rows")
        .where(F.col("id_ons").isNotNull() & F.col("din_instante").isNotNull())
        .join(listing, "file_path")
        .select(
            strip_ws("id_ons").alias("id_ons"), "din_instante", "nom_usina", "id_subsistema",
            "nom_tipocombustivel", "val_geracao", F.col("file_path").alias("source_file"), "modified_at",
        )
    )


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Reduce generation versions to one row per (plant, hour).

    The winner comes from the latest-published file (ties: larger path), then
    the largest value (NULL lowest, NaN highest). ``max`` over a struct is an
    associative, commutative choice, so merging is order-independent and runs
    as a partial aggregate instead of a window sort.
    """
    rank_key = F.struct(
        "modified_at", "source_file", "val_geracao", "nom_usina", "id_subsistema", "nom_tipocombustivel",
    )
    return rows.groupBy("id_ons", "din_instante").agg(
        F.max(rank_key).alias("w"), F.sum("versions").alias("versions")
    ).select(
        "id_ons", "din_instante",
        F.col("w.nom_usina").alias("nom_usina"),
        F.col("w.id_subsistema").alias("id_subsistema"),
        F.col("w.nom_tipocombustivel").alias("nom_tipocombustivel"),
        F.col("w.val_geracao").alias("val_geracao"),
        F.col("w.source_file").alias("source_file"),
        F.col("w.modified_at").alias("modified_at"),
        "versions",
    )


def merge_months(lake: Lake, incoming: DataFrame) -> list[str]:
    """Upsert generation versions into the curated table; no key is ever deleted.

    Only months with incoming rows are read and written anew, in one step for readers.
    The merged files are noted first, under the name of that step, and count once it is
    done, so a merge that stops anywhere is simply repeated.

    A file is known by its path and modification time: merging it again changes nothing,
    while a republished file is merged anew, and its later rows win. ``versions`` counts
    the rows of both publications. Returns the months rewritten.
    """
    shared_dir(lake.spark)
    lake.ensure(CURATED, CURATED_SCHEMA)
    lake.ensure(MERGED_FILES, MERGED_SCHEMA)
    done = lake.read(MERGED_FILES).where(F.col("merge").isin(lake.rewrites(CURATED))).select(
        F.col("source_file").alias("merged_file"), F.col("modified_at").alias("merged_at")
    )
    new = incoming.join(
        done, (F.col("source_file") == F.col("merged_file")) & F.col("modified_at").eqNullSafe(F.col("merged_at")),
        "left_anti",
    )
    touched = new.select(event_month("din_instante").alias("event_month"), "source_file", "modified_at").distinct().checkpoint()
    # At most one short text per calendar month; as literals they select partitions.
    months = sorted(r[0] for r in touched.select("event_month").distinct().collect())
    if not months:
        return []
    merge = uuid.uuid4().hex
    lake.append(MERGED_FILES, touched.select(F.lit(merge).alias("merge"), "source_file", "modified_at").distinct())
    stored = lake.read_with_files(CURATED).where(F.col("event_month").isin(months))
    merged = latest_per_key(stored.drop("data_file", "event_month").unionByName(
        new.withColumn("versions", F.lit(1).cast("bigint"))
    )).withColumn("event_month", event_month("din_instante"))
    lake.replace(CURATED, stored.select("data_file").distinct(), merged.hint("rebalance", "event_month"),
                 ("event_month",), merge)
    return months


def month_changes(before: DataFrame, after: DataFrame, incoming: DataFrame) -> DataFrame:
    """What merging ``incoming`` did to each month of the curated table.

    ``before`` and ``after`` are the table's rows with their ``data_file``. ``inserted``
    and ``replaced`` count incoming keys that the table lacked and had; ``rewritten``
    tells whether any data file of the month came or went.
    """
    key = ["id_ons", "din_instante"]
    sides = before.select(*key, F.lit(True).alias("old"), F.lit(None).cast("boolean").alias("new")).unionByName(
        incoming.select(*key, F.lit(None).cast("boolean").alias("old"), F.lit(True).alias("new"))
    ).groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new")).where("new")
    keys = sides.groupBy(event_month("din_instante").alias("month")).agg(
        F.count_if(F.col("old").isNull()).alias("inserted"), F.count("old").alias("replaced")
    )
    files = before.select("event_month", "data_file", F.lit(1).alias("side")).distinct().unionByName(
        after.select("event_month", "data_file", F.lit(2).alias("side")).distinct()
    ).groupBy("event_month", "data_file").agg(F.sum("side").alias("sides")).groupBy(
        F.col("event_month").alias("month")
    ).agg(F.max(F.col("sides") < 3).alias("rewritten"))
    rows = after.groupBy(F.col("event_month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(usable_measure("val_geracao"), F.col("val_geracao"))).alias("energy_mwh"),
    )
    none = F.lit(0).cast("bigint")
    return rows.join(files, "month").join(keys, "month", "left").select(
        "month", "rows", F.coalesce("inserted", none).alias("inserted"), F.coalesce("replaced", none).alias("replaced"),
        "energy_mwh", "rewritten",
    )


def merge_generation_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest generation value per plant and hour, merged into a new curated table under
    the shared folder."""
    lake = Lake(spark, fresh_dir(spark, "curated-generation"))
    merge_months(lake, published_generation(spark, root))
    return lake.read(CURATED).drop("modified_at", "event_month")


MERGE_GENERATION_LATEST_SQL = f"""
WITH r AS (
  SELECT {_TRIM.format(c='g.id_ons')} AS id_ons, g.din_instante, g.nom_usina, g.id_subsistema,
         g.nom_tipocombustivel, g.val_geracao, g.file_path AS source_file, f.modified_at
  FROM generation_rows g JOIN raw_files f ON f.file_path = g.file_path
  WHERE f.feed_name = 'generation' AND NOT starts_with(f.file_name, '_') AND NOT starts_with(f.file_name, '.')
    AND f.size_bytes > 0 AND g.id_ons IS NOT NULL AND g.din_instante IS NOT NULL
)
SELECT id_ons, din_instante, nom_usina, id_subsistema, nom_tipocombustivel, val_geracao, source_file, versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY id_ons, din_instante
                               ORDER BY modified_at DESC, source_file DESC, val_geracao DESC NULLS LAST,
                                        nom_usina DESC NULLS LAST, id_subsistema DESC NULLS LAST,
                                        nom_tipocombustivel DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY id_ons, din_instante) AS versions
  FROM r)
WHERE rn = 1
"""


def generation_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How far later files changed the first figures of each plant and month.

    A file's value for an hour is its largest; the first and the latest file with the hour
    decide. Files are numbered by publication, so that one grouping finds both.
    """
    files = data_files(read_input(spark, root, "raw_files"), "generation")
    # One row per file, not per reading.
    order = files.select("file_path", F.row_number().over(Window.orderBy("modified_at", "file_path")).alias("file_no"))
    rows = read_input(spark, root, "generation_rows").where(
        F.col("id_ons").isNotNull() & F.col("din_instante").isNotNull()
    ).join(order, "file_path")
    hours = rows.groupBy(strip_ws("id_ons").alias("id_ons"), "din_instante").agg(
        F.max(F.struct(-F.col("file_no"), "val_geracao"))["val_geracao"].alias("first"),
        F.max(F.struct("file_no", "val_geracao"))["val_geracao"].alias("latest"),
        (F.min("file_no") < F.max("file_no")).alias("republished"),
    )
    return hours.groupBy("id_ons", event_month("din_instante").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if("republished").alias("republished"),
        F.count_if(~F.col("first").eqNullSafe(F.col("latest"))).alias("revised"),
        *[F.sum(F.when(usable_measure(c), F.col(c))).alias(f"{c}_mwh") for c in ("first", "latest")],
    )


GENERATION_REVISIONS_SQL = f"""
WITH per_file AS (
  SELECT {_TRIM.format(c='g.id_ons')} AS id_ons, g.din_instante AS t, f.modified_at, f.file_path,
         max(g.val_geracao) AS v
  FROM generation_rows g JOIN raw_files f ON f.file_path = g.file_path
  WHERE f.feed_name = 'generation' AND NOT starts_with(f.file_name, '_') AND NOT starts_with(f.file_name, '.')
    AND f.size_bytes > 0 AND g.id_ons IS NOT NULL AND g.din_instante IS NOT NULL
  GROUP BY 1, 2, 3, 4
), hours AS (
  SELECT id_ons, t, count(*) AS files, first(v ORDER BY modified_at, file_path) AS a,
         last(v ORDER BY modified_at, file_path) AS b
  FROM per_file GROUP BY 1, 2
)
SELECT id_ons, strftime(t, '%Y-%m') AS month, count(*) AS hours, count(*) FILTER (WHERE files > 1) AS republished,
       count(*) FILTER (WHERE a IS DISTINCT FROM b) AS revised,
       sum(a) FILTER (WHERE NOT isnan(a)) AS first_mwh, sum(b) FILTER (WHERE NOT isnan(b)) AS latest_mwh
FROM hours GROUP BY 1, 2
"""
