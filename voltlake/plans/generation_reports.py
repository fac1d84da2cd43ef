"""Views of the hourly generation per plant.

Generation is the largest and most skewed dataset: one plant holds about a
tenth of all rows. Every view therefore aggregates with map-side partial
aggregation before its shuffle, and windows only run over reduced rows
(per plant-year totals, or the few down hours of a plant).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.functions import event_month, norm_id, strip_ws, usable_measure
from voltlake.operators.conform import generation_readings
from voltlake.operators.ledger import data_files
from voltlake.operators.series import consecutive_runs
from voltlake.plans.load_reports import _TRIM
from voltlake.sources.tables import fresh_dir, read_input

_READINGS_SQL = """
  SELECT * FROM generation_rows
  WHERE din_instante IS NOT NULL AND val_geracao IS NOT NULL AND NOT isnan(val_geracao)
"""


def _readings(spark, root):
    return generation_readings(read_input(spark, root, "generation_rows"))


def listed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Generation rows whose file is a listed data file of the feed.

    A left-semi join on the path; the listing side is metadata-sized, so AQE
    turns it into a broadcast at run time when its measured size allows.
    """
    listing = data_files(read_input(spark, root, "raw_files"), "generation").select("file_path")
    return read_input(spark, root, "generation_rows").join(listing, "file_path", "left_semi")


def generation_by_fuel_month(spark: SparkSession, root: str) -> DataFrame:
    r = _readings(spark, root).select(
        strip_ws("id_subsistema").alias("id_subsistema"),
        strip_ws("nom_tipocombustivel").alias("nom_tipocombustivel"),
        event_month("din_instante").alias("month"),
        strip_ws("id_ons").alias("plant"),
        "val_geracao",
    )
    # Plant level first: a distinct count becomes a plain count afterwards.
    per_plant = r.groupBy("id_subsistema", "nom_tipocombustivel", "month", "plant").agg(
        F.sum("val_geracao").alias("e")
    )
    return per_plant.groupBy("id_subsistema", "nom_tipocombustivel", "month").agg(
        F.sum("e").alias("energy_mwh"), F.count("plant").alias("plants")
    )


GENERATION_BY_FUEL_MONTH_SQL = f"""
SELECT {_TRIM.format(c='id_subsistema')} AS id_subsistema,
       {_TRIM.format(c='nom_tipocombustivel')} AS nom_tipocombustivel,
       strftime(din_instante, '%Y-%m') AS month, sum(val_geracao) AS energy_mwh,
       count(DISTINCT {_TRIM.format(c='id_ons')}) AS plants
FROM ({_READINGS_SQL}) GROUP BY 1, 2, 3
"""


def generation_mix_share(spark: SparkSession, root: str) -> DataFrame:
    r = _readings(spark, root)
    by_type = r.groupBy(
        strip_ws("id_subsistema").alias("id_subsistema"),
        F.year("din_instante").cast("int").alias("year"),
        norm_id("nom_tipousina").alias("nom_tipousina"),
    ).agg(F.sum("val_geracao").alias("energy_mwh"))
    total = F.sum("energy_mwh").over(Window.partitionBy("id_subsistema", "year"))
    return by_type.withColumn("share", F.when(total != 0, F.col("energy_mwh") / total))


GENERATION_MIX_SHARE_SQL = f"""
WITH t AS (
  SELECT {_TRIM.format(c='id_subsistema')} AS id_subsistema, CAST(year(din_instante) AS INT) AS year,
         upper({_TRIM.format(c='nom_tipousina')}) AS nom_tipousina, sum(val_geracao) AS energy_mwh
  FROM ({_READINGS_SQL}) GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN sum(energy_mwh) OVER (PARTITION BY id_subsistema, year) <> 0
               THEN energy_mwh / sum(energy_mwh) OVER (PARTITION BY id_subsistema, year) END AS share
FROM t
"""


def top_plants_per_state(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Plants ranked by energy within (state, year); ties share a rank."""
    r = _readings(spark, root)
    per_plant = r.groupBy(
        norm_id("id_estado").alias("id_estado"),
        F.year("din_instante").cast("int").alias("year"),
        strip_ws("id_ons").alias("id_ons"),
    ).agg(F.sum("val_geracao").alias("energy_mwh"))
    w = Window.partitionBy("id_estado", "year").orderBy(F.desc("energy_mwh"))
    return per_plant.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


TOP_PLANTS_PER_STATE_SQL = f"""
WITH p AS (
  SELECT upper({_TRIM.format(c='id_estado')}) AS id_estado, CAST(year(din_instante) AS INT) AS year,
         {_TRIM.format(c='id_ons')} AS id_ons, sum(val_geracao) AS energy_mwh
  FROM ({_READINGS_SQL}) GROUP BY 1, 2, 3
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY id_estado, year ORDER BY energy_mwh DESC) AS INT) AS rank FROM p
) WHERE rank <= 5
"""


def plant_outage_runs(spark: SparkSession, root: str, min_hours: int = 3) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive hours with output <= 0.

    Hourly output per plant is the maximum usable value. Only down hours enter
    the window, so the hot plant's partition holds its outages, not its rows.
    """
    rows = read_input(spark, root, "generation_rows").where(
        F.col("din_instante").isNotNull() & F.col("id_ons").isNotNull() & usable_measure("val_geracao")
    )
    hourly = rows.groupBy(strip_ws("id_ons").alias("id_ons"), "din_instante").agg(
        F.max("val_geracao").alias("output")
    )
    down = hourly.where(F.col("output") <= 0)
    return consecutive_runs(down, "id_ons", "din_instante", 3600, min_hours).select(
        "id_ons", "start", "end", "hours"
    )


PLANT_OUTAGE_RUNS_SQL = f"""
WITH h AS (
  SELECT {_TRIM.format(c='id_ons')} AS id_ons, din_instante, max(val_geracao) AS output
  FROM generation_rows
  WHERE din_instante IS NOT NULL AND id_ons IS NOT NULL AND val_geracao IS NOT NULL AND NOT isnan(val_geracao)
  GROUP BY 1, 2
), d AS (
  SELECT id_ons, din_instante,
         epoch(din_instante) / 3600 - row_number() OVER (PARTITION BY id_ons ORDER BY din_instante) AS g
  FROM h WHERE output <= 0
)
SELECT id_ons, min(din_instante) AS start, max(din_instante) AS "end", count(*) AS hours
FROM d GROUP BY id_ons, g HAVING count(*) >= 3
"""


def generation_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    r = _readings(spark, root)
    return r.groupBy(
        strip_ws("nom_tipocombustivel").alias("nom_tipocombustivel"),
        F.hour("din_instante").alias("hour_of_day"),
    ).agg(F.avg("val_geracao").alias("avg_mw"), F.count(F.lit(1)).alias("readings"))


GENERATION_HOURLY_PROFILE_SQL = f"""
SELECT {_TRIM.format(c='nom_tipocombustivel')} AS nom_tipocombustivel,
       CAST(hour(din_instante) AS INT) AS hour_of_day, avg(val_geracao) AS avg_mw, count(*) AS readings
FROM ({_READINGS_SQL}) GROUP BY 1, 2
"""


def bronze_partition_layout(spark: SparkSession, root: str) -> DataFrame:
    """Rows and files per bronze partition (subsystem, state, event month)."""
    rows = listed_rows(spark, root)
    per_file = rows.groupBy(
        "id_subsistema", "id_estado", event_month("din_instante").alias("event_month"), "file_path"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("id_subsistema", "id_estado", "event_month").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files")
    )


_LISTED_GEN_SQL = """
  SELECT g.* FROM generation_rows g
  WHERE g.file_path IN (SELECT file_path FROM raw_files WHERE feed_name = 'generation'
                        AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') AND size_bytes > 0)
"""

BRONZE_PARTITION_LAYOUT_SQL = f"""
SELECT id_subsistema, id_estado, strftime(din_instante, '%Y-%m') AS event_month,
       count(*) AS rows, count(DISTINCT file_path) AS files
FROM ({_LISTED_GEN_SQL}) GROUP BY 1, 2, 3
"""


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Attach the first broken domain rule, or 'ok'."""
    v = F.col("val_geracao")
    reason = (
        F.when(F.col("din_instante").isNull(), "no_time")
        .when(F.col("id_ons").isNull() | (strip_ws("id_ons") == ""), "no_plant")
        .when(v.isNull(), "no_value")
        .when(F.isnan(v), "nan")
        .when(v < 0, "negative")
        .when(v > 50000, "spike")
        .otherwise("ok")
    )
    return df.withColumn("reason", reason)


def write_quarantine_split(df: DataFrame, path: str) -> None:
    """One pass, one write: rows land under ``reason=ok`` (onward) or under
    their rule's partition (the quarantine). Each task writes what it reads, as nearly
    all rows have one reason and would otherwise meet in few tasks."""
    quarantine_reason(df).write.mode("append").partitionBy("reason").parquet(path)


def quarantine_generation_rows(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Every raw generation row with its reason, after writing the split:
    ``reason=ok`` holds the rows that go onward, every other ``reason=`` the
    quarantine (a fresh table under the shared folder unless given)."""
    target = table_path or f"{fresh_dir(spark, 'quarantine-generation')}/generation_checked"
    write_quarantine_split(read_input(spark, root, "generation_rows"), target)
    return spark.read.parquet(target).select("file_path", "din_instante", "id_ons", "val_geracao", "reason")


QUARANTINE_GENERATION_ROWS_SQL = """
SELECT file_path, din_instante, id_ons, val_geracao,
       CASE WHEN din_instante IS NULL THEN 'no_time'
            WHEN id_ons IS NULL OR regexp_replace(id_ons, '^\\s+|\\s+$', '', 'g') = '' THEN 'no_plant'
            WHEN val_geracao IS NULL THEN 'no_value'
            WHEN isnan(val_geracao) THEN 'nan'
            WHEN val_geracao < 0 THEN 'negative'
            WHEN val_geracao > 50000 THEN 'spike'
            ELSE 'ok' END AS reason
FROM generation_rows
"""

PLANT_ATTRIBUTES = ("nom_usina", "id_estado", "id_subsistema", "nom_tipocombustivel", "ceg")


def plant_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """(plant, attribute) pairs with more than one value after trimming and
    lower-casing. Three grouping levels replace two distinct counts."""
    rows = read_input(spark, root, "generation_rows").where(F.col("id_ons").isNotNull())
    pairs = rows.select(
        strip_ws("id_ons").alias("id_ons"),
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.col(a).alias("raw")) for a in PLANT_ATTRIBUTES
        ])).alias("p"),
    ).select("id_ons", "p.attribute", "p.raw").where(F.col("raw").isNotNull())
    distinct_raw = pairs.select("id_ons", "attribute", "raw").distinct()
    per_norm = distinct_raw.groupBy("id_ons", "attribute", F.lower(strip_ws("raw")).alias("norm")).agg(
        F.count(F.lit(1)).alias("raws")
    )
    return (
        per_norm.groupBy("id_ons", "attribute")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("raws").alias("raw_variants"))
        .where(F.col("variants") > 1)
    )


PLANT_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH p AS (
  SELECT {_TRIM.format(c='id_ons')} AS id_ons, a.attribute, a.raw FROM generation_rows,
    LATERAL (VALUES ('nom_usina', nom_usina), ('id_estado', id_estado), ('id_subsistema', id_subsistema),
                    ('nom_tipocombustivel', nom_tipocombustivel), ('ceg', ceg)) a(attribute, raw)
  WHERE id_ons IS NOT NULL AND a.raw IS NOT NULL
)
SELECT id_ons, attribute, count(DISTINCT lower({_TRIM.format(c='raw')})) AS variants,
       count(DISTINCT raw) AS raw_variants
FROM p GROUP BY 1, 2 HAVING count(DISTINCT lower({_TRIM.format(c='raw')})) > 1
"""


def approx_distinct_plants_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plants per month from theta sketches; row counts exact."""
    from voltlake.operators.sketches import approx_distinct

    rows = read_input(spark, root, "generation_rows").where(
        F.col("din_instante").isNotNull() & F.col("id_ons").isNotNull()
    )
    return rows.groupBy(event_month("din_instante").alias("month")).agg(
        approx_distinct(strip_ws("id_ons")).alias("plants"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_heavy_plants(spark: SparkSession, root: str, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Plants holding at least ``share`` of the rows, from Misra-Gries counters.

    Counters undercount by at most N/(k+1) (0.05% of N at the default), so the
    cut at ``share`` minus that bound keeps every plant at or above ``share``
    and none below ``share`` minus twice the bound.
    """
    from voltlake.operators.sketches import heavy_hitters

    rows = read_input(spark, root, "generation_rows").where(F.col("id_ons").isNotNull())
    hh = heavy_hitters(rows.select(strip_ws("id_ons").alias("id_ons")), "id_ons", k)
    cut = F.col("total") * (share - 1.0 / (k + 1))
    return hh.where(F.col("est_rows") >= cut).select(
        "id_ons", "est_rows", (F.col("est_rows") / F.col("total")).alias("share")
    )


def plant_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Plant ids linked by a shared registry code (ceg) or by the same
    normalised name within a state, grouped into connected components."""
    from voltlake.operators.graph import connected_components, star_edges

    rows = read_input(spark, root, "generation_rows").where(F.col("id_ons").isNotNull()).select(
        strip_ws("id_ons").alias("node"),
        F.lower(strip_ws("ceg")).alias("ceg_key"),
        F.when(
            F.col("nom_usina").isNotNull() & F.col("id_estado").isNotNull(),
            F.concat_ws("\u0001", F.regexp_replace(F.lower(strip_ws("nom_usina")), r"\s+", " "), norm_id("id_estado")),
        ).alias("name_key"),
    )
    nodes = rows.select("node").distinct()
    edges = star_edges(rows, "ceg_key", "node").unionByName(star_edges(rows, "name_key", "node"))
    comp = connected_components(nodes, edges)
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(size, "component").select(
        F.col("node").alias("id_ons"), F.col("component").alias("group_id"), "group_size"
    )


def plant_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per physical plant: its ids are grouped as in
    :func:`plant_identity_groups`, and each attribute has the value of most rows.

    Case and surrounding space don't make a value another one; ``conflicts``
    counts attributes with several values. Blank text is no value.
    """
    groups = plant_identity_groups(spark, root)
    rows = read_input(spark, root, "generation_rows").where(F.col("id_ons").isNotNull())
    # The few combinations of attributes are counted before they are unfolded.
    combined = rows.groupBy(
        strip_ws("id_ons").alias("id_ons"), *[strip_ws(a).alias(a) for a in PLANT_ATTRIBUTES]
    ).agg(F.count(F.lit(1)).alias("n"))
    spelled = combined.join(groups.select("id_ons", "group_id"), "id_ons").select("group_id", "n", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("shown")) for a in PLANT_ATTRIBUTES
    ])).alias("p")).select("group_id", "p.*", "n").where("shown <> ''").groupBy("group_id", "attribute", "shown").agg(
        F.sum("n").alias("n")
    )
    values = spelled.groupBy("group_id", "attribute", F.lower("shown").alias("value")).agg(
        F.sum("n").alias("n"), F.min(F.struct(-F.col("n"), "shown"))["shown"].alias("shown")
    )
    best = values.groupBy("group_id", "attribute").agg(
        F.min(F.struct(-F.col("n"), "value", "shown"))["shown"].alias("shown"), F.count(F.lit(1)).alias("values")
    )
    wide = best.groupBy("group_id").agg(
        *[F.max(F.when(F.col("attribute") == a, F.col("shown"))).alias(a) for a in PLANT_ATTRIBUTES],
        F.count_if(F.col("values") > 1).alias("conflicts"),
    )
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("plant_ids"))
    return sizes.join(wide, "group_id", "left").select(
        "group_id", "plant_ids", *PLANT_ATTRIBUTES, F.coalesce("conflicts", F.lit(0)).alias("conflicts")
    )
