"""Consumption views of the hourly load series.

Every view starts from :func:`load_readings` (converted measure, normalised
subsystem) and reduces to hourly or daily values before any window, so the
shuffles carry pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.functions import event_month, norm_id, parse_decimal, usable_measure
from voltlake.operators.conform import load_readings
from voltlake.operators.series import missing_runs
from voltlake.sources.tables import read_input

# SQL spelling of the shared rules, for the reference queries below.
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_DEC = (
    "CASE WHEN regexp_full_match(" + _TRIM + ", '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    " THEN CAST(" + _TRIM + " AS DOUBLE) END"
)
_READINGS_SQL = f"""
  SELECT upper({_TRIM.format(c='id_subsistema')}) AS id_subsistema, din_instante,
         {_DEC.format(c='val_cargaenergiahomwmed')} AS mw
  FROM load_rows
  WHERE din_instante IS NOT NULL AND id_subsistema IS NOT NULL
    AND {_DEC.format(c='val_cargaenergiahomwmed')} IS NOT NULL
"""


def hourly_load(readings: DataFrame) -> DataFrame:
    """Sum of readings per (subsystem, hour); repeats add."""
    return readings.groupBy("id_subsistema", "din_instante").agg(
        F.sum("mw").alias("load_mw"), F.count(F.lit(1)).alias("readings")
    )


def daily_energy(readings: DataFrame) -> DataFrame:
    """Energy per (subsystem, day): one MWmed reading is one hour's MWh.

    Two-level aggregation (hour, then day) replaces a distinct count, which
    would duplicate rows through an Expand before the shuffle.
    """
    hourly = hourly_load(readings)
    return hourly.groupBy("id_subsistema", F.to_date("din_instante").alias("day")).agg(
        F.sum("load_mw").alias("energy_mwh"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("readings").alias("readings"),
    )


def load_daily_energy(spark: SparkSession, root: str) -> DataFrame:
    return daily_energy(load_readings(read_input(spark, root, "load_rows")))


LOAD_DAILY_ENERGY_SQL = f"""
SELECT id_subsistema, CAST(din_instante AS DATE) AS day, sum(mw) AS energy_mwh,
       count(DISTINCT din_instante) AS hours, count(*) AS readings
FROM ({_READINGS_SQL}) GROUP BY 1, 2
"""


def monthly_peak(readings: DataFrame) -> DataFrame:
    """Hours whose load equals the month's maximum, ties kept."""
    hourly = hourly_load(readings).withColumn("month", event_month("din_instante"))
    w = Window.partitionBy("id_subsistema", "month")
    return (
        hourly.withColumn("peak_mw", F.max("load_mw").over(w))
        .where(F.col("load_mw") == F.col("peak_mw"))
        .select("id_subsistema", "month", F.col("din_instante").alias("peak_hour"), "peak_mw")
    )


def load_monthly_peak(spark: SparkSession, root: str) -> DataFrame:
    return monthly_peak(load_readings(read_input(spark, root, "load_rows")))


LOAD_MONTHLY_PEAK_SQL = f"""
WITH h AS (
  SELECT id_subsistema, din_instante, sum(mw) AS load_mw,
         strftime(din_instante, '%Y-%m') AS month
  FROM ({_READINGS_SQL}) GROUP BY 1, 2
)
SELECT id_subsistema, month, din_instante AS peak_hour, load_mw AS peak_mw
FROM h WHERE load_mw = (SELECT max(load_mw) FROM h h2
                        WHERE h2.id_subsistema = h.id_subsistema AND h2.month = h.month)
"""


def year_over_year(readings: DataFrame) -> DataFrame:
    """Annual energy and growth against the subsystem's previous year."""
    yearly = readings.groupBy("id_subsistema", F.year("din_instante").alias("year")).agg(
        F.sum("mw").alias("energy_mwh")
    )
    prev = yearly.select(
        "id_subsistema",
        (F.col("year") + 1).alias("year"),
        F.col("energy_mwh").alias("prev_energy_mwh"),
    )
    joined = yearly.join(prev, ["id_subsistema", "year"], "left")
    return joined.select(
        "id_subsistema",
        F.col("year").cast("int").alias("year"),
        "energy_mwh",
        "prev_energy_mwh",
        F.when(F.col("prev_energy_mwh") != 0, F.col("energy_mwh") / F.col("prev_energy_mwh") - 1).alias("growth"),
    )


def load_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return year_over_year(load_readings(read_input(spark, root, "load_rows")))


LOAD_YEAR_OVER_YEAR_SQL = f"""
WITH y AS (
  SELECT id_subsistema, CAST(year(din_instante) AS INT) AS year, sum(mw) AS energy_mwh
  FROM ({_READINGS_SQL}) GROUP BY 1, 2
)
SELECT a.id_subsistema, a.year, a.energy_mwh, b.energy_mwh AS prev_energy_mwh,
       CASE WHEN b.energy_mwh <> 0 THEN a.energy_mwh / b.energy_mwh - 1 END AS growth
FROM y a LEFT JOIN y b ON a.id_subsistema = b.id_subsistema AND b.year = a.year - 1
"""


def load_hour_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing hours inside each subsystem's load series."""
    rows = read_input(spark, root, "load_rows").where(
        F.col("din_instante").isNotNull() & F.col("id_subsistema").isNotNull()
    )
    present = rows.select(norm_id("id_subsistema").alias("id_subsistema"), "din_instante")
    return missing_runs(present, "id_subsistema", "din_instante", 3600)


LOAD_HOUR_GAPS_SQL = f"""
WITH p AS (
  SELECT DISTINCT upper({_TRIM.format(c='id_subsistema')}) AS id_subsistema, din_instante
  FROM load_rows WHERE din_instante IS NOT NULL AND id_subsistema IS NOT NULL
), ends AS (
  SELECT id_subsistema, min(din_instante) AS lo, max(din_instante) AS hi FROM p GROUP BY 1
), absent AS (
  SELECT id_subsistema, hour
  FROM (SELECT id_subsistema, lo, hi,
               unnest(generate_series(date_trunc('hour', lo), hi, INTERVAL 1 HOUR)) AS hour FROM ends)
  WHERE hour > lo AND hour < hi
  EXCEPT SELECT id_subsistema, din_instante FROM p
), runs AS (
  SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY id_subsistema ORDER BY hour) AS run FROM absent
)
SELECT id_subsistema, min(hour) AS gap_start, max(hour) AS gap_end, CAST(count(*) AS BIGINT) AS hours
FROM runs GROUP BY id_subsistema, run
"""


def approx_load_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile per subsystem from a mergeable quantile
    sketch (Greenwald-Khanna); rank error at most n / accuracy."""
    r = load_readings(read_input(spark, root, "load_rows"))
    return r.groupBy("id_subsistema").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("mw", [0.5, 0.95], accuracy).alias("q"),
    ).select("id_subsistema", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def generation_hourly(generation_rows: DataFrame) -> DataFrame:
    """Sum of usable generation per (subsystem, hour); an hour with rows but
    no usable value is present with a NULL sum."""
    v = F.when(usable_measure("val_geracao"), F.col("val_geracao"))
    return (
        generation_rows.where(F.col("id_subsistema").isNotNull() & F.col("din_instante").isNotNull())
        .groupBy(norm_id("id_subsistema").alias("id_subsistema"), F.col("din_instante").alias("hour"))
        .agg(F.sum(v).alias("generation_mw"))
    )


def load_generation_balance(spark: SparkSession, root: str) -> DataFrame:
    """Generation minus load per subsystem and hour (full outer join of the
    two hourly aggregates; each side is reduced before the shuffle)."""
    load = (
        read_input(spark, root, "load_rows")
        .where(F.col("id_subsistema").isNotNull() & F.col("din_instante").isNotNull())
        .groupBy(norm_id("id_subsistema").alias("id_subsistema"), F.col("din_instante").alias("hour"))
        .agg(F.sum(parse_decimal("val_cargaenergiahomwmed")).alias("load_mw"))
    )
    gen = generation_hourly(read_input(spark, root, "generation_rows"))
    return load.join(gen, ["id_subsistema", "hour"], "full").select(
        "id_subsistema", "hour", "load_mw", "generation_mw",
        (F.col("generation_mw") - F.col("load_mw")).alias("balance_mw"),
    )


LOAD_GENERATION_BALANCE_SQL = f"""
WITH l AS (
  SELECT upper({_TRIM.format(c='id_subsistema')}) AS s, din_instante AS h,
         sum({_DEC.format(c='val_cargaenergiahomwmed')}) AS load_mw
  FROM load_rows WHERE id_subsistema IS NOT NULL AND din_instante IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT upper({_TRIM.format(c='id_subsistema')}) AS s, din_instante AS h,
         sum(CASE WHEN NOT isnan(val_geracao) THEN val_geracao END) AS generation_mw
  FROM generation_rows WHERE id_subsistema IS NOT NULL AND din_instante IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(l.s, g.s) AS id_subsistema, coalesce(l.h, g.h) AS hour, load_mw, generation_mw,
       generation_mw - load_mw AS balance_mw
FROM l FULL OUTER JOIN g ON l.s = g.s AND l.h = g.h
"""


def align_load_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw load rows as a batch aligned to the silver load schema: names
    matched ignoring case, measure text to double, ``file_path`` dropped."""
    from voltlake.operators.conform import align_to_schema
    from voltlake.plans.datasets import LOAD

    return align_to_schema(read_input(spark, root, "load_rows"), LOAD.silver_schema)


ALIGN_LOAD_ROWS_SQL = f"""
SELECT id_subsistema, nom_subsistema, din_instante,
       {_DEC.format(c='val_cargaenergiahomwmed')} AS val_cargaenergiahomwmed
FROM load_rows
"""
