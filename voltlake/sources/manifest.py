"""Feed manifests: the files each feed publishes up to a date.

A feed publishes one file per year, or, from ``monthly_from`` on, one file per
month. The manifest is computed as a DataFrame (``explode(sequence(...))``),
so the download step can spread it over task slots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_of_parts(as_of: dt.date | str):
    d = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return d.year, d.month


def validate_feeds(feeds: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Feeds whose configuration cannot give a manifest, with the first problem.

    ``missing_prefix`` (NULL or blank URL prefix), ``missing_years`` (NULL
    bound), ``empty_range`` (min_year above the clamped max_year).
    """
    year, _ = _as_of_parts(as_of)
    clamped = F.least(F.col("max_year"), F.lit(year))
    problem = (
        F.when(F.col("url_prefix").isNull() | (F.trim("url_prefix") == ""), F.lit("missing_prefix"))
        .when(F.col("min_year").isNull() | F.col("max_year").isNull(), F.lit("missing_years"))
        .when(F.col("min_year") > clamped, F.lit("empty_range"))
    )
    return (
        feeds.select(
            "feed_name",
            problem.alias("problem"),
            "min_year",
            F.when(F.col("max_year").isNotNull(), clamped).cast("int").alias("clamped_max_year"),
        )
        .where(F.col("problem").isNotNull())
    )


def period_manifest(feeds: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per (feed, year, month) file published up to ``as_of``.

    ``month`` is NULL for annual files. The current year of a monthly feed
    stops at the month of ``as_of``. Feeds with an empty year range give no row
    (``validate_feeds`` reports them).
    """
    year, month = _as_of_parts(as_of)
    clamped = F.least(F.col("max_year"), F.lit(year))
    years = feeds.where(F.col("min_year") <= clamped).select(
        "feed_name", "url_prefix", "extension", "destination", "monthly_from",
        F.explode(F.sequence(F.col("min_year"), clamped)).alias("year"),
    )
    monthly = F.col("monthly_from").isNotNull() & (F.col("year") >= F.col("monthly_from"))
    last_month = F.when(F.col("year") == F.lit(year), F.lit(month)).otherwise(F.lit(12))
    periods = years.withColumn(
        "month",
        F.explode(
            F.when(monthly, F.sequence(F.lit(1), last_month)).otherwise(
                F.array(F.lit(None).cast("int"))
            )
        ),
    )
    suffix = F.concat(
        F.col("year").cast("string"),
        F.when(F.col("month").isNotNull(), F.concat(F.lit("_"), F.lpad(F.col("month").cast("string"), 2, "0")))
        .otherwise(F.lit("")),
        F.lit("."),
        F.col("extension"),
    )
    return periods.select(
        "feed_name",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.concat(F.substring_index("url_prefix", "/", -1), suffix).alias("file_name"),
        F.concat(F.col("url_prefix"), suffix).alias("url"),
        "destination",
    )
