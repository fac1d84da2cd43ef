"""Conforming batches: alignment to a target schema, lineage, typed readings.

``align_to_schema`` is the one place where raw text becomes typed values: a
single ``select`` with one cast per target column, so Catalyst collapses it
with whatever projection follows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructType, TimestampNTZType

from voltlake.functions import norm_id, parse_day_or_instant, parse_decimal, strip_ws, utc_instant, zoneless


class MissingColumnsError(ValueError):
    """A target column has no counterpart in the batch."""


def cast_to(c: Column, source: DataType, target: DataType) -> Column:
    """Cast one column under the silver rules; a failed cast is NULL."""
    if source == target:
        return c
    if isinstance(source, StringType) and isinstance(target, DoubleType):
        return parse_decimal(c)
    if isinstance(source, StringType) and isinstance(target, TimestampNTZType):
        return parse_day_or_instant(c)
    return c.try_cast(target)


def align_to_schema(df: DataFrame, target: StructType) -> DataFrame:
    """Target columns in target order, cast to target types, extras dropped.

    Names match ignoring case. A target column with no match raises
    :class:`MissingColumnsError` naming every missing column. Aligning an
    aligned frame changes nothing.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in target.fields if f.name.lower() not in by_lower]
    if missing:
        raise MissingColumnsError(f"batch lacks target column(s): {', '.join(missing)}")
    cols = []
    for f in target.fields:
        src = by_lower[f.name.lower()]
        cols.append(cast_to(F.col(f"`{src.name}`"), src.dataType, f.dataType).alias(f.name))
    return df.select(*cols)


def normalize_types(df: DataFrame, columns: dict[str, DataType]) -> DataFrame:
    """Cast the given columns (whose type varies between files) to one type."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in columns.items() if c in df.columns})


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def add_lineage(df: DataFrame, run_time, source_file: Column | None = None) -> DataFrame:
    """``ingestion_timestamp`` (one value per run) and ``source_file``.

    ``source_file`` defaults to the scan's ``_metadata.file_path``; it must be
    taken on the scan itself, before any union.
    """
    src = source_file if source_file is not None else F.col("_metadata.file_path")
    return df.withColumns({
        "source_file": src,
        "ingestion_timestamp": utc_instant(run_time),
    })


def after_watermark(df: DataFrame, ts: Column, mark) -> DataFrame:
    """Rows strictly after the mark (NULL times drop out); every row when no mark."""
    if mark is None:
        return df
    return df.where(ts > zoneless(mark))


def load_readings(load_rows: DataFrame) -> DataFrame:
    """Usable hourly load readings: time and subsystem present, measure converts.

    Subsystem ids are trimmed and upper-cased; repeated rows stay.
    """
    return (
        load_rows.where(F.col("din_instante").isNotNull() & F.col("id_subsistema").isNotNull())
        .select(
            norm_id("id_subsistema").alias("id_subsistema"),
            "din_instante",
            parse_decimal("val_cargaenergiahomwmed").alias("mw"),
        )
        .where(F.col("mw").isNotNull())
    )


ENA_MEASURES = (
    "ena_bruta_regiao_mwmed",
    "ena_bruta_regiao_percentualmlt",
    "ena_armazenavel_regiao_mwmed",
    "ena_armazenavel_regiao_percentualmlt",
)


def ena_readings(ena_lines: DataFrame) -> DataFrame:
    """ENA lines with a converted day and subsystem; measures typed."""
    return (
        ena_lines.where(F.col("id_subsistema").isNotNull())
        .select(
            norm_id("id_subsistema").alias("id_subsistema"),
            parse_day_or_instant("ena_data").alias("ena_data"),
            *[parse_decimal(m).alias(m) for m in ENA_MEASURES],
        )
        .where(F.col("ena_data").isNotNull())
    )


def generation_readings(generation_rows: DataFrame) -> DataFrame:
    """Generation rows with a time and a usable (non-NULL, non-NaN) value."""
    return generation_rows.where(
        F.col("din_instante").isNotNull()
        & F.col("val_geracao").isNotNull()
        & ~F.isnan("val_geracao")
    )


def trimmed(c: str) -> Column:
    return strip_ws(c).alias(c)
