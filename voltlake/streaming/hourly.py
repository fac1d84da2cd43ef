"""Hourly load totals kept by a stream with a fixed allowed lateness.

The watermark trails the largest event time seen by the allowed lateness;
an hour older than the watermark is final: its state is dropped and rows
arriving for it later are ignored. Each micro-batch emits the hours it
changed (update mode); the sink stores them under the micro-batch id,
overwriting that id on a replay, and readers take each hour's latest value.

Event times are zoneless; the watermark needs a zoned timestamp, so the hour
is also carried as the same wall-clock reading in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from voltlake.functions import norm_id, parse_decimal
from voltlake.streaming.ingest import ANY_AGE

def hour_instant(ts: str) -> Column:
    """The hour of a zoneless time as a UTC instant (for watermarks)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    secs = F.timestamp_diff("SECOND", epoch, F.col(ts))
    return F.timestamp_seconds(F.floor(secs / 3600) * 3600)


def hour_start(ts: str) -> Column:
    """The hour of a zoneless time, zoneless as well."""
    past = F.make_dt_interval(
        mins=F.extract(F.lit("MINUTE"), ts).cast("int"), secs=F.extract(F.lit("SECOND"), ts)
    )
    return F.col(ts) - past


def hourly_totals(readings: DataFrame, lateness: str = "48 hours") -> DataFrame:
    """Streaming aggregate: load per (subsystem, hour), finalised after
    ``lateness`` behind the largest event time seen."""
    clean = (
        readings.where(F.col("id_subsistema").isNotNull() & F.col("din_instante").isNotNull())
        .select(
            norm_id("id_subsistema").alias("id_subsistema"),
            hour_start("din_instante").alias("hour"),
            hour_instant("din_instante").alias("event_hour"),
            parse_decimal("val_cargaenergiahomwmed").alias("mw"),
        )
        .where(F.col("mw").isNotNull())
    )
    return (
        clean.withWatermark("event_hour", lateness)
        .groupBy("id_subsistema", "event_hour", "hour")
        .agg(F.sum("mw").alias("load_mw"), F.count(F.lit(1)).alias("readings"))
    )


def start_hourly_totals(spark: SparkSession, source_dir: str, schema: StructType, table_path: str,
                        checkpoint: str, file_glob: str | None = None, lateness: str = "48 hours",
                        available_now: bool = True) -> StreamingQuery:
    """Run :func:`hourly_totals` over Parquet files landing in ``source_dir``, which may
    be a pattern. ``file_glob`` narrows the names of the files themselves."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    totals = hourly_totals(reader.parquet(source_dir), lateness)

    def write(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("_epoch", F.lit(epoch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_epoch").parquet(table_path))

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Latest emitted value of every (subsystem, hour)."""
    emitted = spark.read.parquet(table_path)
    return emitted.groupBy("id_subsistema", "hour").agg(
        F.max(F.struct("_epoch", "load_mw", "readings")).alias("w")
    ).select("id_subsistema", "hour", "w.load_mw", "w.readings")
