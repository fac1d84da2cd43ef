"""voltlake: incremental ingestion and analytics of power-grid time series on Spark.

Raw CSV and Parquet files published per period become a bronze table with
lineage, then a typed silver table promoted past a per-job high-water mark.
Control tables (file ledger, run log, mark log) are plain append-only Parquet
tables reduced to their current state on read.

Subpackages:
    functions  column expressions shared by every job (casts, path keys)
    sources    feed manifests, downloads, listings and raw-file readers
    operators  DataFrame operators: conform, merge, quality, series, sketches
    plans      dataset specs, bronze and silver jobs, reports over the tables
    streaming  Structured Streaming variants of ingestion and aggregation
"""

__version__ = "0.1.0"
