"""Reading the published input tables and locating shared scratch storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table stored as ``{root}/{name}.parquet``.

    Reading goes through the Parquet source, so later filters and projections
    are pushed into the scan (``PushedFilters`` / ``ReadSchema``).
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def local_spelling(path: str) -> str:
    """``file:/x`` and ``file:///x`` as ``/x``; other URIs unchanged."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path.rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set
    on the context). Only a local session without either gets a fresh folder
    of its own; on a cluster the setting is required, because a machine-local
    folder is invisible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return local_spelling(configured)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return local_spelling(current)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="voltlake-"))
    return local_spelling(spark.sparkContext.getCheckpointDir())


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder, one per run."""
    path = os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path
