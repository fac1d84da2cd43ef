"""Approximate aggregates with stated error bounds.

* distinct counts: theta sketches, exact below the sketch's nominal size;
* quantiles: ``percentile_approx`` (Greenwald-Khanna), rank error n/accuracy;
* heavy hitters: Misra-Gries summaries built per partition and merged.

All three are mergeable, so they run as partial aggregates: a hot key is
summarised map-side and only small summaries cross the shuffle.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.sources.tables import shared_dir

# The per-batch functions below run in Python workers, which need not have
# this package installed; ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct(col: str | Column, lg_nominal_entries: int = 14) -> Column:
    """Distinct-count estimate from a theta sketch.

    Exact while the group has fewer distinct values than ``2**lg`` entries;
    above that the relative standard error is about ``1/sqrt(2**lg)``
    (0.8% at the default), so a 5% error is beyond six standard errors.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_nominal_entries))


def _reduce_counters(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction to at most ``k`` counters: subtract the
    (k+1)-th largest count from every counter and drop the non-positive ones."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def heavy_hitters(df: DataFrame, key: str, k: int = 2000) -> DataFrame:
    """Counter per key that underestimates its true count by at most N/(k+1).

    Each partition keeps at most ``k`` counters (pandas ``value_counts`` per
    Arrow batch, reduced as it grows) and also reports its row count under a
    NULL key. Summing the summaries per key keeps the N/(k+1) bound, since
    Misra-Gries summaries are mergeable. Rows with a NULL key are not counted.
    Returns ``(key, est_rows, total)`` with ``total`` = N.
    """
    k = int(k)

    def summarise(batches):
        acc = None
        n = 0
        for b in batches:
            keys = b[key].dropna()
            n += len(keys)
            vc = keys.value_counts()
            acc = vc if acc is None else acc.add(vc, fill_value=0)
            if len(acc) > 4 * k:
                acc = _reduce_counters(acc, k)
        out = [pd.DataFrame({key: [None], "cnt": [n]})]
        if acc is not None:
            acc = _reduce_counters(acc, k)
            out.append(pd.DataFrame({key: acc.index.astype(str), "cnt": acc.values.astype("int64")}))
        yield pd.concat(out, ignore_index=True).astype({"cnt": "int64"})

    summaries = df.select(key).mapInPandas(summarise, f"{key} string, cnt bigint")
    # Written down once, so that the total below doesn't read the rows again.
    shared_dir(df.sparkSession)
    merged = summaries.groupBy(key).agg(F.sum("cnt").alias("est_rows")).checkpoint()
    # A global aggregate is exactly one row, so broadcasting it is size-bounded.
    total = merged.where(F.col(key).isNull()).select(F.lit(1).alias("_one"), F.col("est_rows").alias("total"))
    return (
        merged.where(F.col(key).isNotNull())
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .drop("_one")
    )
