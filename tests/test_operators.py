"""Operators on small frames built here, with odd rows on purpose."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from voltlake.operators.conform import MissingColumnsError, align_to_schema
from voltlake.operators.graph import connected_components, star_edges
from voltlake.operators.merge import merge_update_from, merge_upsert
from voltlake.operators.sketches import approx_distinct, heavy_hitters
from voltlake.sources.manifest import period_manifest, validate_feeds

TARGET = StructType([
    StructField("id_subsistema", StringType()),
    StructField("din_instante", TimestampNTZType()),
    StructField("val", DoubleType()),
])


def test_align_reorders_casts_and_drops(spark):
    df = spark.createDataFrame(
        [("9", " 1,5 ", "SE", dt.datetime(2024, 1, 1)), ("x", "2.5", "NE", None)],
        "extra string, VAL string, Id_Subsistema string, din_instante timestamp_ntz",
    )
    out = align_to_schema(df, TARGET)
    assert out.columns == ["id_subsistema", "din_instante", "val"]
    assert [tuple(r) for r in out.orderBy("id_subsistema").collect()] == [
        ("NE", None, 2.5), ("SE", dt.datetime(2024, 1, 1), None)]


def test_align_twice_equals_once(spark):
    df = spark.createDataFrame([("SE", dt.datetime(2024, 1, 1), "3")], "id_subsistema string, din_instante timestamp_ntz, val string")
    once = align_to_schema(df, TARGET)
    assert once.collect() == align_to_schema(once, TARGET).collect()


def test_align_missing_column_names_it(spark):
    df = spark.createDataFrame([("SE",)], "id_subsistema string")
    with pytest.raises(MissingColumnsError, match="din_instante.*val"):
        align_to_schema(df, TARGET)


def test_merge_upsert_null_keys_never_match(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame([("b", 20), ("c", 30), (None, 40)], "k string, v int")
    once = merge_upsert(target, source, ["k"])
    assert Counter(tuple(r) for r in once.collect()) == Counter([("a", 1), ("b", 20), ("c", 30), (None, 3), (None, 40)])
    keyed_twice = [tuple(r) for r in merge_upsert(once, source, ["k"]).collect() if r["k"] is not None]
    assert Counter(keyed_twice) == Counter([("a", 1), ("b", 20), ("c", 30)])


def test_merges_reject_two_source_rows_for_one_key(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame([("b", 20), ("b", 21)], "k string, v int")
    for merge in (merge_upsert, merge_update_from):
        with pytest.raises(Exception, match="two source rows"):
            merge(target, source, ["k"]).collect()


def test_merge_update_from_changes_matches_only(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), (None, 3, "z")], "k string, v int, w string")
    source = spark.createDataFrame([("b", None), ("c", 30), (None, 40), (None, 41)], "k string, v int")
    merged = merge_update_from(target, source, ["k"])
    assert merged.columns == target.columns
    assert Counter(tuple(r) for r in merged.collect()) == Counter([("a", 1, "x"), ("b", None, "y"), (None, 3, "z")])


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    memberships = [(f"k{rng.randrange(60)}", rng.choice(nodes)) for _ in range(150)]
    # a long chain, so propagation needs several rounds
    memberships += [(f"chain{i}", nodes[i]) for i in range(30)] + [(f"chain{i}", nodes[i + 1]) for i in range(30)]
    mem = spark.createDataFrame(memberships, "key string, node string")
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    comp = {r["node"]: r["component"] for r in connected_components(node_df, star_edges(mem, "key", "node")).collect()}
    by_key = {}
    for k, n in memberships:
        by_key.setdefault(k, []).append(n)
    pairs = [(ns[0], n) for ns in by_key.values() for n in ns[1:]]
    assert comp == _union_find(pairs, nodes)


def test_heavy_hitters_bound(spark):
    rng = random.Random(11)
    keys = ["hot"] * 3000 + ["warm"] * 400 + [f"k{rng.randrange(5000)}" for _ in range(20000)] + [None] * 50
    df = spark.createDataFrame([(k,) for k in keys], "plant string").repartition(6)
    k = 50
    out = {r["plant"]: (r["est_rows"], r["total"]) for r in heavy_hitters(df, "plant", k).collect()}
    exact = Counter(x for x in keys if x is not None)
    n = sum(exact.values())
    assert out["hot"][1] == n
    for plant, (est, _) in out.items():
        assert exact[plant] - n / (k + 1) <= est <= exact[plant]
    assert "hot" in out and "warm" in out


def test_theta_distinct_exact_for_small_groups(spark):
    rows = [("a", f"p{i % 37}") for i in range(500)] + [("b", f"q{i}") for i in range(100)] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, plant string")
    got = {r["g"]: r["n"] for r in df.groupBy("g").agg(approx_distinct("plant").alias("n")).collect()}
    assert got == {"a": 37, "b": 100, "c": 0}


def test_theta_distinct_within_five_percent(spark):
    df = spark.range(0, 60000).select((F.col("id") % 25000).cast("string").alias("plant"))
    est = df.agg(approx_distinct("plant").alias("n")).first()["n"]
    assert math.isclose(est, 25000, rel_tol=0.05)


def test_manifest_monthly_and_annual(spark):
    feeds = spark.createDataFrame(
        [("gen", "https://x/y/geracao_", "parquet", "raw/gen", 2020, 2030, 2022),
         ("ann", "https://x/y/ann_", "csv", "raw/ann", 2020, 2030, None),
         ("bad", "https://x/y/bad_", "csv", "raw/bad", 2027, 2024, None),
         ("blank", "  ", "csv", "raw/blank", 2020, 2021, None)],
        "feed_name string, url_prefix string, extension string, destination string, "
        "min_year int, max_year int, monthly_from int",
    )
    m = period_manifest(feeds, "2023-03-15")
    counts = {r["feed_name"]: r["count"] for r in m.groupBy("feed_name").count().collect()}
    assert counts["gen"] == 17 and counts["ann"] == 4 and "bad" not in counts
    names = {r["file_name"] for r in m.where("feed_name = 'gen'").collect()}
    assert {"geracao_2020.parquet", "geracao_2022_12.parquet", "geracao_2023_03.parquet"} <= names
    assert "geracao_2023_04.parquet" not in names
    later = period_manifest(feeds, "2024-01-01").select("feed_name", "file_name")
    assert m.select("feed_name", "file_name").subtract(later).count() == 0
    problems = {r["feed_name"]: r["problem"] for r in validate_feeds(feeds, "2023-03-15").collect()}
    assert problems == {"bad": "empty_range", "blank": "missing_prefix"}


def _glob_matches(glob: str, name: str) -> bool:
    import fnmatch

    assert glob.startswith("{") and glob.endswith("}")
    return any(fnmatch.fnmatchcase(name, alt) for alt in glob[1:-1].split(","))


@pytest.mark.parametrize("start", ["2024-06", "2024-01", "2024-10", "2024-12", "1999-09", "2009-12", "2099-01"])
def test_months_from_glob_matches_exactly_later_months(start):
    from voltlake.plans.tables import months_from_glob

    glob = months_from_glob(start)
    months = [f"{y:04d}-{m:02d}" for y in range(1990, 2120) for m in range(1, 13)]
    assert [mo for mo in months if _glob_matches(glob, mo)] == [mo for mo in months if mo >= start]


def test_read_since_lists_only_later_months(spark, scratch):
    from pyspark.sql.types import StringType, StructField, StructType

    from voltlake.plans.tables import Lake

    lake = Lake(spark, scratch)
    schema = StructType([StructField("v", StringType()), StructField("id_subsistema", StringType()),
                         StructField("event_month", StringType())])
    lake.ensure("t", schema)
    rows = [(f"r{i}", sub, month) for i, (sub, month) in enumerate(
        [("SE", "2023-12"), ("SE", "2024-05"), ("SE", "2024-06"), (" ne ", "2024-11"), ("SE", "2025-01"), (None, "2026-02")])]
    lake.append("t", spark.createDataFrame(rows, schema), ("id_subsistema", "event_month"))
    got = Counter((r["id_subsistema"], r["event_month"]) for r in lake.read_since("t", ("id_subsistema",), "2024-06").collect())
    assert got == Counter([("SE", "2024-06"), (" ne ", "2024-11"), ("SE", "2025-01"), (None, "2026-02")])
    assert lake.read_since("t", ("id_subsistema",), "2030-01").count() == 0
