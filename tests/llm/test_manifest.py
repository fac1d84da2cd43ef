"""The Merkle manifest against a plain version. All rows are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from voltlake.llm import manifest

ROWS = "doc_id long, source string, lang string, n_chars long, text string, copy string, digest int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and per leaf the siblings left and right of its path."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for one in below[at]:
                    paths[one].append(("".join(nodes[k] for k in run if k < at), "".join(nodes[k] for k in run if k > at)))
        below = [sum((below[k] for k in run), []) for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    lower = {}
    for name in names:
        sources[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        lower[name] = tree([leaf(r, r[4]) for r in sources[name]])
    root, upper = tree([lower[n][0] for n in names])
    found = []
    for name, above in zip(names, upper):
        for row, path in zip(sources[name], lower[name][1]):
            folded = leaf(row, row[5])
            for left, right in path + above:
                folded = digest(left + folded + right)
            proof = digest("".join(left + right for left, right in path + above))
            found.append((row[0], leaf(row, row[4]), lower[name][0], root, proof, folded, folded == root))
    return found


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_every_copy_is_checked_as_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "PAGE_LEVELS", levels)
    monkeypatch.setattr(manifest, "PAGE", 3 ** levels)
    rng = random.Random(levels)
    rows = [(i, rng.choice(["a", "a", "a", "é", "Z", None, ""]), "en", i, f"text {i}\nend", f"text {i}\nend", 1) for i in range(90)]
    rows += [(200 + i, f"only {i}", None, None, None, None, 1) for i in range(12)]
    rows += [(300, "a", "en", 3, "one", "two", 1), (301, "a", "en", 0, "", None, 1), (302, "b", "en", 9, "x" * 200_000, "x" * 199_999, 1)]
    rows += [(303, "b", "en", 1, "twice", "twice", 1)] * 2 + [(None, None, "fr", 1, "no id", "no id", 1)]
    got = [tuple(r) for r in manifest.audit(spark.createDataFrame(rows, ROWS), "copy").collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    assert sum(not r[-1] for r in got) == 3


def test_few_or_no_documents(spark):
    none = spark.createDataFrame([], ROWS)
    assert manifest.audit(none).collect() == []
    only = manifest.audit(spark.createDataFrame([(7, "a", "en", 1, "x", "x", 1)], ROWS)).first()
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded_root"]
    assert only["proof_sha256"] == digest("")


def test_the_root_changes_with_any_value(spark):
    rows = spark.createDataFrame([(i, "a", "en", i, "same", "same", 1) for i in range(5)], ROWS)
    changed = rows.withColumn("lang", F.when(F.col("doc_id") == 3, "de").otherwise(F.col("lang")))
    assert manifest.audit(rows).first()["root"] != manifest.audit(changed).first()["root"]
