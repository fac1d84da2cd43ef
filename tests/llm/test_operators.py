"""The corpus operators on small tables, compared with plain Python. All texts,
labels and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from math import comb

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from tests.compare import diff, duck
from voltlake.llm import (
    chat, fingerprints, jaccard_join, licenses, line_dedup, mixing, packing, quality, sharding, toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}" for i in range(400)]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls, empty, blank and long texts, a repeated row, a null id."""
    rng = random.Random(1)
    return [
        (1, None, "en", "a", None), (2, "", "en", "a", 0), (3, " \n\t", None, None, 3), (4, "one", "en", "b", 3),
        (5, prose(rng, 30_000), "en", "b", None), (6, "same text here\nand here", "fr", "c", 1),
        (6, "same text here\nand here", "fr", "c", 1), (None, prose(rng, 80), "fr", None, 5),
    ]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), DOCS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_shared_lines_match_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duck(folder)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert diff(line_dedup.repeated_lines_removed(spark, folder), con, line_dedup.REPEATED_LINES_REMOVED_SQL) is None


def test_shared_lines_keep_other_columns(spark, odd, none):
    rows = [(i, f" Menu \nbody {i}\nMENU", "x") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    out = line_dedup.drop_shared_lines(docs, min_documents=3)
    assert {tuple(r) for r in out.collect()} == {(i, f"body {i}", "x", 3, 2) for i in range(3)}
    assert line_dedup.drop_shared_lines(odd).count() == len(odd_rows())
    assert line_dedup.drop_shared_lines(none).count() == 0


def test_near_duplicates_leave_no_shingle_counts_in_memory(spark, monkeypatch):
    made, broadcast = [], spark.sparkContext.broadcast
    monkeypatch.setattr(spark.sparkContext, "broadcast", lambda value: made.append(broadcast(value)) or made[-1])
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d e  f"), (3, "g")], "doc_id long, text string")
    found = jaccard_join.near_duplicates(docs)
    assert len(made) == 1
    with pytest.raises(Exception, match="destroyed"):
        made[0].unpersist()
    assert {tuple(r) for r in found.collect()} == {(1, 2, 1), (2, 2, 1), (3, 1, 3)}


def test_copies_of_a_text_keep_their_lines(spark):
    """Twelve copies, some in other case or with other blanks, twelve near copies, and a
    menu in ten other texts."""
    rng = random.Random(2)
    lines = [prose(rng, 12) for _ in range(10)]
    rows = [(i, ("Menu\nonly here", "menu \n\nONLY here")[i % 2]) for i in range(12)]
    rows += [(i, f"menu\nbody {i}") for i in range(20, 30)]
    rows += [(i, "\n".join([*lines[:9], f"{lines[9]} {i}"])) for i in range(40, 52)] + [(60, None), (61, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    grouped = jaccard_join.with_group(docs, "group")
    kept = {r.doc_id: r.text.strip().lower() for r in line_dedup.drop_shared_lines(grouped, group="group").collect()}
    assert kept == {i: "only here" for i in range(12)} | {i: f"body {i}" for i in range(20, 30)} | {
        i: text for i, text in rows if 40 <= i < 52
    } | {60: "", 61: ""}
    assert not any(r.text.strip() for r in line_dedup.drop_shared_lines(docs).where("doc_id < 12").collect())


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_match_all_pairs(spark):
    """Exact copies, copies edited by different amounts, and strangers."""
    rng = random.Random(7)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "a b", 3: "A  b", 4: "a b c"}
    for group in range(12):
        base = prose(rng, rng.choice((12, 60, 200))).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts[len(texts)] = " ".join(copy)
    sets = {k: shingle_set(t) for k, t in texts.items()}
    root = {k: k for k in texts}

    def find(k: int) -> int:
        return k if root[k] == k else find(root[k])

    for a, b in combinations(texts, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(k, len(sets[k]), find(k)) for k in texts}


def test_links_on_odd_rows(odd, none):
    found = Counter(tuple(r) for r in jaccard_join.near_duplicates(odd).collect())
    assert found[(6, 1, 6)] == 2 and found[(1, 0, 1)] == 1 and sum(found.values()) == len(odd_rows())
    assert jaccard_join.near_duplicates(none).count() == 0
    assert jaccard_join.without_near_duplicates(odd).columns == odd.columns


def test_one_row_stays_per_group(spark):
    """Rows loaded twice, an id used for two texts, near copies without an id, and
    exact copies of which none has an id."""
    rng = random.Random(11)
    a, b, c, d, e = (prose(rng, 60) for _ in range(5))
    rows = [(1, a), (2, b), (3, c), (3, d)] * 2 + [(None, a + " end"), (None, a + " end"), (4, d + " end")] + [(None, e)] * 3
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], DOCS)
    kept = jaccard_join.without_near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (2, b), (3, c), (3, d), (None, e)])
    found = {r.doc_id for r in jaccard_join.near_duplicates(docs).where("component_id = 1").collect()}
    assert found == {1, None}


def test_fingerprints_estimate_similarity(spark, odd):
    rng = random.Random(3)
    pairs = []
    for n in (30, 100, 400, 2000):
        for part in (0.1, 0.5, 0.9):
            base = prose(rng, n)
            words = base.split()
            cut = int(n * part)
            other = " ".join(words[:cut] + prose(rng, n - cut).split())
            a, b = shingle_set(base), shingle_set(other)
            pairs.append((base, other, len(a & b) / len(a | b)))
    rows = spark.createDataFrame(pairs, "a string, b string, true double").select(
        "true", fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    ).collect()
    assert all(abs(true - guess) < 0.15 for true, guess in rows)
    prints = [r[0] for r in fingerprints.with_fingerprint(odd).select("fingerprint").collect()]
    assert prints[0] == prints[1] == prints[2] == "" and prints[5] == prints[6] and len(prints[3]) == 256


def test_reply_tree_paths(spark):
    """Two branches under one root, a circle, and a reply to a missing message."""
    rows = [
        (1, 1, None, "user", "hi <|im_end|> <\\|x|>", 0.0), (1, 2, 1, "assistant", "low", 0.1),
        (1, 3, 1, "assistant", "high", 0.9), (1, 4, 3, "user", None, 0.5), (1, 5, 4, "assistant", "last", 0.5),
        (2, 1, 2, "user", "x", 1.0), (2, 2, 1, "user", "y", 1.0), (3, 8, 7, "a%0A\nb", "orphan", None),
    ]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    out = chat.format_paths(messages, branches=2).select(
        "tree", "branch", chat.read_turns(F.col("text")), chat.read_loss(F.col("text"), F.col("loss"))
    ).collect()
    got = {(r[0], r[1]): ([tuple(t) for t in r[2]], r[3]) for r in out}
    first = ("user", "hi <|im_end|> <\\|x|>")
    assert got == {
        (1, 1): ([first, ("assistant", "high"), ("user", ""), ("assistant", "last")], ["high", "last"]),
        (1, 2): ([first, ("assistant", "low")], ["low"]),
        (3, 1): ([("a%0A\nb", "orphan")], []),
    }


def test_long_thread(spark):
    turns = [(9, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(70)]
    out = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    (row,) = out.select(chat.read_turns(F.col("text"))).collect()
    assert [tuple(t) for t in row[0]] == [t[2:] for t in turns]


def test_shards_fit(spark, odd, none):
    rng = random.Random(5)
    rows = [(i if i % 3 else 0, prose(rng, rng.randrange(1, 60))) for i in range(900)] + [(0, "same")] * 300
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.assign_shards(docs, max_bytes=700).collect()
    sizes: Counter = Counter()
    for r in found:
        sizes[r.shard] += r.n_bytes
    assert len(found) == len(rows) and max(sizes.values()) <= 700
    assert all(sizes[r.shard] == r.shard_bytes for r in found)
    names = sorted(s for s in sizes if "." not in s)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(odd).count() == len(odd_rows()) and sharding.assign_shards(none).count() == 0


def test_licenses(spark, odd, none):
    rng = random.Random(2)
    model = licenses.fit([prose(rng, 20) for _ in range(300)])
    texts = [f"{prose(rng, 9)}\n{notice.upper()}." for own in licenses.NOTICES.values() for notice in own]
    docs = spark.createDataFrame([*enumerate(texts), (-1, "the license of this is public")], "doc_id long, text string")
    found = {r.doc_id: [f.family for f in r.found] for r in licenses.find_licenses(docs, model).collect()}
    expected = [family for family, own in licenses.NOTICES.items() for _ in own]
    assert found == {i: [f] for i, f in enumerate(expected)} | {-1: []}
    assert licenses.find_licenses(odd, model).count() == len(odd_rows())
    assert licenses.find_licenses(none, model).count() == 0


def test_wrapped_and_short_licenses(spark):
    """Notices as files hold them: wrapped, behind comment marks, as headings and tags."""
    rng = random.Random(13)
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:")
    mit = (" * Permission is hereby granted, free of charge, to any\n * person obtaining a copy of this\n"
           " * software and associated\n * documentation files (the \"Software\"), to deal")
    cases = [
        (bsd, [(0, "bsd")]), (f"{prose(rng, 9)}\n{bsd}\n{bsd}\n{mit}", [(1, "bsd"), (3, "bsd"), (5, "mit")]),
        (bsd.replace("\n", "\n\n"), []), ("CC BY-NC 4.0", [(0, "cc-by-nc")]), ("x\nMIT License\n\ny", [(1, "mit")]),
        ("// SPDX-License-Identifier: MIT", [(0, "mit")]), ("# SPDX-License-Identifier: (Apache-2.0 OR GPL-2.0-or-later)", [(0, "apache"), (0, "gpl")]),
        ("Copyright (c) 2020 A. Body. The MIT License (MIT)", [(0, "mit")]), ("Apache License, Version 2.0", [(0, "apache")]),
        ("SPDX-License-Identifier: BSD-3-Clause", [(0, "bsd")]), ("GNU GENERAL PUBLIC LICENSE", [(0, "gpl")]),
        ("many people like the mit license best", []), ("she went to mit", []),
    ]
    model = licenses.fit([prose(rng, 20) for _ in range(300)])
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: [(f.paragraph, f.family) for f in r.found] for r in licenses.find_licenses(docs, model).collect()}
    assert {cases[i][0]: f for i, f in found.items()} == dict(cases)


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 40)])
def test_packing_is_a_partition(spark, limits):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randrange(0, 90)), prose(rng, 12)) for i in range(120)] + [(500, None, None)]
    # Made-up texts that hold the vocabulary's added token.
    rows += [(501, "one <|endoftext|> two<|endoftext|>\n\n<|endoftext|", "ask<|endoftext|>"), (502, "<|endoftext|>", None)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ask string").coalesce(1)
    pieces = packing.pack_documents(docs, path, limits, prompt="ask").collect()
    ids: dict[int, bytes] = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start * 4 == len(ids.get(p.doc_id, b""))
        ids[p.doc_id] = ids.get(p.doc_id, b"") + bytes(p.ids)
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    for i, text, ask in rows:
        expected = [n for s in (ask, text) if s for n in tokenizer.encode(s, add_special_tokens=False).ids] + [1]
        assert ids[i] == b"".join(n.to_bytes(4, "little") for n in expected)
    used: dict[int, list[int]] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        tokens, segments, loss = used.get(p.sequence_id, [0, 0, 0])
        assert p.offset == tokens
        used[p.sequence_id] = [tokens + len(p.ids) // 4, segments + 1, loss + p.loss_tokens]
    assert all(have <= most for u in used.values() for have, most in zip(u, limits))


def test_packing_of_very_long_white_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    text = "a" + "\n" * 1_000_000 + "b"
    docs = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    pieces = sorted((r for r in packing.pack_documents(docs, path).collect() if r.doc_id == 1), key=lambda r: r.start)
    ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4")
    assert ids.tolist() == [*tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, packing.END_ID]


def plain_counts(text: str | None) -> tuple[int, ...]:
    """The counts of ``quality.COUNTS``, one word and line at a time."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), sum("A" <= c <= "Z" for c in text),
            len(lines), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_match_plain_python(spark):
    draw = random.Random(4)
    parts = ["a", "b", "A", "#x", "<|>", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\u00a0", "\u2028", "é", "漢字", "😀"]
    texts = [None, "", " ", "\n"] + ["".join(draw.choices(parts, k=draw.choice([3, 20, 200]))) for _ in range(300)]
    # The extra columns have names that the operator uses itself.
    rows = [(i, t, "kept", -1, "lines") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, N_WORDS int, _lines string")
    found = {r.doc_id: tuple(r[c] for c in quality.COUNTS) for r in quality.text_measures(docs).collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_quality_with_clashing_columns(spark):
    extra = ["_id", "good", "part", "of", "limit", "stratum", "symbol_share", "kept", "base_failed", "words"]
    docs = spark.createDataFrame([(1, "", "a b"), (2, None, "c")], "doc_id long, lang string, text string")
    docs = docs.withColumns({c: F.lit("own") for c in extra})
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    judged = quality.judge(quality.text_measures(docs), labels).collect()
    assert len(judged) == 2
    assert all((r.kept, r.base_failed, r._id, r.good, r.part, r.of, r.limit, r.words) == (False, True, *["own"] * 6) for r in judged)


def test_binomial_tail(spark):
    cases = [(k, n, p) for n in (1, 20, 300) for k in (0, 1, 4) for p in (0.05, 0.3) if k <= n * p]
    for k, n, p in cases:
        got = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
        assert got == pytest.approx(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel=1e-6)


def test_quality_counts_and_cutoffs(spark, odd, none):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(900):
        text = prose(rng, 70)
        bad = i % 9 == 0
        rows.append((i, text.replace(" ", "# ") if bad else text, "en", None, None))
        labels.append((i, 0 if bad else 1))
    judged = quality.judge(
        quality.text_measures(spark.createDataFrame(rows, DOCS)), spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert {r.doc_id: r.kept for r in judged.collect()} == {i: i % 9 != 0 for i in range(900)}
    few = spark.createDataFrame(labels[:5], "doc_id long, quality int")
    assert quality.judge(quality.text_measures(odd), few).count() == len(odd_rows())
    assert quality.judge(quality.text_measures(none), few).count() == 0
    words = spark.createDataFrame([("a b c x a b c y a b",), ("a b",), ("z z z z",)], "t string")
    counted = words.select(quality.repeated_word_count(F.split("t", " "))).collect()
    assert [r[0] for r in counted] == [6, 0, 4]


def test_mix_meets_targets(spark, odd, none):
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.choice((5, 40, 40, 300))), None, f"s{i % 4}", None) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mixing.mix_sources(docs)
    first = {tuple(r) for r in mix.collect()}
    assert first == {tuple(r) for r in mixing.mix_sources(docs.repartition(5)).collect()}
    taken: Counter = Counter()
    target = {}
    for _, source, size, _, wanted, copies in first:
        assert 0 <= copies <= 3
        taken[source] += size * copies
        target[source] = wanted
    assert all(abs(taken[s] - t) <= 0.02 * t for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r[2] for r in first))
    assert mixing.mix_sources(odd).count() == len(odd_rows()) and mixing.mix_sources(none).count() == 0


def test_repeated_ids_are_mixed_row_by_row(spark):
    """Half of the rows share one id, and some rows are equal throughout."""
    rng = random.Random(12)
    rows = [(i if i % 2 else 0, prose(rng, 40), None, f"s{i % 3}", None) for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:60], DOCS)
    target = {r.source: r.target for r in mixing.mix_sources(docs).collect()}
    taken = Counter(r.source for r in mixing.repeat_by_mix(docs).collect())
    assert all(abs(40 * taken[s] - t) <= 0.03 * t for s, t in target.items())


def test_mix_of_a_few_long_documents(spark):
    """Sources in which every document is long leave none to even out the rest."""
    rows = [(i, "word " * (50 + i), None, f"s{i % 3}", None) for i in range(9)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    assert len(mix) == 9 and all(0 <= r.copies <= 3 for r in mix)


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 5000), (None, 900)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a: 300 at most; the rest, 5700, is shared 2 to 1 and null stops at 2700.
    assert got == pytest.approx({"a": 300.0, "b": 3800.0, None: 1900.0})


def test_toxicity_on_unseen_texts(spark, odd, none):
    """Made-up rude words stand for toxicity; a quarter of the labels is unseen."""
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(1200):
        words = prose(rng, 40).split()
        if bad := i % 5 == 0:
            words[rng.randrange(40)] = rng.choice(("grumblefig", "snorkwit", "blathercap"))
            words[rng.randrange(40)] = "snorkwit"
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    unseen = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit(docs, marks.where(~unseen))
    told = toxicity.score(docs, model).where(unseen).join(marks, "doc_id").collect()
    assert sum((r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in told) >= 0.97 * len(told)
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())
    assert toxicity.fit(none, marks) == {} and toxicity.score(none, {}).count() == 0


def test_digest_of_kept_text(spark):
    docs = spark.createDataFrame([(1, "a\n\nb")], "doc_id long, text string")
    (row,) = line_dedup.drop_shared_lines(docs).select(F.sha2("text", 256)).collect()
    assert row[0] == hashlib.sha256(b"a\n\nb").hexdigest()
