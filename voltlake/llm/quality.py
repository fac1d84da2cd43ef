"""Quality rules whose cutoffs are chosen from labelled documents with a
guarantee on how many good documents they reject.

Fixed base rules reject fragments and texts that repeat themselves. Further
measures get a cutoff per language. A cutoff is allowed when the exact
binomial bound on the labelled good documents above it says that, with
confidence ``1 - error``, at most a share ``risk`` of all good documents lies
above it. Both are divided by the number of tests made at once. Among allowed
cutoffs the one that best separates the labels is taken, the mildest of equal
ones; where too few labels exist to allow any, the rule rejects nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.llm.text import WHITE_SPACE, spare_name, words
from voltlake.sources.tables import read_input, shared_dir

SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
RISK = 0.05
ERROR = 0.05
STEPS = 1000
#: Word positions take so many low bits of a number that also holds a hash.
POSITION_BITS = 28
COUNTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")
MEASURES = ("symbol_share", "repeated_line_share", "repeated_word_share", "capital_share")


def log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for ``x >= 1``, by Stirling's
    series above 8 and the recurrence below."""
    rising = F.lit(0.0)
    for i in range(8):
        rising = rising + F.log(x + i)
    y = x + 8
    series = (
        (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi)
        + 1 / (12 * y) - 1 / (360 * F.pow(y, 3)) + 1 / (1260 * F.pow(y, 5))
    )
    return series - rising


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """Probability of at most ``hits`` in ``trials`` draws of chance ``rate``.

    Exact for ``hits`` up to the mean; above it the value is 1, because such a
    count never supports the claim that the rate is lower. Terms are added from
    the largest down until they no longer matter.
    """
    k, n = hits.cast("double"), trials.cast("double")
    first = F.exp(
        log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1)
        + k * math.log(rate) + (n - k) * math.log1p(-rate)
    )
    span = F.least(k, F.ceil(40 + 40 * F.sqrt(n * rate * (1 - rate)))).cast("long")
    zero = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(state: Column, i: Column) -> Column:
        j = k - i + 1
        term = state["term"] * j * (1 - rate) / ((n - j + 1) * rate)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    steps = F.when(span > 0, F.sequence(F.lit(1).cast("long"), span)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k > n * rate, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), first * F.aggregate(steps, zero, add, lambda s: s["total"]))
    )


def repeated_word_count(tokens: Column) -> Column:
    """Words that lie in a three-word window found twice or more.

    Windows are hashed and sorted with their positions in the low bits, so
    equal ones are neighbours; full hashes are compared. Linear but for the
    sort, also when a long text consists of copies of itself.
    """
    size = F.size(tokens)
    hashes = F.when(size >= 3, F.transform(
        F.slice(tokens, F.lit(1), size - 2),
        lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)),
    )).otherwise(F.array().cast("array<bigint>"))
    return _covered(hashes)


def _covered(hashes: Column) -> Column:
    low = (1 << POSITION_BITS) - 1

    def same_top(a: Column, b: Column) -> Column:
        return F.shiftrightunsigned(a.bitwiseXOR(b), POSITION_BITS) == 0

    def place(mark: Column) -> Column:
        return mark.bitwiseAND(F.lit(low)).cast("int")

    def places(hs: Column) -> Column:
        marks = F.sort_array(F.transform(
            hs, lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))
        ))
        near = _let(marks, lambda ms: F.filter(
            ms, lambda m, j: same_top(m, F.get(ms, j - 1)) | same_top(m, F.get(ms, j + 1))
        ))
        # Few are left; their full hashes decide.
        return _let(F.transform(near, place), lambda ps: F.sort_array(F.filter(
            ps, lambda p, j: (F.get(hs, p) == F.get(hs, F.get(ps, j - 1)))
            | (F.get(hs, p) == F.get(hs, F.get(ps, j + 1)))
        )))

    zero = F.struct(F.lit(-1).alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        _let(hashes, places), zero,
        lambda s, p: F.struct(
            (p + 2).alias("end"), (s["total"] + p + 2 - F.greatest(s["end"], p - 1)).alias("total")
        ),
        lambda s: s["total"],
    )


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus counts over the whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one),
    ``n_repeat_words``, ``n_capitals``. All 0 for null and empty texts. They replace
    columns of ``docs`` that have such a name.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text and c.lower() not in COUNTS]
    tokens, filled = spare_name(docs.columns, "words"), spare_name(docs.columns, "lines")
    lines = F.filter(F.split(body, "\n"), lambda line: F.char_length(F.btrim(line, F.lit(WHITE_SPACE))) > 0)
    counted = docs.select(
        *others, words(F.col(text)).alias(tokens), lines.alias(filled),
        F.regexp_count(body, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    )
    return counted.select(
        *others,
        F.size(tokens).cast("long").alias("n_words"),
        F.char_length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        "n_symbols", "n_capitals",
        F.size(filled).cast("long").alias("n_lines"),
        (F.size(filled) - F.size(F.array_distinct(filled))).cast("long").alias("n_dup_lines"),
        repeated_word_count(F.col(tokens)).alias("n_repeat_words"),
    )


def measured(counts: DataFrame) -> DataFrame:
    """``counts`` plus the base rules' verdict and the measures, 0 to 1."""
    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.least(F.lit(1.0), F.col(part) / F.col(whole))).otherwise(0.0)

    return counts.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "symbol_share": share("n_symbols", "word_chars"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "capital_share": share("n_capitals", "word_chars"),
    })


def cutoffs(labelled: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``stratum, measure, cutoff`` from rows of ``stratum, good`` (boolean) and
    the measures. A document is rejected when a measure exceeds its cutoff.

    Values are counted in ``STEPS`` steps first, so a stratum of any size is a
    few rows. For one measure the allowed cutoffs reach from the mildest down to
    the first that fails the bound, which needs no correction for their number;
    the number of measures and strata does. Strata and measures without any
    allowed or useful cutoff have no row.
    """
    counted = labelled.select("stratum", "good", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.ceil(F.col(m) * STEPS).cast("int").alias("step")) for m in MEASURES
    ])).alias("m")).groupBy("stratum", "m.measure", "m.step").agg(
        F.count(F.when(F.col("good"), 1)).alias("good"), F.count(F.when(~F.col("good"), 1)).alias("bad")
    )
    own = Window.partitionBy("stratum", "measure")
    above = own.orderBy(F.col("step").desc())
    tests = max(1, labelled.select("stratum").distinct().count()) * len(MEASURES)
    part = risk / len(MEASURES)
    # A cutoff at a step rejects what lies in the steps above it.
    scored = (
        counted.withColumn("n", F.sum("good").over(own))
        .withColumn("good_above", F.sum("good").over(above) - F.col("good"))
        .withColumn("bad_above", F.sum("bad").over(above) - F.col("bad"))
        .withColumn("chance", binomial_tail(F.col("good_above"), F.col("n"), part))
        .withColumn("allowed", F.min(
            (F.col("chance") <= error / tests).cast("int")
        ).over(above) == 1)
    )
    best = scored.where(F.col("allowed")).groupBy("stratum", "measure").agg(
        F.max(F.struct((F.col("bad_above") - F.col("good_above")).alias("gain"), "step")).alias("best")
    )
    return best.where("best.gain > 0").select("stratum", "measure", (F.col("best.step") / STEPS).alias("cutoff"))


def judge(counts: DataFrame, labels: DataFrame, stratum: str = "lang", doc_id: str = "doc_id") -> DataFrame:
    """``counts`` (from ``text_measures``) plus ``base_failed``, the measures and
    ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, null: not labelled).
    Documents that the base rules reject don't take part in choosing cutoffs.
    Rows with a null stratum form a stratum of their own. Each row of ``counts``
    comes back once, repeated ids included; labels with several values for an id
    count as their lowest. Added columns replace those of ``counts`` with their names.
    """
    shared_dir(counts.sparkSession)
    part, of, limit = (spare_name([*counts.columns, *MEASURES], c) for c in ("part", "of", "limit"))
    # A null stratum differs from every text, the empty one included.
    named = F.coalesce(F.concat(F.lit("="), F.col(stratum)), F.lit(""))
    rows = measured(counts).withColumn(part, named).checkpoint()
    marks = labels.where(F.col("quality").isNotNull()).groupBy(F.col("doc_id").alias("_id")).agg(
        (F.min("quality") == 1).alias("good")
    )
    labelled = rows.where(~F.col("base_failed")).select(
        F.col(doc_id).alias("_id"), F.col(part).alias("stratum"), *MEASURES
    ).join(marks, "_id").select("stratum", "good", *MEASURES)
    # One row per stratum, with the cutoffs of its measures.
    limits = cutoffs(labelled).groupBy(F.col("stratum").alias(of)).agg(
        F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias(limit)
    )
    exceeds = F.lit(False)
    for m in MEASURES:
        exceeds = exceeds | F.coalesce(F.ceil(F.col(m) * STEPS) / STEPS > F.col(limit)[m], F.lit(False))
    return rows.join(limits, F.col(part) == F.col(of), "left").withColumn(
        "kept", ~F.col("base_failed") & ~exceeds
    ).drop(part, of, limit)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its counts, whether the base rules reject it, and whether
    it is kept."""
    docs = read_input(spark, root, "documents").select("doc_id", "lang", "text")
    labels = read_input(spark, root, "labels").select("doc_id", "quality")
    return judge(text_measures(docs), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
