"""Quality rules whose cutoffs are certified on labelled documents.

A document is measured by how much of it is symbols, repeated lines and repeated phrases. Rules
come as levels of growing strictness, and each stratum (by default, language) uses the strictest
level that people's labels support: an exact binomial test must show, with the wanted confidence,
that the level rejects at most a given share of good documents there. Levels are tested from mild
to strict and testing stops at the first that fails, which needs no correction for their number;
the error rate is divided among the strata, so the promise holds for all of them at once.

A stratum with too few labelled documents certifies no level and loses only the documents that
fail the fixed base rule. Null texts count as empty; a null stratum is a stratum of its own.
Columns whose names start with two underscores are reserved; all others pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.text import WORD, words

# Highest allowed (symbols per word character, repeated lines per line, repeated words per word),
# from mild to strict.
LEVELS = (
    (0.50, 0.70, 0.50), (0.30, 0.70, 0.50), (0.20, 0.60, 0.50), (0.15, 0.60, 0.50),
    (0.10, 0.60, 0.50), (0.07, 0.50, 0.45), (0.05, 0.50, 0.45), (0.03, 0.50, 0.45),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
PLACE = (1 << 30) - 1


def _with_twin(keys: str) -> Column:
    """Places whose hash bits equal a neighbour's in a sorted array of hash bits above places."""
    like = lambda k, i: F.coalesce(k.bitwiseXOR(F.get(keys, i)) <= PLACE, F.lit(False)) & (k.bitwiseXOR(F.get(keys, i)) >= 0)
    places = F.transform(keys, lambda k, i: F.when(like(k, i - 1) | like(k, i + 1), k.bitwiseAND(F.lit(PLACE))))
    return F.array_compact(places)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``__measures``, a struct of the counts in ``MEASURES``, to every document.

    ``n_repeat_words`` counts words inside 3-word windows that occur twice or more. Windows are
    compared by 64-bit hash within their own row: half of the bits at a time is sorted together
    with the places, as plain numbers, and a window repeats if both halves have a twin. Nothing
    is shuffled, and the time grows with the text times its logarithm.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    window = lambda w, i: F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2))
    place = lambda i: i.cast("long")
    counted = (
        docs.withColumns({"__words": words(F.col(text)), "__lines": lines})
        .withColumn("__hashes", F.slice(F.transform("__words", window), F.lit(1), F.greatest(F.size("__words") - 2, F.lit(0))))
        .withColumn("__hashes", F.when(F.size(F.array_distinct("__hashes")) < F.size("__hashes"), F.col("__hashes")).otherwise(F.array().cast("array<bigint>")))
        .withColumns({
            "__high": F.sort_array(F.transform("__hashes", lambda h, i: h.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place(i)))),
            "__low": F.sort_array(F.transform("__hashes", lambda h, i: F.shiftleft(h, 30).bitwiseOR(place(i)))),
        })
        .withColumn("__places", F.sort_array(F.array_intersect(_with_twin("__high"), _with_twin("__low"))))
    )
    covered = F.transform("__places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("__places", i + 1) - p, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    measures = F.struct(
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "__words")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        total.alias("n_repeat_words"),
    )
    # As the output of a one-row generator the counts are computed once per document; a filter
    # on a plain column would be moved below and repeat them inside each of its comparisons.
    return counted.select(*docs.columns, F.explode(F.array(measures)).alias("__measures"))


def fails_base(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """The fixed rule every document must pass: enough words, not mostly repeated phrases."""
    m = F.col("__measures")
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])


def _breaks(level: Column) -> Column:
    """Whether the measured document exceeds any cutoff of a level; 0 of 0 is no excess."""
    m = F.col("__measures")
    return (
        (m["n_symbols"] > level["symbols"] * m["word_chars"])
        | (m["n_dup_lines"] > level["dup_lines"] * m["n_lines"])
        | (m["n_repeat_words"] > level["repeat_words"] * m["n_words"])
    )


def _levels() -> Column:
    return F.array(*[
        F.struct(F.lit(n).alias("level"), F.lit(a).alias("symbols"), F.lit(b).alias("dup_lines"), F.lit(c).alias("repeat_words"))
        for n, (a, b, c) in enumerate(LEVELS, 1)
    ])


def most_errors(trials: Column, rate: float, doubt: Column) -> Column:
    """The largest count k for which k or fewer errors in ``trials`` have probability ``doubt`` or
    less when the true error rate is ``rate``; -1 if there is none. This inverts the exact
    (Clopper-Pearson) upper bound: k errors certify a true rate below ``rate``."""
    odds = F.lit(rate / (1 - rate))

    def step(s: Column, i: Column) -> Column:
        log_term = F.when(i == 0, trials * F.log(F.lit(1 - rate))).otherwise(s["log_term"] + F.log((trials - i + 1) / i * odds))
        below = s["below"] + F.exp(log_term)
        return F.struct(log_term.alias("log_term"), below.alias("below"), F.when(below <= doubt, i).otherwise(s["k"]).alias("k"))

    start = F.struct(F.lit(0.0).alias("log_term"), F.lit(0.0).alias("below"), F.lit(-1).cast("long").alias("k"))
    counts = F.sequence(F.lit(0).cast("long"), F.ceil(trials * rate))
    return F.aggregate(counts, start, step, lambda s: s["k"])


def certify(good: DataFrame, stratum: str = "lang", max_false_rejects: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """The strictest certified level of each stratum, with its cutoffs.

    ``good`` holds measured documents that people labelled as good and that pass the base rule.
    With probability ``1 - doubt``, no stratum's level rejects more than ``max_false_rejects`` of
    such documents. Strata without a certified level have no row.
    """
    tested = (
        good.select(F.col(stratum).alias("stratum"), "__measures", F.explode(_levels()).alias("rule"))
        .groupBy("stratum", "rule").agg(F.count(F.lit(1)).alias("n"), F.count_if(_breaks(F.col("rule"))).alias("rejects"))
    )
    strata = F.size(F.collect_set(F.struct("stratum")).over(Window.partitionBy(F.lit(0))))
    milder = Window.partitionBy("stratum").orderBy("rule.level")
    passed = F.min((F.col("rejects") <= most_errors(F.col("n"), max_false_rejects, F.lit(doubt) / F.col("strata")))).over(milder)
    return (
        tested.withColumn("strata", strata).withColumn("passed", passed).where("passed")
        .groupBy("stratum").agg(F.max("rule").alias("rule"), F.max("n").alias("n"), F.max_by("rejects", "rule.level").alias("rejects"))
    )


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``__verdict``, a struct of ``base_failed`` and ``kept``, to measured documents. ``cutoffs``
    has a row per stratum; read from a stored table, it is small enough for Spark to broadcast by
    itself."""
    rules = cutoffs.select(F.col("stratum").alias("__stratum"), F.col("rule").alias("__rule"))
    joined = measured.join(rules, F.col(stratum).eqNullSafe(F.col("__stratum")), "left")
    base = fails_base()
    kept = ~base & ~F.coalesce(_breaks(F.col("__rule")), F.lit(False))
    return joined.select(*measured.columns, F.struct(base.alias("base_failed"), kept.alias("kept")).alias("__verdict"))
