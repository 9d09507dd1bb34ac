"""Quality rules with cutoffs that are proven to spare good documents.

Each rule rejects documents whose value of one text statistic lies beyond a cutoff.  The
cutoffs are chosen on labelled documents, per language: a cutoff is eligible when an exact
binomial test shows that it rejects at most a small share of the good documents there, and
the strictest eligible one applies.  The test level is divided by the number of tests, so
that with the stated confidence no cutoff of any language breaks its limit.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybatch.llm.tables import staged, text_table

WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Good documents that the rules may reject together in one stratum, and the chance that
# any limit is broken.
FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05

# Positions fit in 16 bits up to this many words; longer texts sort (hash, position) pairs.
PACKED_WORDS = 1 << 16

# The statistic of each rule and the cutoffs that are tested, loosest first.
RULES = {
    "symbol_share": [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05],
    "dup_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1],
    "repeat_share": [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1],
    "mean_word_chars": [40.0, 30.0, 25.0, 20.0, 16.0, 14.0, 12.0, 10.0],
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more.

    Window hashes are compared first, since most short texts repeat none.  Otherwise the
    windows are sorted by hash, and those equal to a neighbour are the repeated ones."""

    def covered(ordered: Column, same: Callable, start: Callable) -> Column:
        twice = F.filter(
            ordered, lambda h, i: F.coalesce(same(h, F.get(ordered, i - 1)), F.lit(False))
            | F.coalesce(same(h, F.get(ordered, i + 1)), F.lit(False))
        )
        places = F.flatten(F.transform(twice, lambda h: _let(start(h), lambda p: F.array(p, p + 1, p + 2))))
        return F.size(F.array_distinct(places))

    mask = PACKED_WORDS - 1

    def packed(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(~mask).bitwiseOR(i)))
        return _let(ordered, lambda o: covered(
            o, lambda a, b: a.bitwiseXOR(b).between(0, mask), lambda h: h.bitwiseAND(mask)
        ))

    def paired(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i"))))
        return _let(ordered, lambda o: covered(o, lambda a, b: a["h"] == b["h"], lambda h: h["i"]))

    # Bound as well, since a filter on the result may put the splitting of the text in its place.
    windows = _let(words, lambda own: F.slice(
        F.transform(own, lambda w, i: F.xxhash64(w, F.get(own, i + 1), F.get(own, i + 2))),
        1, F.greatest(F.size(own) - 2, F.lit(0)),
    ))
    return _let(windows, lambda found: (
        F.when(F.size(F.array_distinct(found)) == F.size(found), 0)
        .when(F.size(found) <= PACKED_WORDS, packed(found))
        .otherwise(paired(found))
    )).cast("long")


def text_statistics(docs: DataFrame, keep_row: bool = False) -> DataFrame:
    """``docs`` with the statistics of its ``text``; a null text has no words and no lines.

    Columns of ``docs`` that are named like a statistic are replaced; with ``keep_row``, the
    struct ``row`` holds all of its columns but ``text`` as they were."""
    if keep_row:
        row = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
        docs = docs.select("doc_id", "text", "lang", row)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    white = F.lit(" \t\n\x0b\x0c\r")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return (
        docs.withColumn("_words", F.filter(F.split(F.btrim(text, white), WHITE), lambda w: w != ""))
        .withColumn("_lines", lines)
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": _repeat_words(F.col("_words")),
        })
        .drop("_words", "_lines")
    )


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def rule_values() -> dict[str, Column]:
    return {
        "symbol_share": _share("n_symbols", "word_chars"),
        "dup_line_share": _share("n_dup_lines", "n_lines"),
        "repeat_share": _share("n_repeat_words", "n_words"),
        "mean_word_chars": _share("word_chars", "n_words"),
    }


def _binomial_tail(rejected: Column, good: Column, rate: float) -> Column:
    """The chance of at most ``rejected`` rejections among ``good`` documents that are each
    rejected with probability ``rate``, summed exactly in logarithms."""
    odds = F.lit(rate / (1 - rate))
    first = good * F.log1p(F.lit(-rate))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((good - i + 1) / i * odds)
        high = F.greatest(state["total"], term)
        return F.struct(
            term.alias("term"),
            (high + F.log(F.exp(state["total"] - high) + F.exp(term - high))).alias("total"),
        )

    start = F.struct(first.alias("term"), first.alias("total"))
    steps = F.filter(F.sequence(F.lit(0).cast("long"), rejected), lambda i: i > 0)
    # From the expected number of rejections on, the chance exceeds one third.
    return F.when(rejected >= good * rate, 1.0).otherwise(F.exp(F.aggregate(steps, start, add)["total"]))


def controlled_cutoffs(
    rated: DataFrame, false_rejection: float = FALSE_REJECTION, error_level: float = ERROR_LEVEL
) -> DataFrame:
    """``stratum, rule, cutoff`` for each rule that may reject documents of a stratum.

    ``rated`` has the columns ``stratum``, ``good`` and one per rule.  The cutoffs of one
    rule are tested from loose to strict until one fails, which needs no correction within
    the sequence; between rules and strata the test level is divided by their number."""
    rules = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("value"), F.array(*map(F.lit, cuts)).alias("cutoffs"))
        for rule, cuts in RULES.items()
    ]))
    counted = (
        rated.where("good").select("stratum", rules.alias("r")).select("stratum", "r.*")
        .select("stratum", "rule", "value", F.posexplode("cutoffs").alias("step", "cutoff"))
        .groupBy("stratum", "rule", "step", "cutoff")
        .agg(F.count("*").alias("good"), F.count_if(F.col("value") > F.col("cutoff")).alias("rejected"))
    )
    tests = rated.where("good").agg((F.count_distinct(F.coalesce("stratum", F.lit(""))) * len(RULES)).alias("tests"))
    tail = _binomial_tail(F.col("rejected"), F.col("good"), false_rejection / len(RULES))
    passed = counted.crossJoin(F.broadcast(tests)).select(
        "stratum", "rule", "step", "cutoff", (tail <= F.lit(error_level) / F.col("tests")).alias("passed")
    )
    steps = passed.groupBy("stratum", "rule").agg(
        F.coalesce(F.min(F.when(~F.col("passed"), F.col("step"))), F.lit(1 << 30)).alias("stop"),
        F.collect_list(F.struct("step", "cutoff")).alias("cutoffs"),
    )
    strictest = F.array_max(F.filter("cutoffs", lambda c: c["step"] < F.col("stop")))["cutoff"]
    return steps.select("stratum", "rule", strictest.alias("cutoff")).where("cutoff is not null")


def quality_verdicts(rated: DataFrame, labels: DataFrame) -> DataFrame:
    """``rated`` with ``base_failed``, ``failed_rules`` and ``kept``.

    ``rated`` comes from :func:`text_statistics` and has ``doc_id`` and ``lang``; ``labels``
    has ``doc_id`` and ``quality`` (1: good).  ``base_failed`` documents have fewer than 50
    words or more than half of them in repeated 3-word windows.  A document is kept if
    neither that nor a rule rejects it.  Rules apply in languages with enough labelled
    documents to prove their cutoffs; a null language is a stratum of its own.  Null and
    empty texts fail for want of words.  Repeated rows each get the same verdict.

    ``rated`` is read twice, but only its statistics are moved."""
    good = labels.where("doc_id is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    values = rated.select("doc_id", F.col("lang").alias("stratum"), *[v.alias(r) for r, v in rule_values().items()])
    cutoffs = staged(controlled_cutoffs(values.join(good, "doc_id")), "quality-cutoffs")

    # One row per language: at most a few hundred.
    by_language = cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    ).select(F.struct("stratum", "cutoffs").alias("_language"))
    failed = F.filter(
        F.array(*[F.when(v > F.element_at("_language.cutoffs", F.lit(rule)), F.lit(rule)) for rule, v in rule_values().items()]),
        lambda rule: rule.isNotNull(),
    )
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        rated.join(F.broadcast(by_language), F.col("lang").eqNullSafe(F.col("_language.stratum")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("failed_rules", F.coalesce(failed, F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("_language")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the keep-or-reject verdict of every document of the corpus."""
    docs = text_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    rated = staged(text_statistics(docs).drop("text"), "text-statistics")
    return quality_verdicts(rated, text_table(spark, tables_dir, "labels"))
