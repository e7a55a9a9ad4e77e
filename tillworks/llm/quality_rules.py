"""Quality rules with adaptive limits per language and source.

German words are longer than English ones, and a code forum has more symbols than a newspaper, so no
fixed cutoff suits them all. Each signal's distribution is sketched per language and source, and a
document is rejected if it falls outside its group's interquartile range (IQR) fences. Unlike a
percentile cutoff, this removes nothing from a group that has no outliers.

The sketch counts values in buckets of equal relative width, based on Masson, Rim and Lee,
"DDSketch" (VLDB 2019). Sketches merge by summing counts, so limits are unaffected by partitioning
or task retries, and sketches from several crawls can be combined with a union.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.corpus import text_or_empty
from tillworks.llm.text import WHITESPACE_CHARS, let, shingles, words
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import store

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# Base rule for all groups: minimum word count and maximum percentage of repeated words.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Sketch bucket bounds grow by 2% each. Values up to SMALLEST_VALUE share the first bucket.
BUCKET_GROWTH = 1.02
SMALLEST_VALUE = 1e-4


class QualitySignal(NamedTuple):
    """A ratio of two counts.

    ``least_spread`` is a floor on the IQR, so a uniform group does not reject minor deviations.
    """

    numerator: str
    denominator: str
    least_spread: float
    has_lower_limit: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, has_lower_limit=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "dup_lines": QualitySignal("n_dup_lines", "n_lines", 0.2),
    "repeat_words": QualitySignal("n_repeat_words", "n_words", 0.15),
}


def evaluate_documents(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``COUNT_COLUMNS`` and rule results for each row.

    Texts are read once and never shuffled. See ``compute_adaptive_limits`` for the parameters and
    ``apply_limits`` for the result columns. Duplicate rows are each counted in the sketches.
    """
    metrics = store(measure(docs).select("doc_id", "lang", "source", *COUNT_COLUMNS))
    return apply_limits(
        metrics, compute_adaptive_limits(sketch(metrics), iqr_multiplier, min_documents)
    )


def filter_documents(docs: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the rows that pass the rules, unchanged, given ``compute_adaptive_limits`` output."""
    rows = docs.select("text", "lang", "source", F.struct("*").alias("row"))
    return (
        apply_limits(measure(rows).drop("text"), limits).filter("kept").select("row.*")
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, which are all 0 for null or blank text.

    ``word_chars`` counts code points. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a word trigram
    that occurs more than once in the text.
    """

    def compute_counts(text: Column) -> Column:
        values = (
            F.size(text.words),
            F.length(F.concat_ws("", text.words)),
            F.regexp_count(text_or_empty(), F.lit(SYMBOL)),
            F.size(text.lines) - F.size(F.array_distinct(text.lines)),
            _count_repeated_words(text.words),
            F.size(text.lines),
        )
        return F.struct(
            *(
                v.cast("long").alias(n)
                for n, v in zip(COUNT_COLUMNS, values, strict=True)
            )
        )

    lines = F.filter(
        F.split(text_or_empty(), "\n"),
        lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]"),
    )
    parsed_text = F.struct(words(text_or_empty()).alias("words"), lines.alias("lines"))
    return docs.drop(*COUNT_COLUMNS).select(
        "*", F.inline(F.transform(F.array(parsed_text), compute_counts))
    )


def sketch(metrics: DataFrame) -> DataFrame:
    """Count documents (``n``) by ``lang``, ``source``, ``signal`` and ``bucket``.

    A null language or source forms its own group. Texts with no words are excluded.
    """
    signals = F.create_map(
        *(x for name, s in SIGNALS.items() for x in (F.lit(name), s.value()))
    )
    values = metrics.filter("n_words > 0").select(
        "lang", "source", F.explode(signals).alias("signal", "value")
    )
    bucket = F.ceil(
        F.log(F.greatest("value", F.lit(SMALLEST_VALUE))) / math.log(BUCKET_GROWTH)
    )
    return values.groupBy("lang", "source", "signal", bucket.alias("bucket")).agg(
        F.count("*").alias("n")
    )


def compute_adaptive_limits(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Compute each signal's ``limits`` (``low`` and ``high``) per ``lang`` and ``source``.

    Limits lie ``iqr_multiplier`` IQRs outside the quartiles. A group with fewer than
    ``min_documents`` falls back to its language's merged sketch, then to the corpus-wide sketch.
    """
    scopes = F.array(_scope(0, "lang", "source"), _scope(1, "lang"), _scope(2))
    scoped = store(sketches).withColumn("scope", F.explode(scopes))
    merged = scoped.groupBy("scope", "signal", "bucket").agg(F.sum("n").alias("n"))
    signal_window = Window.partitionBy("scope", "signal")
    cumulative = merged.withColumns(
        {
            "through": F.sum("n").over(signal_window.orderBy("bucket")),
            "total": F.sum("n").over(signal_window),
        }
    )
    scope_limits = (
        cumulative.filter(
            (F.col("total") >= min_documents) | (F.col("scope.breadth") == 2)
        )
        .groupBy("scope")
        .agg(
            F.struct(
                *(
                    _compute_iqr_limits(name, iqr_multiplier).alias(name)
                    for name in SIGNALS
                )
            ).alias("limits")
        )
    )
    candidates = lookup(
        scoped.select("lang", "source", "scope").distinct(),
        scope_limits,
        "scope",
        "inner",
    )
    return candidates.groupBy("lang", "source").agg(
        F.min_by("limits", "scope.breadth").alias("limits")
    )


def apply_limits(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed``, the ``outlying`` signal names, and ``kept`` (true if all rules pass).

    Limits are inclusive. Groups without limits are checked against the base rule only.
    """
    group_key = F.struct("lang", "source").alias("group")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    rows = metrics.select(group_key, F.struct("*").alias("row"))
    joined = lookup(rows, limits.select(group_key, "limits"), "group")
    outlier_signals = F.array(*(F.when(_is_outlier(name), name) for name in SIGNALS))
    flagged = joined.select(
        F.col("row").withField("outlying", F.array_compact(outlier_signals)).alias("r")
    )
    return flagged.select("r.*").withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & (F.size("outlying") == 0)}
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in repeated n-grams. Sorting groups equal n-grams, keeping cost near linear."""
    ngrams = F.transform(
        shingles(tokens, REPEAT_WINDOW),
        lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
    )

    def filter_repeated(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda entry, i: (entry.window == F.get(sorted_ngrams, i - 1).window)
            | (entry.window == F.get(sorted_ngrams, i + 1).window),
        )

    covered_positions = F.transform(
        let(F.sort_array(ngrams), filter_repeated),
        lambda entry: F.array(*(entry.start + i for i in range(REPEAT_WINDOW))),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _scope(level: int, *columns: str) -> Column:
    keys = (
        F.when(F.lit(name in columns), F.col(name)).alias(name)
        for name in ("lang", "source")
    )
    return F.struct(F.lit(level).alias("breadth"), *keys)


def _compute_iqr_limits(name: str, iqr_multiplier: float) -> Column:
    """Build an aggregate that derives a signal's limits from a scope's cumulative bucket counts."""

    def estimate_quantile(fraction: float) -> Column:
        reaches_quantile = (F.col("signal") == name) & (
            F.col("through") >= F.col("total") * fraction
        )
        return F.pow(
            F.lit(BUCKET_GROWTH), F.min(F.when(reaches_quantile, F.col("bucket")))
        )

    signal = SIGNALS[name]
    q1 = estimate_quantile(0.25)
    q3 = estimate_quantile(0.75)
    margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(signal.least_spread))
    low = q1 - margin if signal.has_lower_limit else F.lit(0.0)
    return F.struct(low.alias("low"), (q3 + margin).alias("high"))


def _is_outlier(name: str) -> Column:
    signal = SIGNALS[name]
    limits = F.col("limits")[name]
    value = F.try_divide(
        F.col("row")[signal.numerator], F.col("row")[signal.denominator]
    )
    return ~value.between(limits.low, limits.high)
