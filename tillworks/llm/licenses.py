"""Detect license notices in documents, even when reworded or embedded in a long text.

Templates are grouped by length. For each group, a document is split into sliding windows just long
enough to fully contain any notice in that group. A window's MinHash bands retrieve candidate
templates, which are then verified by exact shingle containment.

A window's signature excludes shingles that occur in no template. This cannot lower its similarity
to a template, and it leaves nearly all windows of ordinary text empty, so they are skipped.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.llm.corpus import create_literal_table, document_key, text_or_empty
from tillworks.llm.license_notices import default_notices
from tillworks.llm.minhash import band_keys, choose_banding
from tillworks.llm.screening import filter_by_bloom
from tillworks.llm.text import tokenize_lowercase, shingles
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import store

# Window length in strides. A notice one stride shorter fits in some window at any offset. The
# stride is chosen to allow a notice 25% more words than its template.
STRIDES_PER_WINDOW = 6
TEMPLATE_STRIDES = 4


def default_templates(spark: SparkSession) -> DataFrame:
    """Return notice templates for common licenses, with columns ``license`` and ``text``."""
    return create_literal_table(spark, default_notices(), "license string, text string")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    width: int = 3,
    threshold: float = 0.8,
    max_miss_rate: float = 1e-4,
    max_hashes: int = 128,
) -> DataFrame:
    """Return one row per notice: a window with template containment of at least ``threshold``.

    Columns: ``doc_id``, ``license``, ``containment``, and the notice's ``start_word`` and
    ``end_word`` (0-based, end exclusive). Among overlapping matches, the one with the highest
    containment, then the most shared shingles, determines the license. A match is missed with a
    probability below ``max_miss_rate``. Shingles default to three words, the length of the shortest
    common notice.

    Case and punctuation are ignored. Null and empty texts never match, duplicate rows are
    reported once, and templates without a license or without words are skipped.
    """
    all_shingles = shingles(tokenize_lowercase(text_or_empty()), width)
    prepared_templates = store(_prepare_templates(templates, all_shingles))
    settings = choose_window_bandings(
        _min_template_size_by_stride(prepared_templates),
        threshold,
        max_miss_rate,
        max_hashes,
    )
    doc_shingles = docs.select(document_key(), "text").select(
        "doc", F.posexplode(all_shingles).alias("position", "shingle")
    )
    hits = filter_by_bloom(
        doc_shingles,
        prepared_templates.select(F.explode("shingles").alias("shingle")),
        "shingle",
    )
    bandings = F.broadcast(
        create_literal_table(
            docs.sparkSession,
            settings,
            "stride int, least_shared int, n_bands int, n_rows int",
        )
    )
    windows = store(
        _find_candidate_windows(hits, [row["stride"] for row in settings], bandings)
    )
    template_matches = _match_templates(
        windows, prepared_templates, bandings, threshold
    )
    shared_hits = F.filter("hits", lambda hit: F.array_contains("shared", hit.shingle))
    matches = lookup(windows, template_matches, "content", "inner").select(
        "doc",
        "license",
        "containment",
        F.size("shared").alias("n_shared"),
        F.array_min(shared_hits.position).cast("long").alias("start_word"),
        (F.array_max(shared_hits.position).cast("long") + width).alias("end_word"),
    )
    return _resolve_overlapping_matches(matches)


def choose_window_bandings(
    min_size_by_stride: dict[int, int],
    threshold: float,
    max_miss_rate: float,
    max_hashes: int,
) -> list[dict[str, int]]:
    """Choose the LSH banding for each stride, given the shingle count of its smallest template.

    The banding targets the worst-case Jaccard similarity: that template matching at the threshold,
    in a window otherwise filled with shingles from other templates.
    """
    settings = []
    for stride, size in sorted(min_size_by_stride.items()):
        jaccard = (
            threshold * size / (STRIDES_PER_WINDOW * stride + (1 - threshold) * size)
        )
        banding = choose_banding(jaccard, max_miss_rate, max_hashes)
        settings.append(
            {
                "stride": stride,
                "least_shared": math.floor(threshold * size),
                **banding._asdict(),
            }
        )
    return settings


def _prepare_templates(templates: DataFrame, all_shingles: Column) -> DataFrame:
    """Deduplicate templates and compute their ``shingles`` and window ``stride``."""
    min_stride = F.greatest(F.size("sequence") / TEMPLATE_STRIDES, F.lit(1))
    return (
        templates.select("license", all_shingles.alias("sequence"))
        .distinct()
        .filter(F.col("license").isNotNull() & (F.size("sequence") > 0))
        .select(
            F.xxhash64("license", "sequence").alias("template"),
            "license",
            F.array_distinct("sequence").alias("shingles"),
            F.pow(2, F.ceil(F.log2(min_stride))).cast("int").alias("stride"),
        )
    )


def _min_template_size_by_stride(templates: DataFrame) -> dict[int, int]:
    """Collect the minimum template shingle count for each stride.

    Strides are powers of two, so at most 30 rows reach the driver.
    """
    return dict(templates.groupBy("stride").agg(F.min(F.size("shingles"))).collect())


def _find_candidate_windows(
    hits: DataFrame, strides: list[int], bandings: DataFrame
) -> DataFrame:
    """Return the windows with enough ``hits`` to match, each keyed by a ``content`` hash."""
    last_window = F.floor(F.col("position") / F.col("stride"))
    window_ids = F.sequence(
        F.greatest(last_window - (STRIDES_PER_WINDOW - 1), F.lit(0)), last_window
    )
    return (
        hits.distinct()
        .repartition("doc")
        .withColumn("stride", F.explode(F.lit(strides).cast("array<int>")))
        .withColumn("window", F.explode(window_ids))
        .groupBy("doc", "stride", "window")
        .agg(
            F.sort_array(F.collect_list(F.struct("shingle", "position"))).alias("hits")
        )
        .select("doc", "stride", "hits")
        .distinct()
        .withColumn("own", F.array_distinct("hits.shingle"))
        .join(bandings, "stride")
        .filter(F.size("own") >= F.col("least_shared"))
        .select(
            "doc", "stride", "hits", "own", F.xxhash64("stride", "own").alias("content")
        )
    )


def _match_templates(
    windows: DataFrame, templates: DataFrame, bandings: DataFrame, threshold: float
) -> DataFrame:
    """Match templates to each distinct window ``content``, so repeated notices are checked once."""

    def explode_bands(df: DataFrame, key_col: str, shingles_col: str) -> DataFrame:
        keys = band_keys(
            F.col(shingles_col), F.col("n_bands"), F.col("n_rows"), F.col("stride")
        )
        return df.join(bandings, "stride").select(
            key_col, F.explode(keys).alias("band")
        )

    contents = store(windows.select("content", "stride", "own").distinct())
    collisions = lookup(
        explode_bands(contents, "content", "own"),
        explode_bands(templates, "template", "shingles"),
        "band",
        "inner",
    )
    candidates = (
        collisions.select("content", "template").distinct().join(contents, "content")
    )
    return (
        lookup(candidates.drop("stride"), templates, "template")
        .withColumn("shared", F.array_intersect("shingles", "own"))
        .withColumn("containment", F.size("shared") / F.size("shingles"))
        .filter(F.col("containment") >= threshold)
        .select("content", "license", "shared", "containment")
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc").orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_passage = F.coalesce(F.col("start_word") >= prev_max_end, F.lit(True))
    notice = F.struct("doc.doc_id", "license", "containment", "start_word", "end_word")
    length = F.col("end_word") - F.col("start_word")
    rank = F.struct(
        -F.col("containment"), -F.col("n_shared"), "license", length, "start_word"
    )
    return (
        matches.withColumn("opens", starts_passage)
        .withColumn("passage", F.count_if("opens").over(window_spec))
        .groupBy("doc", "passage")
        .agg(F.min_by(notice, rank).alias("notice"))
        .select("notice.*")
    )
