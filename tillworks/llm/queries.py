"""Queries that run each operator with default settings on the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import (
    decontamination,
    licenses,
    line_templates,
    quality_classifier,
    quality_rules,
    secret_scan,
    sentence_pieces,
    simhash,
    warc,
)
from tillworks.llm.corpus import read_table
from tillworks.operators.lineage import store
from tillworks.session import new_scratch_path


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the labels outside the holdout and score every document."""
    docs = read_table(spark, data_dir, "documents")
    network = quality_classifier.fit_quality(
        docs, read_table(spark, data_dir, "labels")
    )
    held_out = quality_classifier.is_held_out(F.col("doc_id")).alias("held_out")
    return quality_classifier.score_quality(docs, network).select(
        "doc_id", held_out, "score", "predicted"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return sentence_pieces.round_trip(docs, sentence_pieces.load_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all license notices found in the documents."""
    docs = read_table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs, licenses.default_templates(spark))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, make them splittable, and summarize each record read back."""
    raw_path = new_scratch_path(spark, "archives")
    splittable_path = new_scratch_path(spark, "normalised")
    warc.write_archives(read_table(spark, data_dir, "pages"), raw_path)
    warc.normalise_archives(spark, raw_path, splittable_path)
    records = warc.read_records(
        warc.read_index(spark, splittable_path), splittable_path
    ).withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": F.sha1("payload"),
        }
    )
    payload_columns = ("payload_bytes", "payload_digest")
    summaries = store(records.drop("fields", "payload"))
    return warc.resolve_revisits(summaries, ["page_id", *payload_columns]).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_columns),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines whose templates recur across documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets the limits for its language and source."""
    return quality_rules.evaluate_documents(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("outlying", ",").alias("outlying"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document to the benchmark items it contains."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the generic rule matches."""
    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
