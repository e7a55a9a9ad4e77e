"""Preprocessing pipeline that turns raw documents into token ids for training.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
also contains ``labels`` and ``benchmark``. Every stage except the last returns exactly the columns
of ``documents``. All stages accept nulls, duplicate rows and empty input; see the operators'
docstrings for how each case is handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import sentence_pieces
from tillworks.llm.corpus import read_table, text_or_empty
from tillworks.llm.decontamination import remove_contaminated, add_boundary_line_items
from tillworks.llm.near_copies import drop_lines_preserving_near_duplicates
from tillworks.llm.quality_classifier import fit_quality, filter_high_quality
from tillworks.llm.simhash import deduplicate_by_simhash
from tillworks.llm.text import WHITESPACE_CHARS
from tillworks.operators.lineage import store
from tillworks.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus's labelled documents."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_high_quality(
        docs.select(*COLUMNS), fit_quality(training_docs, labels)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and passages, dropping documents that become blank as a result."""
    has_dropped_lines = F.col("n_dropped_lines") > 0
    return (
        drop_lines_preserving_near_duplicates(docs.select(*COLUMNS))
        .filter(~has_dropped_lines | F.col("text").rlike(f"[^{WHITESPACE_CHARS}]"))
        .withColumn(
            "n_chars",
            F.when(has_dropped_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id per cluster."""
    return deduplicate_by_simhash(docs.select(*COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even one truncated by line deduplication."""
    benchmark = add_boundary_line_items(read_table(spark, sf_dir, "benchmark"))
    return remove_contaminated(docs.select(*COLUMNS), benchmark)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether they decode to the original text."""
    vocabulary = sentence_pieces.load_vocabulary()
    return sentence_pieces.round_trip(docs.select(*COLUMNS), vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty()).alias("lossless"),
    )


PIPELINE_STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the corpus, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a corpus folder and store its result."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run_pipeline(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
