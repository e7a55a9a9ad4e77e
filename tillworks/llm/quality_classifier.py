"""Train a text quality classifier on labelled documents and score a corpus.

The model is the convolutional network in ``byte_network``. Its only input is the text's bytes, so
it needs no tokenizer and cannot rely on a document's language, source or id.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.byte_network import CHUNK_BYTES, CHUNK_STRIDE, Network, train
from tillworks.llm.corpus import use_small_batches, text_or_empty
from tillworks.llm.text import index_range, let

# Minimum score for a document to be classified as high quality.
ACCEPTANCE_THRESHOLD = 0.7


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% evaluation holdout. Null ids are never held out."""
    return (F.crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_chunks: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> Network:
    """Train on ``labels`` (``doc_id``, ``quality``), excluding held-out documents.

    The training sample is capped at ``max_documents``, selected by id hash, with at most
    ``max_chunks`` evenly spaced chunks per document. The default cap is 16 MB.

    Labels with a null id, a quality other than 0 or 1, or conflicting values are ignored. If
    several texts share an id, only one is used.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id"))
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_documents)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", _sample_chunks(max_chunks).alias("chunks"))
        .groupBy("doc_id", "label")
        .agg(F.max("chunks").alias("chunks"))
    )
    rows = sorted(sample.collect())
    return train(
        [row.chunks for row in rows], [int(row.label) for row in rows], steps, seed
    )


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 at or above ``ACCEPTANCE_THRESHOLD``, else 0).

    Identical texts get identical scores. Empty or null text is scored as one chunk of padding. No
    shuffle is required.
    """
    use_small_batches(docs.sparkSession)
    scored = docs.withColumn("score", _score_text(network))
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def filter_high_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Return the rows that score at least ``ACCEPTANCE_THRESHOLD``, unchanged."""
    use_small_batches(docs.sparkSession)
    return docs.filter(_score_text(network) >= ACCEPTANCE_THRESHOLD)


def _score_text(network: Network) -> Column:
    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(
            [network.probability(text.as_py()) for text in texts], pa.float64()
        )

    return predict_quality(text_or_empty().cast("binary"))


def _sample_chunks(max_chunks: int) -> Column:
    def extract_chunks(text: Column) -> Column:
        last_offset = F.greatest(F.length(text) - CHUNK_BYTES, F.lit(0))
        n_chunks = F.least(F.ceil(last_offset / CHUNK_STRIDE) + 1, F.lit(max_chunks))
        stride = last_offset / F.greatest(n_chunks - 1, F.lit(1))
        return F.transform(
            index_range(n_chunks),
            lambda i: F.substring(
                text, F.round(i * stride).cast("int") + 1, CHUNK_BYTES
            ),
        )

    return let(text_or_empty().cast("binary"), extract_chunks)
