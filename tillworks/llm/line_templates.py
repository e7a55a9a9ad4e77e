"""Remove lines that recur across documents, including lines that differ only in numbers or names.

Lines are parsed into templates with a fixed-depth tree, based on He, Zhu, Zheng and Lyu, "Drain"
(ICWS 2017). Tokens containing a digit are masked. The first tree level is a line's token count and
the next levels are its leading tokens. Within a leaf, a line's variable fields are the tokens that
occur least often at their position. Counting token frequencies, instead of updating clusters line
by line, makes the templates independent of input order and spreads a hot leaf across tasks.

Most lines have no similar line and are pruned before tokens are counted: if a line with k variable
fields is split into k + 1 segments, at least one is constant and must recur within the leaf.

Texts can share a short line by chance, but not a *passage*: a line, or a run of consecutive lines,
with more than ``PASSAGE_WORDS`` words. A passage therefore counts as recurring once it appears in
two texts.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.corpus import document_key, pack_rows
from tillworks.llm.screening import filter_by_bloom, sparse_lookup
from tillworks.llm.text import WHITESPACE_CHARS, index_range, let
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import store

WILDCARD = "<*>"

PASSAGE_WORDS = 50

TOKEN_WITH_DIGIT = (
    f"(?<![^{WHITESPACE_CHARS}])[^{WHITESPACE_CHARS}0-9]*+[0-9][^{WHITESPACE_CHARS}]*+"
)

DIGIT_OR_CONTROL_WHITESPACE = r"[0-9\x09-\x0D]"


class ParseTreeConfig(NamedTuple):
    """Settings for parsing lines into templates.

    Excluding masked numbers, a template has at most ``max_variables`` variable fields, which make
    up at most ``max_variable_percent`` of its tokens.
    """

    leading_tokens: int = 2
    max_variables: int = 3
    max_variable_percent: int = 30

    def leaf(self, masked_line: Column, n_tokens: Column) -> Column:
        """Return the leaf key: a hash of the line's token count and leading tokens."""
        return F.xxhash64(
            n_tokens, F.substring_index(masked_line, " ", self.leading_tokens)
        )

    def n_variables(self, n_tokens: Column) -> Column:
        """Return the maximum number of variable fields for a line of this length."""
        length_limit = F.floor(n_tokens.cast("long") * self.max_variable_percent / 100)
        return F.least(length_limit, F.lit(self.max_variables)).cast("int")

    def stretches(self, masked_line: Column, n_tokens: Column) -> Column:
        """Return hash keys for ``n_variables + 1`` equal segments after the leading tokens."""
        n_segments = self.n_variables(n_tokens) + 1
        n_remaining = F.greatest(n_tokens - self.leading_tokens, F.lit(0))

        def take_tokens(text: Column, n: Column) -> Column:
            return F.call_function("substring_index", text, F.lit(" "), n)

        def hash_segment(i: int) -> Column:
            start, end = (
                F.floor(n_remaining * j / n_segments).cast("int") for j in (i, i + 1)
            )
            prefix = (
                take_tokens(masked_line, self.leading_tokens + end)
                if i < self.max_variables
                else masked_line
            )
            return F.xxhash64(
                self.leaf(masked_line, n_tokens),
                F.lit(i),
                take_tokens(prefix, start - end),
            )

        return F.slice(
            F.array(*map(hash_segment, range(self.max_variables + 1))), 1, n_segments
        )


DEFAULT_TREE_CONFIG = ParseTreeConfig()


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    keep_first: bool = True,
    config: ParseTreeConfig = DEFAULT_TREE_CONFIG,
) -> DataFrame:
    """Remove lines matching recurring templates from each ``text`` and add ``n_dropped_lines``.

    A passage is recurring if it appears in two distinct texts; a shorter line's template must
    appear in ``min_documents``. Exact duplicate documents therefore count once and stay identical.
    With ``keep_first``, the text with the smallest ``doc_id`` keeps its matching lines, so no
    content is removed from the corpus entirely.

    Lines are split on line feeds. Blank lines are preserved and do not end a run. Lines repeated
    only within one text are also preserved. Null text stays null, and a text with every line
    removed becomes empty. No rows are dropped.
    """
    lines_to_drop = find_recurring_lines(
        find_template_occurrences(docs, min_documents, config), keep_first
    )
    return remove_lines(pack_rows(docs), lines_to_drop).select("row.*")


def find_template_occurrences(
    docs: DataFrame, min_documents: int, config: ParseTreeConfig
) -> DataFrame:
    """Return ``doc``, ``line_numbers`` and ``template_key`` for each candidate line or passage.

    ``min_texts`` is the number of distinct texts required for the template to count as recurring.
    """
    parsed = _parse_lines(docs, min_documents, config)
    lines = _find_candidate_lines(parsed)
    line_occurrences = lookup(
        lines, _extract_templates(docs, lines, config).drop("template"), "line_key"
    ).select(
        "doc", F.array("line_number").alias("line_numbers"), "template_key", "min_texts"
    )
    return store(
        line_occurrences.unionByName(_find_candidate_passages(parsed, min_documents))
    )


def find_recurring_lines(occurrences: DataFrame, keep_first: bool = True) -> DataFrame:
    """Return ``doc`` and ``line_number`` of each line to drop, once per occurrence covering it."""
    recurring = _aggregate_recurring_templates(occurrences).select(
        "template_key", "first.text_hash"
    )
    occurrences_to_drop = lookup(occurrences, recurring, "template_key", "inner")
    if keep_first:
        occurrences_to_drop = occurrences_to_drop.filter(
            F.col("doc.text_hash") != F.col("text_hash")
        )
    return occurrences_to_drop.select(
        "doc", F.explode("line_numbers").alias("line_number")
    )


def remove_lines(rows: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Remove lines found by ``find_recurring_lines`` from ``pack_rows`` output, keeping ``doc``."""
    drops_by_doc = lines_to_drop.groupBy("doc").agg(
        F.collect_set("line_number").alias("dropped")
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(index_range(F.size(lines)), "dropped")
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), join_remaining_lines)
    )
    n_dropped = F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long")
    row = F.col("row").withField("text", text).withField("n_dropped_lines", n_dropped)
    return sparse_lookup(rows, drops_by_doc, "doc").select("doc", row.alias("row"))


def find_recurring_templates(
    docs: DataFrame,
    min_documents: int = 5,
    config: ParseTreeConfig = DEFAULT_TREE_CONFIG,
) -> DataFrame:
    """Return each recurring single-line ``template`` with ``n_texts`` and ``first_doc_id``."""
    lines = _find_candidate_lines(_parse_lines(docs, min_documents, config))
    templates = store(_extract_templates(docs, lines, config))
    recurring = _aggregate_recurring_templates(
        lookup(lines, templates.drop("template"), "line_key")
    )
    distinct_templates = templates.select("template_key", "template").distinct()
    return recurring.join(distinct_templates, "template_key").select(
        "template", "n_texts", F.col("first.doc_id").alias("first_doc_id")
    )


def mask_numeric_tokens(line: Column) -> Column:
    """Normalize whitespace and replace each token containing a digit with a wildcard.

    Masking is skipped if it would leave no letters, as in a row of numbers.
    """
    masked = let(
        F.regexp_replace(line, TOKEN_WITH_DIGIT, WILDCARD),
        lambda result: F.when(result.rlike(r"\p{L}"), result),
    )
    normalized = F.regexp_replace(
        F.coalesce(masked, line), f"[{WHITESPACE_CHARS}]+", " "
    )
    needs_normalizing = line.rlike(DIGIT_OR_CONTROL_WHITESPACE) | line.contains("  ")
    return F.trim(F.when(needs_normalizing, normalized).otherwise(line))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line. ``rank`` skips blank lines; ``line_number`` does not."""
    numbered = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(i.alias("line_number"), line.alias("line")),
    )
    non_blank = F.filter(
        numbered, lambda entry: entry.line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    keyed_docs = docs.select(document_key(), "text")
    lines = keyed_docs.select("doc", F.posexplode(non_blank).alias("rank", "entry"))
    return lines.select("doc", "rank", "entry.*").withColumn(
        "line_key", F.xxhash64("line")
    )


def _min_texts(n_words: Column, min_documents: int) -> Column:
    threshold = F.when(n_words > PASSAGE_WORDS, min(2, min_documents)).otherwise(
        min_documents
    )
    return threshold.alias("min_texts")


def _parse_lines(
    docs: DataFrame, min_documents: int, config: ParseTreeConfig
) -> DataFrame:
    """Compute each line's segment keys from substrings, which is much cheaper than tokenizing."""
    masked_line = F.col("wording")
    n_words = F.col("n_words")
    n_spaces = F.octet_length(masked_line) - F.octet_length(
        F.replace(masked_line, F.lit(" "))
    )
    return store(
        _explode_lines(docs)
        .withColumn("wording", mask_numeric_tokens(F.col("line")))
        .withColumn("n_words", n_spaces + 1)
        .withColumn("stretches", config.stretches(masked_line, n_words))
        .withColumn("min_texts", _min_texts(n_words, min_documents))
        .drop("line", "wording")
    )


def _find_candidate_lines(parsed: DataFrame) -> DataFrame:
    """Locate lines that share a segment with enough other lines for their template to recur."""
    output_columns = ("doc", "line_number", "line_key", "min_texts")
    segments = parsed.select(*output_columns, F.explode("stretches").alias("stretch"))
    segment_flags = segments.groupBy("stretch", "min_texts").agg(
        _may_recur(F.col("min_texts"))
    )
    candidates = sparse_lookup(
        segments,
        segment_flags.filter("may_recur").select("stretch"),
        "stretch",
        "inner",
    )
    return store(candidates.select(*output_columns).distinct())


def _may_recur(min_texts: Column) -> Column:
    """Build an aggregate that checks a group has enough lines, not all from identical texts."""
    has_multiple_texts = F.min("doc.text_hash") != F.max("doc.text_hash")
    return ((F.count("*") >= min_texts) & (has_multiple_texts | (min_texts < 2))).alias(
        "may_recur"
    )


def _find_candidate_passages(parsed: DataFrame, min_documents: int) -> DataFrame:
    """Among lines shared with another text, find the shortest passages starting or ending at each.

    Together these cover every longer run that two texts share. A run's template is the text of its
    lines, with numbers masked.
    """
    line_hash = F.xxhash64("stretches").alias("wording")
    lines = parsed.select("doc", "rank", "line_number", line_hash, "n_words")
    shared_hashes = (
        lines.groupBy("wording").agg(_may_recur(F.lit(2))).filter("may_recur")
    )
    shared_lines = sparse_lookup(
        lines, shared_hashes.select("wording"), "wording", "inner"
    ).distinct()
    doc_window = Window.partitionBy("doc").orderBy("rank")
    n_unshared = F.col("rank") - F.row_number().over(doc_window) + 1
    with_offsets = shared_lines.withColumns(
        {"block": n_unshared, "to": F.sum("n_words").over(doc_window)}
    )
    block_window = Window.partitionBy("doc", "block")
    frames = (
        block_window.orderBy(F.col("to") - F.col("n_words")).rangeBetween(
            0, PASSAGE_WORDS
        ),
        block_window.orderBy("to").rangeBetween(-PASSAGE_WORDS, 0),
    )
    run_lines = F.collect_list(F.struct("line_number", "wording"))
    run_structs = (
        F.struct(
            F.sort_array(run_lines.over(frame)).alias("lines"),
            F.sum("n_words").over(frame).alias("n_words"),
        )
        for frame in frames
    )
    runs = with_offsets.select("doc", F.array(*run_structs).alias("runs")).select(
        "doc", F.inline("runs")
    )
    return runs.filter(
        (F.col("n_words") > PASSAGE_WORDS) & (F.size("lines") > 1)
    ).select(
        "doc",
        F.col("lines.line_number").alias("line_numbers"),
        F.xxhash64("lines.wording").alias("template_key"),
        _min_texts(F.col("n_words"), min_documents),
    )


def _extract_templates(
    docs: DataFrame, candidates: DataFrame, config: ParseTreeConfig
) -> DataFrame:
    """Return the ``template`` and ``template_key`` for each distinct candidate ``line_key``."""
    text_counts = candidates.groupBy("line_key").agg(
        F.count_distinct("doc.text_hash").alias("n_texts")
    )
    line_texts = (
        filter_by_bloom(_explode_lines(docs), candidates, "line_key")
        .select("line_key", "line")
        .distinct()
    )
    masked_line = F.col("wording")
    tokens = F.split("wording", " ")
    lines = store(
        line_texts.join(text_counts.hint("merge"), "line_key")
        .select(
            "line_key", "n_texts", mask_numeric_tokens(F.col("line")).alias("wording")
        )
        .withColumn("n_words", F.size(tokens))
        .withColumn("leaf", config.leaf(masked_line, F.col("n_words")))
    )
    template_tokens = F.transform(
        tokens,
        lambda token, i: F.when(F.array_contains("variables", i), WILDCARD).otherwise(
            token
        ),
    )
    template = F.when(F.isnull("variables"), masked_line).otherwise(
        F.array_join(template_tokens, " ")
    )
    return (
        lines.join(
            _find_variable_positions(lines, config).hint("merge"), "line_key", "left"
        )
        .select("line_key", template.alias("template"))
        .withColumn("template_key", F.xxhash64("template"))
    )


def _find_variable_positions(lines: DataFrame, config: ParseTreeConfig) -> DataFrame:
    """Return the variable token positions (``variables``) for each ``line_key`` that has any.

    A token is variable if its support is below that of the least frequent token that must stay
    constant. Tokens shared by a whole leaf already have maximum support, so only the other tokens
    are joined and ranked. Leaves with a single line are skipped.
    """
    leaves = lines.groupBy("leaf").agg(
        F.sum("n_texts").alias("in_leaf"), F.count("*").alias("n")
    )
    shared_leaf_lines = store(
        lookup(lines, leaves.filter("n > 1").drop("n"), "leaf", "inner")
    )
    fields = shared_leaf_lines.select(
        "*", F.posexplode(F.split("wording", " ")).alias("position", "token")
    )
    fields = fields.withColumn("place", F.xxhash64("leaf", "position", "token"))
    support = fields.groupBy("place", "in_leaf").agg(F.sum("n_texts").alias("support"))
    varying_tokens = support.filter("support < in_leaf").drop("in_leaf")
    token_positions = fields.select("line_key", "n_words", "position", "place")

    def select_low_support_positions(ranked: Column) -> Column:
        n_variables = config.n_variables(F.col("n_words"))
        cutoff = F.get(ranked, n_variables).support
        candidates = F.slice(ranked, 1, n_variables)
        return F.filter(
            candidates, lambda field: cutoff.isNull() | (field.support < cutoff)
        ).position

    ranked = F.sort_array(F.collect_list(F.struct("support", "position")))
    return (
        sparse_lookup(token_positions, varying_tokens, "place", "inner")
        .groupBy("line_key", "n_words")
        .agg(let(ranked, select_low_support_positions).alias("variables"))
        .filter(F.size("variables") > 0)
    )


def _aggregate_recurring_templates(occurrences: DataFrame) -> DataFrame:
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash"))
    return (
        occurrences.groupBy("template_key", "min_texts", "doc.text_hash")
        .agg(F.min("doc.doc_id").alias("doc_id"))
        .groupBy("template_key", "min_texts")
        .agg(F.count("*").alias("n_texts"), first_doc.alias("first"))
        .filter(F.col("n_texts") >= F.col("min_texts"))
    )
