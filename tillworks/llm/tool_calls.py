"""Convert the logs of a tool-calling assistant into ordered, validated chat messages.

The input is four tables; any other columns are ignored:

- ``messages``: ``conv_id``, ``turn``, ``role``, ``text``
- ``calls``: ``conv_id``, ``turn``, ``call_id``, ``tool``, ``arguments`` (JSON text) and
  ``depends_on`` (the ids of the calls whose results it uses)
- ``results``: ``conv_id``, ``turn``, ``call_id``, ``content``
- ``tools``: ``tool``, ``schema`` (a JSON Schema of its arguments, as text)

Linking, ordering and numbering use only row keys, so text is shuffled once, in the join with its
position. A conversation is never collected into a single task, so it can be of any length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.dependency_order import find_deferred_nodes
from tillworks.llm.json_schema import find_violations
from tillworks.llm.screening import sparse_lookup
from tillworks.operators.joins import lookup, salted_lookup
from tillworks.operators.lineage import store
from tillworks.operators.ranking import with_position

LAST_TURN = 2**63 - 1

# The columns of each log besides ``conv_id`` and ``turn``.
FIELDS = {
    "message": ("role", "text"),
    "call": ("call_id", "tool", "arguments", "depends_on"),
    "result": ("call_id", "content"),
}


def format_chats(
    messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame
) -> DataFrame:
    """Format every message, call and result as an ordered chat message.

    Returns ``conv_id``, ``position``, ``role``, ``json`` and ``errors``. Positions start at 1 in
    each conversation. A turn's calls follow its text, a call follows its dependencies, and a result
    follows its call. The JSON is canonical: keys are sorted at every level, there is no whitespace,
    and numbers and escapes are normalised. Arguments that are not valid JSON appear as a string.

    Rows with ``errors`` (see ``link_calls``) are kept. Exact duplicate rows are deduplicated. A
    null ``conv_id`` is treated as a regular conversation, a null ``turn`` sorts last, and messages
    in the same turn are ordered by role and a hash of their text.
    """
    keyed_messages = _with_row_key(messages, "message")
    keyed_calls = _with_row_key(calls, "call")
    keyed_results = _with_row_key(results, "result")
    positions = _assign_positions(
        keyed_messages,
        _with_dependency_order(
            _join_calls_to_results(keyed_calls, keyed_results, tools)
        ),
    )
    # Avoid struct join keys: a nullability mismatch forces a cast, which would add a shuffle.
    join_keys = {
        "turn_key": F.xxhash64("row.conv_id", "row.turn"),
        "mark": F.col("row.mark"),
    }
    return (
        _serialise_logs(keyed_messages, keyed_calls, keyed_results)
        .withColumns(join_keys)
        .drop("row")
        .dropDuplicates(list(join_keys))
        .join(positions.withColumns(join_keys).hint("merge"), list(join_keys))
        .select("row.conv_id", "position", "role", "json", "errors")
    )


def link_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Join calls to results by conversation and call id, keeping unmatched rows from both sides.

    Sorting by ``anchor``, ``lag`` and ``node`` gives a topological order. ``errors`` lists tool
    schema violations and any of: ``missing_id``, ``repeated_id`` (only the earliest row for an id
    is joined), ``no_call``, ``no_result``, ``unknown_tool`` (also used for a tool with no parseable
    schema), ``malformed_arguments``, ``unknown_dependency`` and ``dependency_cycle``.
    """
    keyed_calls = _with_row_key(calls, "call")
    keyed_results = _with_row_key(results, "result")
    requests = keyed_calls.select(F.col("row").alias("call"), "tool", "arguments")
    responses = keyed_results.select(F.col("row").alias("result"), "content")
    links = store(
        _with_dependency_order(
            _join_calls_to_results(keyed_calls, keyed_results, tools)
        )
    )
    with_requests = salted_lookup(links, requests.dropDuplicates(["call"]), "call")
    joined = salted_lookup(
        with_requests, responses.dropDuplicates(["result"]), "result", keyed_like=links
    )
    return joined.select(
        "node.conv_id",
        "node.call_id",
        "tool",
        "arguments",
        "content",
        F.col("call").isNotNull().alias("has_call"),
        F.col("result").isNotNull().alias("has_result"),
        "errors",
        "anchor",
        "lag",
        "node",
    )


def _with_row_key(log: DataFrame, kind: str) -> DataFrame:
    """Select a log's fields plus a ``row`` key that sorts by turn and is equal for duplicates."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(LAST_TURN)).alias("turn")
    row_hash = F.xxhash64(F.lit(kind), F.to_json(F.struct(turn, *FIELDS[kind]))).alias(
        "mark"
    )
    return log.select(F.struct("conv_id", turn, row_hash).alias("row"), *FIELDS[kind])


def _join_calls_to_results(
    keyed_calls: DataFrame, keyed_results: DataFrame, tools: DataFrame
) -> DataFrame:
    """Pair ``call`` and ``result`` row keys per ``node``, with ``depends_on`` and ``errors``."""
    calls = _validate_calls(keyed_calls, tools).withColumn("kind", F.lit("call"))
    results = keyed_results.select("row", "call_id", F.lit("result").alias("kind"))
    entries = _with_join_key(
        store(calls.unionByName(results, allowMissingColumns=True))
    )

    def select_entries(kind: str) -> DataFrame:
        entry = F.struct("row", "depends_on", "errors", "fault").alias(kind)
        return (
            entries.filter(F.col("kind") == kind)
            .select("link", entry)
            .dropDuplicates(["link"])
        )

    turn = F.coalesce("call.row.turn", "result.row.turn").alias("turn")
    errors = F.concat(
        F.array_compact(F.array(F.coalesce("call.fault", "result.fault"))),
        _matching_condition_names(
            no_call=F.isnull("call"), no_result=F.isnull("result")
        ),
        F.coalesce("call.errors", F.array()),
    )
    pairs = select_entries("call").join(
        select_entries("result").hint("shuffle_hash"), "link", "full"
    )
    return store(
        pairs.select(
            F.struct("link.conv_id", turn, "link.call_id", "link.stray").alias("node"),
            F.col("call.row").alias("call"),
            F.col("result.row").alias("result"),
            "call.depends_on",
            errors.alias("errors"),
        )
    )


def _validate_calls(keyed_calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Validate calls against tool schemas, replacing ``tool`` and ``arguments`` with ``errors``."""
    schemas = tools.groupBy("tool").agg(F.max("schema").alias("schema"))
    parsed = {
        "value": F.try_parse_json("arguments"),
        "schema": F.try_parse_json("schema"),
    }
    arguments, schema = map(F.col, parsed)
    parse_errors = _matching_condition_names(
        unknown_tool=schema.isNull(), malformed_arguments=arguments.isNull()
    )
    violations = F.when(arguments.isNotNull(), find_violations(arguments, schema))
    errors = F.concat(parse_errors, F.coalesce(violations, F.array())).alias("errors")
    with_schemas = lookup(keyed_calls, schemas, "tool").withColumns(parsed)
    return with_schemas.select("row", "call_id", "depends_on", errors)


def _with_join_key(entries: DataFrame) -> DataFrame:
    """Add the ``link`` join key, and a ``fault`` for rows with a missing or duplicate call id.

    Those rows get their row hash in ``link.stray`` so that they stay unmatched in the join.
    """
    with_ids = entries.withColumn("id", F.struct("kind", "row.conv_id", "call_id"))
    id_counts = with_ids.groupBy("id").agg(
        F.min("row").alias("first"), F.count("*").alias("n")
    )
    is_duplicate = F.col("row") != F.col("first")
    id_error = F.when(F.isnull("call_id"), "missing_id").when(
        is_duplicate, "repeated_id"
    )
    invalid_row_hash = F.when(id_error.isNotNull(), F.col("row.mark")).alias("stray")
    return sparse_lookup(
        with_ids, id_counts.filter("n > 1").drop("n"), "id"
    ).withColumns(
        {
            "link": F.struct("row.conv_id", "call_id", invalid_row_hash),
            "fault": id_error,
        }
    )


def _with_dependency_order(links: DataFrame) -> DataFrame:
    """Add the ``anchor`` and ``lag`` sort keys, and append dependency errors to ``errors``."""
    edges = store(_resolve_dependencies(links))
    dangling = (
        edges.filter("needs is null").groupBy("node").agg(F.lit(True).alias("dangling"))
    )
    deferred = find_deferred_nodes(edges.filter("needs is not null"))
    dependency_errors = _matching_condition_names(
        unknown_dependency=F.col("dangling"), dependency_cycle=F.col("cyclic")
    )
    return (
        links.join(deferred, "node", "left")
        .join(dangling, "node", "left")
        .select(
            "node",
            "call",
            "result",
            F.concat("errors", dependency_errors).alias("errors"),
            F.coalesce("anchor", "node").alias("anchor"),
            F.coalesce("lag", F.lit(0)).alias("lag"),
        )
    )


def _resolve_dependencies(links: DataFrame) -> DataFrame:
    """Return dependency edges from ``node`` to ``needs``, which is null for an unknown call id."""
    dependencies = links.select("node", F.explode("depends_on").alias("call_id"))
    call_nodes = links.filter("call is not null and node.stray is null").select(
        F.struct("node.conv_id", "node.call_id").alias("id"),
        F.col("node").alias("needs"),
    )
    keyed = dependencies.select("node", F.struct("node.conv_id", "call_id").alias("id"))
    return salted_lookup(keyed, call_nodes, "id").drop("id")


def _matching_condition_names(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _assign_positions(keyed_messages: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``row`` key with its ``position``, ``role`` and ``errors``.

    Rows are numbered globally, then offset so that each conversation starts at 1. Within a step,
    sorting by role puts a call before its result.
    """
    row_by_role = F.create_map(F.lit("assistant"), "call", F.lit("tool"), "result")
    step = F.struct("anchor", "lag", "node").alias("step")
    steps = links.select(
        "anchor.turn", step, "errors", F.explode(row_by_role).alias("role", "row")
    )
    messages = (
        keyed_messages.select("row", "role")
        .distinct()
        .select("*", "row.turn", F.array().alias("errors"))
    )
    combined = steps.filter("row is not null").unionByName(
        messages, allowMissingColumns=True
    )
    numbered = with_position(
        combined,
        ["row.conv_id", "turn", "step", "role", "row.mark"],
        drop=["turn", "step"],
    ).withColumn("chat", F.struct("row.conv_id"))
    start_positions = numbered.groupBy("chat").agg(F.min("position").alias("start"))
    position = (F.col("position") - F.col("start") + 1).alias("position")
    return lookup(numbered, start_positions, "chat").select(
        "row", position, "role", "errors"
    )


def _serialise_logs(
    keyed_messages: DataFrame, keyed_calls: DataFrame, keyed_results: DataFrame
) -> DataFrame:
    """Serialise the three logs and union them into ``row`` and ``json`` columns."""
    arguments = F.coalesce(
        F.try_parse_json("arguments"), F.col("arguments").cast("variant")
    )
    call = _sorted_struct(arguments=arguments, id=F.col("call_id"), name=F.col("tool"))
    result = _to_sorted_json(
        role=F.lit("tool"), content=F.col("content"), tool_call_id=F.col("call_id")
    )
    return (
        keyed_messages.select(
            "row", _to_sorted_json(role=F.col("role"), content=F.col("text"))
        )
        .union(
            keyed_calls.select(
                "row", _to_sorted_json(role=F.lit("assistant"), tool_call=call)
            )
        )
        .union(keyed_results.select("row", result))
    )


def _to_sorted_json(**fields: Column) -> Column:
    return F.to_json(_sorted_struct(**fields), {"ignoreNullFields": "false"}).alias(
        "json"
    )


def _sorted_struct(**fields: Column) -> Column:
    return F.struct(*(fields[name].alias(name) for name in sorted(fields)))
