"""Detect faults in conversations and repair their structure with minimum-cost edits.

A *turn* is a row with a ``conv_id``, a ``turn`` number, a ``role`` and a ``text``. Turns are ordered by number (nulls
first), then by role and text. A null role or text is treated as empty, all null ids form one conversation, repeated
rows count as duplicates, text is never truncated, other columns are ignored, and empty input produces no rows.

Conversations that exceed a turn or byte limit are split into *segments*. Each segment independently computes its
minimum-cost repair between every pair of states, and a shortest-path search over those results selects the states at
the segment boundaries. The result is identical to a single search over all turns.
"""

import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    expr,
    floor,
    get,
    inline,
    lag,
    lit,
    octet_length,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    try_subtract,
    try_sum,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from namelink.llm import turn_edits
from namelink.llm.documents import sanitize_text
from namelink.llm.lattice import Layer, Step, find_shortest_path, collapse_layers
from namelink.llm.turn_edits import EditCosts, EditLattice
from namelink.operators.ranking import with_row_index, with_running_count
from namelink.operators.skew import equi_join, skew_join
from namelink.session import materialize

SEGMENT_TURNS = 1_000
SEGMENT_BYTES = 4 << 20
FAULTS = ("blank", "duplicate", "truncated")

_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SEGMENT_KEY = ["conv_id", "segment"]
_STEPS_SCHEMA = "array<struct<label:int,cost:bigint,entry:int,exit:int>>"
_REPAIR_SCHEMA = "cost long, audit string, turns array<struct<place:int,role:string>>"
_SHAPE_CACHE_SIZE = 4_096
_SEGMENTS_PER_BATCH = 256


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_turns: int = SEGMENT_TURNS,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Repair each conversation, and return one row per zero-based ``segment`` of its ``n_segments`` (usually one).

    Only a turn's first applicable fault is counted: ``blank`` (only ASCII whitespace), ``duplicate`` (same role and
    text as an earlier turn) or ``truncated`` (does not end in one of ``.!?``). ``gaps`` counts skipped turn numbers
    and is null on long overflow. ``illegal`` counts turns with an invalid role transition from the previous turn.

    ``audit`` encodes the edit sequence with the lowest ``cost``, one initial per edit: Keep, Rerole, Delete (required
    for blank and duplicate turns) and Insert. Ties are broken by the ASCII order of ``audit``. ``repaired`` lists
    the resulting turns; inserted turns have a null number and empty text.

    A segment has at most ``segment_turns`` turns and, excluding its last, at most ``segment_bytes`` of roles and text.
    """
    if segment_turns < 2:
        raise ValueError(f"a segment must hold at least 2 turns, not {segment_turns}")
    if segment_bytes < 1:
        raise ValueError(f"a segment must hold at least 1 byte, not {segment_bytes}")
    lattice = EditLattice(costs)
    text_columns = [sanitize_text(column).alias(column) for column in ("role", "text")]
    rows = turns.select("conv_id", col("turn").cast("long"), *text_columns)
    is_long = (count("*") > segment_turns) | (F.sum(_turn_size_bytes()) > segment_bytes)
    long_conversations = materialize(
        rows.groupBy("conv_id").agg(is_long.alias("is_long")).where("is_long")
    )
    if long_conversations.isEmpty():
        segments = _build_single_segments(rows)
    else:
        rows = rows.withColumn("origin", spark_partition_id())
        flagged_rows = skew_join(
            rows,
            long_conversations,
            "conv_id",
            null_safe=True,
            salt_by=["origin", "turn"],
        )
        split_segments = _split_long_conversations(
            flagged_rows.where("is_long"), lattice, segment_turns, segment_bytes
        )
        segments = _build_single_segments(
            flagged_rows.where("is_long IS NULL")
        ).unionByName(split_segments)

    def find_repair(shape: str, entry_state: int, exit_state: int) -> tuple:
        path = find_shortest_path(lattice.layers(shape), entry_state, exit_state)
        audit = "".join(step.label for step in path)
        return (
            sum(step.cost for step in path),
            audit,
            list(turn_edits.iter_edited_turns(path)),
        )

    repair = _map_rows_cached(
        find_repair,
        _REPAIR_SCHEMA,
        _encode_shape(),
        "entry",
        "exit",
        remembered=_SHAPE_CACHE_SIZE,
    )
    return segments.withColumn("repair", repair).select(
        *_SEGMENT_KEY,
        "n_segments",
        *_issue_count_columns(),
        "repair.cost",
        "repair.audit",
        _apply_repairs().alias("repaired"),
    )


def summarize_repairs(segments: DataFrame) -> DataFrame:
    """Sum the ``gaps``, faults, ``illegal`` turns and ``cost`` from :func:`repair_conversations` per conversation."""
    return segments.groupBy("conv_id").agg(
        *[
            try_sum(column).alias(column)
            for column in ("gaps", *FAULTS, "illegal", "cost")
        ]
    )


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode repaired conversations into one row per turn. Sort by ``segment`` and ``place`` to get turn order."""
    exploded = segments.select(
        *_SEGMENT_KEY, posexplode("repaired").alias("place", "own")
    )
    return exploded.select(*_SEGMENT_KEY, "place", "own.*")


def _build_single_segments(rows: DataFrame) -> DataFrame:
    occurrence = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    flagged_rows = rows.repartition("conv_id").withColumn("seen", occurrence > 1)
    segment_columns = {
        "segment": lit(0).cast("long"),
        "n_segments": lit(1).cast("long"),
    }
    prev_turn_columns = {
        "turn_before": lit(None).cast("long"),
        "role_before": lit(None).cast("string"),
    }
    return _with_terminal_states(
        flagged_rows.groupBy("conv_id").agg(_collect_sorted_turns())
    ).withColumns(segment_columns | prev_turn_columns)


def _split_long_conversations(
    rows: DataFrame, lattice: EditLattice, segment_turns: int, segment_bytes: int
) -> DataFrame:
    """Split long conversations into segments, each with its preceding turn and its entry and exit states."""
    indexed_rows = with_row_index(
        rows, ["conv_id", "turn", "role", "text", "origin"], "position"
    )
    indexed_rows = indexed_rows.withColumn("wording", sha2("text", 256))
    dedup_key = ["conv_id", "role", "wording"]
    first_occurrences = materialize(
        indexed_rows.groupBy(*dedup_key).agg(F.min("position").alias("first_copy"))
    )
    conversation_starts = materialize(
        first_occurrences.groupBy("conv_id").agg(F.min("first_copy").alias("start"))
    )
    for lookup_df, join_key in (
        (first_occurrences, dedup_key),
        (conversation_starts, "conv_id"),
    ):
        indexed_rows = skew_join(
            indexed_rows, lookup_df, join_key, null_safe=True, salt_by=["position"]
        )
    segment_numbers = _assign_segment_numbers(
        indexed_rows.select("start", "position", _turn_size_bytes()),
        segment_turns,
        segment_bytes,
    )
    flagged_rows = indexed_rows.withColumn("seen", expr("position > first_copy")).join(
        segment_numbers, "position"
    )
    segments = materialize(
        flagged_rows.groupBy(*_SEGMENT_KEY, "n_segments").agg(_collect_sorted_turns())
    )

    steps = _map_rows_cached(
        lambda shape: collapse_layers(lattice.layers(shape)),
        _STEPS_SCHEMA,
        _encode_shape(),
        remembered=_SHAPE_CACHE_SIZE,
    )
    states = _resolve_boundary_states(
        materialize(segments.select(*_SEGMENT_KEY, steps.alias("steps"))), segment_turns
    )
    last_turn = element_at("turns", -1)
    prev_turns = segments.select(
        "conv_id", col("segment") + 1, last_turn.turn, last_turn.role
    )
    with_prev_turn = equi_join(
        segments,
        prev_turns.toDF(*_SEGMENT_KEY, "turn_before", "role_before"),
        _SEGMENT_KEY,
        "left",
        True,
    )
    return equi_join(with_prev_turn, states, _SEGMENT_KEY, null_safe=True)


def _assign_segment_numbers(
    turns: DataFrame, segment_turns: int, segment_bytes: int
) -> DataFrame:
    """Return ``segment`` and ``n_segments`` per ``position``, splitting by turn count and then by ``bytes``."""
    block_window = Window.partitionBy(
        "start", expr(f"(position - start) DIV {segment_turns:d}")
    ).orderBy("position")
    parts = turns.withColumn(
        "part",
        floor((F.sum("bytes").over(block_window) - col("bytes")) / segment_bytes),
    )
    is_segment_start = lag("part", default=-1).over(block_window) != col("part")
    flagged_turns = materialize(
        parts.select("start", "position", is_segment_start.alias("opens"))
    )
    segment_counts = materialize(
        flagged_turns.groupBy("start").agg(count_if("opens").alias("n_segments"))
    )
    running_counts = with_running_count(
        skew_join(flagged_turns, segment_counts, "start"),
        "start",
        "position",
        col("opens"),
        "opened",
    )
    return materialize(
        running_counts.selectExpr("position", "opened - 1 AS segment", "n_segments")
    )


def _turn_size_bytes() -> Column:
    return (octet_length("role").cast("long") + octet_length("text")).alias("bytes")


def _resolve_boundary_states(segments: DataFrame, group_size: int) -> DataFrame:
    """Compute each segment's ``entry`` and ``exit`` from its ``steps``, recursing if too many segments for one task."""

    def build_layers(parts: list[dict]) -> list[Layer]:
        return [Layer(Step(**step) for step in part["steps"]) for part in parts]

    def find_states(
        parts: list[dict], entry_state: int, exit_state: int
    ) -> list[tuple]:
        path = find_shortest_path(build_layers(parts), entry_state, exit_state)
        return [
            (part["segment"], step.entry, step.exit) for part, step in zip(parts, path)
        ]

    parts = sort_array(collect_list(struct("segment", "steps"))).alias("parts")
    groups = (
        segments.groupBy("conv_id", expr(f"segment DIV {group_size:d}"))
        .agg(parts)
        .toDF(*_SEGMENT_KEY, "parts")
    )
    if segments.where(col("segment") >= group_size).isEmpty():
        groups = _with_terminal_states(groups)
    else:
        steps = _map_rows_cached(
            lambda parts: collapse_layers(build_layers(parts)), _STEPS_SCHEMA, "parts"
        ).alias("steps")
        group_states = _resolve_boundary_states(
            materialize(groups.select(*_SEGMENT_KEY, steps)), group_size
        )
        groups = equi_join(groups, group_states, _SEGMENT_KEY, null_safe=True)
    segment_states = _map_rows_cached(
        find_states,
        "array<struct<segment:bigint,entry:int,exit:int>>",
        "parts",
        "entry",
        "exit",
    )
    return materialize(
        groups.withColumn("states", segment_states).select("conv_id", inline("states"))
    )


def _with_terminal_states(segments: DataFrame) -> DataFrame:
    return segments.withColumns(
        {"entry": lit(turn_edits.START), "exit": lit(turn_edits.END)}
    )


def _collect_sorted_turns() -> Column:
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("seen"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    return sort_array(
        collect_list(struct("turn", "role", "text", "seen", fault.alias("fault")))
    ).alias("turns")


def _encode_shape() -> Column:
    def encode_turn(turn: Column) -> Column:
        fault_code = when(turn.fault.isNull(), turn_edits.SOUND).when(
            turn.fault == "truncated", turn_edits.TRUNCATED
        )
        return concat(_role_code(turn.role), fault_code.otherwise(turn_edits.UNUSABLE))

    end_marker = when(col("segment") + 1 == col("n_segments"), turn_edits.CLOSING)
    return concat_ws("", transform("turns", encode_turn), end_marker)


def _role_code(role: Column) -> Column:
    initial = substring(role, 1, 1)
    return when(initial.isin(*"sua"), initial).otherwise(turn_edits.OTHER_ROLE)


def _issue_count_columns() -> list[Column]:
    turn_numbers = array_distinct(
        array_compact(array_prepend("turns.turn", col("turn_before")))
    )
    num_skipped = try_subtract(array_max(turn_numbers), array_min(turn_numbers)) - (
        size(turn_numbers) - 1
    )

    def is_illegal_transition(turn: Column, index: Column) -> Column:
        prev_role = coalesce(get("turns", index - 1).role, "role_before")
        return prev_role.isNotNull() & ~concat(
            _role_code(prev_role), _role_code(turn.role)
        ).isin(*_VALID_ROLE_TRANSITIONS)

    def count_turns(predicate: Callable[..., Column]) -> Column:
        return size(F.filter("turns", predicate)).cast("long")

    return [
        when(size(turn_numbers) > 0, num_skipped).otherwise(0).alias("gaps"),
        *[
            count_turns(lambda turn: turn.fault == fault).alias(fault)
            for fault in FAULTS
        ],
        count_turns(is_illegal_transition).alias("illegal"),
    ]


def _apply_repairs() -> Column:
    def apply_edit(edit: Column) -> Column:
        original = get("turns", edit.place)
        role = coalesce(edit.role, original.role)
        text = coalesce(original.text, lit(""))
        return struct(
            original.turn.alias("turn"), role.alias("role"), text.alias("text")
        )

    return transform("repair.turns", apply_edit)


def _map_rows_cached(
    func: Callable, result_type: str, *columns: Column | str, remembered: int = 0
) -> Column:
    """Apply ``func`` to each row's ``columns`` in an Arrow UDF.

    Most conversations share the same shape, so each task can keep up to ``remembered`` results in an LRU cache.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_func = functools.lru_cache(remembered)(func) if remembered else func
        for batch in batches:
            for offset in range(0, len(batch), _SEGMENTS_PER_BATCH):
                fields = [
                    field.to_pylist()
                    for field in batch.slice(offset, _SEGMENTS_PER_BATCH).flatten()
                ]
                yield pa.array(list(map(row_func, *fields)), arrow_type)

    return arrow_udf(map_batches, spark_type)(struct(*columns))
