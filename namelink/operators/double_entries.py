"""Detect likely duplicate spend lines: same amount, close in time, and similar name.

A *charge* is the group of lines with the same name and amount, and time is bucketed into *periods* the length of the
span. Most charges have few lines per period, so each line scans a short list from its own and the adjacent periods.

A recurring fee can produce a skewed charge (``is_crowded``) with millions of lines, which are never joined pairwise.
Instead, they are ranked by time, which turns a time window into a range of positions. As in a segment tree, that range
is decomposed into a logarithmic number of aligned *segments*, and a single sort by id counts a segment's earlier lines
for all the windows that contain it.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
    unix_micros,
)

from namelink.defaults import DUPLICATE_ENTRY_WINDOW, THRESHOLD
from namelink.functions.scores import self_score
from namelink.functions.values import parse_amount
from namelink.operators.ranking import with_running_count
from namelink.operators.records import filter_named_records
from namelink.operators.similarity import symmetrize_pairs, similar_pairs
from namelink.operators.skew import fan_out, skew_join
from namelink.session import materialize, materialize_result

# A charge is skewed if it has more lines than this in any period. This affects only the plan, not the result.
LISTED_LINES = 256

# Sort order of events with the same timestamp, chosen so that a window includes the lines at both endpoints.
_OPENING, _LINE, _CLOSING = range(3)
_CHARGE_PAIR_KEY = ["charge", "other"]


def find_duplicate_entries(
    records: DataFrame,
    threshold: float = THRESHOLD,
    span: timedelta = DUPLICATE_ENTRY_WINDOW,
) -> DataFrame:
    """Return each duplicate record with the number of ``earlier_lines`` it duplicates and the first of them.

    A line duplicates every line that has a lower id, the same amount, a ``loaded_at`` within ``span`` of its
    own in either direction, and a name that scores at least ``threshold``. Lines without a name, a timestamp
    or a non-zero amount are ignored. An original may itself be a duplicate of another line.
    """
    if span < timedelta(0):
        raise ValueError(f"the time span must not be negative, but is {span}")
    span_micros = span // timedelta(microseconds=1)
    return materialize_result(
        records.sparkSession, lambda: _find_duplicates(records, threshold, span_micros)
    )


def _find_duplicates(
    records: DataFrame, threshold: float, span_micros: int
) -> DataFrame:
    lines = _filter_recurring_amounts(records, span_micros)
    period_counts = lines.groupBy("amount", "name", "period").agg(
        F.min("i").alias("i"), count("*").alias("count")
    )
    is_skewed = (F.max("count") > LISTED_LINES).alias("is_crowded")
    charges = materialize(
        period_counts.groupBy("amount", "name").agg(
            F.min("i").alias("charge"), is_skewed
        )
    )
    lines = materialize(skew_join(lines, charges, ["amount", "name"], "inner"))
    similar_charges = materialize(_find_similar_charges(charges, threshold))

    def select_members_and_probes(condition: str) -> tuple[DataFrame, DataFrame]:
        probes = fan_out(
            lines.select("i", "time", "period", "charge"),
            similar_charges.filter(condition)[_CHARGE_PAIR_KEY],
            ["charge"],
        )
        return lines.filter(condition), probes

    matches = _count_earlier_by_list(
        *select_members_and_probes("NOT is_crowded"), span_micros
    )
    if not charges.filter("is_crowded").isEmpty():
        segment_matches = _count_earlier_by_segment(
            *_compute_positions_and_windows(
                *select_members_and_probes("is_crowded"), span_micros
            )
        )
        matches = matches.unionByName(
            segment_matches.selectExpr(
                "i", "segment.charge AS other", "earlier", "first_id"
            )
        )
    duplicates = matches.groupBy("i").agg(
        F.min("first_id").alias("original_id"),
        min_by("other", "first_id").alias("other"),
        F.sum("earlier").alias("earlier_lines"),
    )
    enriched = skew_join(
        materialize(duplicates.join(lines.drop("is_crowded"), "i")),
        similar_charges,
        _CHARGE_PAIR_KEY,
        "inner",
    )
    amount = col("amount").cast("decimal(38,2)")
    return enriched.select(
        "i", "name", amount, "original_id", "original_name", "score", "earlier_lines"
    )


def _filter_recurring_amounts(records: DataFrame, span_micros: int) -> DataFrame:
    """Keep lines whose amount recurs in the same or an adjacent period. Only their names need scoring."""
    lines = filter_named_records(records).select(
        "i",
        "name",
        parse_amount("spend").alias("amount"),
        unix_micros("loaded_at").alias("time"),
    )
    lines = lines.filter("amount <> 0 AND time IS NOT NULL").withColumn(
        "period", expr(f"time DIV {span_micros + 1:d}")
    )
    lines = materialize(lines)
    counts = _explode_adjacent_periods(lines.groupBy("amount", "period").count())
    recurring = (
        counts.groupBy("amount", "period")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
        .drop("count")
    )
    return materialize(
        skew_join(lines, materialize(recurring), ["amount", "period"], "inner")
    )


def _explode_adjacent_periods(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "period", explode(sequence(col("period") - 1, col("period") + 1))
    )


def _find_similar_charges(charges: DataFrame, threshold: float) -> DataFrame:
    """Pair each ``charge`` with every ``other`` charge that has the same amount and a similar name.

    ``is_crowded`` refers to the other charge. A charge is normally also paired with itself.
    """
    pair_columns = [
        col(column).alias(f"{column}_{side}")
        for column in ("name", "charge", "is_crowded")
        for side in "ab"
    ]
    self_pairs = charges.select(
        "amount", *pair_columns, self_score("name").alias("score")
    ).filter(col("score") >= threshold)
    pairs = symmetrize_pairs(similar_pairs(charges, threshold, ["amount"])).unionByName(
        self_pairs
    )
    other_columns = (
        "charge_b AS other",
        "name_b AS original_name",
        "is_crowded_b AS is_crowded",
    )
    return pairs.selectExpr("charge_a AS charge", *other_columns, "score")


def _count_earlier_by_list(
    members: DataFrame, probes: DataFrame, span_micros: int
) -> DataFrame:
    """Return the ``earlier`` line count and ``first_id`` for each probe line and ``other`` charge with a match."""
    grouped = _explode_adjacent_periods(members).groupBy(
        col("charge").alias("other"), "period"
    )
    line_lists = grouped.agg(collect_list(struct("i", "time")).alias("lines"))

    def is_earlier_match(line: Column) -> Column:
        return (line.i < col("i")) & (F.abs(line.time - col("time")) <= span_micros)

    # Wrapping the filter in a generator stops Spark from re-evaluating it for each reference to the ids.
    ids = explode(array(F.filter("lines", is_earlier_match).i)).alias("ids")
    matches = skew_join(probes, line_lists, ["other", "period"], "inner").select(
        "i", "other", ids
    )
    return matches.filter("size(ids) > 0").selectExpr(
        "i", "other", "size(ids) AS earlier", "array_min(ids) AS first_id"
    )


def _compute_positions_and_windows(
    members: DataFrame, probes: DataFrame, span_micros: int
) -> tuple[DataFrame, DataFrame]:
    """Return each member's position (``place``) in its charge, and each probe's ``[start, stop)`` position window."""

    def build_event(kind: int, offset_micros: int) -> Column:
        return struct(
            (col("time") + offset_micros).alias("time"), lit(kind).alias("kind"), "i"
        )

    endpoints = explode(
        array(build_event(_OPENING, -span_micros), build_event(_CLOSING, span_micros))
    )
    events = members.select(
        "charge", lit(True).alias("is_own"), build_event(_LINE, 0).alias("event")
    )
    events = materialize(
        events.union(probes.select("other", col("other") == col("charge"), endpoints))
    )

    is_line = col("event.kind") == _LINE
    running_counts = materialize(
        with_running_count(events, "charge", "event", is_line, "seen")
    )
    positions = running_counts.filter(is_line).select(
        "event.i", "charge", (col("seen") - 1).alias("place")
    )
    windows = running_counts.filter(~is_line).groupBy("event.i", "charge", "is_own")
    windows = windows.agg(F.min("seen").alias("start"), F.max("seen").alias("stop"))
    return positions, materialize(
        windows.filter("stop - start > int(is_own)").drop("is_own")
    )


def _count_earlier_by_segment(positions: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the ``earlier`` line count and ``first_id`` for each ``segment`` of a line's windows with a match."""
    max_window_size = windows.agg(F.max(col("stop") - col("start"))).first()[0] or 1
    levels = explode(sequence(lit(0), lit(max_window_size.bit_length() - 1)))
    segment = struct("charge", "level", "number").alias("segment")

    # At each level, only the first and last segments that a window covers can have a sibling it does not cover.
    covered_range = {
        "low": expr("shiftright(start - 1, level) + 1"),
        "high": expr("shiftright(stop, level) - 1"),
    }
    probes = materialize(
        windows.withColumn("level", levels)
        .withColumns(covered_range)
        .filter("low <= high")
        .withColumn(
            "number",
            expr(
                "explode(array(IF(low % 2 = 1, low, NULL), IF(high % 2 = 0, high, NULL)))"
            ),
        )
        .dropna(subset="number")
        .select(segment, "i")
    )
    members = positions.withColumn("level", levels).withColumn(
        "number", expr("shiftright(place, level)")
    )
    members = materialize(
        skew_join(
            members.select(segment, "i"),
            probes.select("segment").distinct(),
            "segment",
            "inner",
        )
    )

    def to_events(df: DataFrame, is_member: bool) -> DataFrame:
        return df.select(
            "segment", struct("i", lit(is_member).alias("is_member")).alias("turn")
        )

    events = to_events(probes, False).union(to_events(members, True))
    running_counts = with_running_count(
        events, "segment", "turn", col("turn.is_member"), "earlier"
    )
    matches = materialize(
        running_counts.filter("NOT turn.is_member AND earlier > 0").select(
            "turn.i", "segment", "earlier"
        )
    )
    return skew_join(
        matches,
        members.groupBy("segment").agg(F.min("i").alias("first_id")),
        "segment",
        "inner",
    )
