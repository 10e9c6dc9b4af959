"""Record matching: turn similar names into ranked pairs of record ids.

Records with the same name share a ranking, so scores and rankings are computed once per distinct
name and then joined back to the records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    array_except,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    ifnull,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from namelink.defaults import MATCH_LIMIT, THRESHOLD
from namelink.functions.scores import self_score
from namelink.operators.candidates import MAX_TILE_SIZE, PAIRS_PER_ROW
from namelink.operators.ranking import top_k
from namelink.operators.records import filter_named_records
from namelink.operators.results import RESULT_COLUMNS
from namelink.operators.similarity import symmetrize_pairs, similar_pairs
from namelink.operators.skew import equi_join, fan_out, fits_broadcast
from namelink.session import materialize, materialize_result

# Up to this many names, the per-name cost of a similarity join is roughly constant regardless of blocking.
_LINEAR_COST_MAX_NAMES = 300_000
# Largest match limit for which all of a record's matches fit in one row.
_MAX_LIST_LENGTH = 1_000


def match_records(
    records: DataFrame,
    threshold: float = THRESHOLD,
    limit: int | None = MATCH_LIMIT,
    block_by: Sequence[str] = (),
) -> DataFrame:
    """Find likely duplicate records and return them in the results table schema.

    For each record, the named records in its block (itself included) are ranked by score, then id.
    Of the top ``limit``, those that meet ``threshold`` and have a greater id are kept, so each
    pair appears once. ``limit=None`` disables the cutoff; the output then grows quadratically with
    the number of records that share a name.
    """
    top_records = top_records_per_name(filter_named_records(records), limit, block_by)
    return expand_links_to_pairs(
        top_records,
        build_name_links(
            distinct_block_names(top_records, block_by), threshold, block_by
        ),
        limit,
        block_by,
    )


def top_records_per_name(
    named_records: DataFrame, limit: int | None, block_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize the ``limit`` lowest-id records for each name in each block.

    Only these can appear in a pair: they outrank any later record with that name in every ranking, including its own.
    """
    columns = dict.fromkeys([*block_by, "name", "i", "source"])
    return materialize(
        top_k(named_records.select(*columns), [*block_by, "name"], ["i"], limit)
    )


def distinct_block_names(
    top_records: DataFrame, block_by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct names per block from the output of :func:`top_records_per_name`."""
    if "rank" in top_records.columns:
        return top_records.filter(col("rank") == 1).select(*block_by, "name")
    return materialize(top_records.select(*block_by, "name").distinct())


def build_name_links(
    names: DataFrame, threshold: float, block_by: Sequence[str] = ()
) -> DataFrame:
    """Build ``name_a, name_b, score`` links from each name to all similar names in its block, including itself."""
    if block_by and _should_link_globally(names, block_by):
        links = materialize(
            build_name_links(materialize(names.select("name").distinct()), threshold)
        )
        return restrict_links_to_blocks(names, links, block_by)
    return with_self_links(
        symmetrize_pairs(similar_pairs(names, threshold, block_by)), names, threshold
    )


def build_shared_links(
    named_records: DataFrame, threshold: float, block_by: Sequence[str]
) -> DataFrame | None:
    """Materialize links for all names if large blocks overlap enough to make one global join cheaper, else None."""
    count_keys = xxhash64(*block_by), xxhash64(*block_by, "name"), col("name")
    num_blocks, num_block_names, num_names = named_records.agg(
        *map(approx_count_distinct, count_keys)
    ).first()
    if (
        num_block_names <= num_blocks * MAX_TILE_SIZE
        or num_blocks * _estimate_join_cost(num_block_names / num_blocks)
        <= 2 * _estimate_join_cost(num_names)
    ):
        return None
    names = named_records.select("name").distinct()
    return materialize_result(
        named_records.sparkSession,
        lambda: build_name_links(materialize(names), threshold),
    )


def restrict_links_to_blocks(
    names: DataFrame, links: DataFrame, block_by: Sequence[str]
) -> DataFrame:
    """Emit each of the materialized ``links`` once for every block whose ``names`` contain both endpoints."""
    block_links = fan_out(names.withColumnRenamed("name", "name_a"), links, ["name_a"])
    return equi_join(
        block_links,
        names.withColumnRenamed("name", "name_b"),
        [*block_by, "name_b"],
        null_safe=True,
    )


def with_self_links(links: DataFrame, names: DataFrame, threshold: float) -> DataFrame:
    """Add a self-link for each name whose self-similarity score meets ``threshold``."""
    self_links = names.withColumns(
        {"name_a": col("name"), "name_b": col("name"), "score": self_score("name")}
    )
    return links.union(
        self_links.filter(col("score") >= threshold).select(*links.columns)
    )


def expand_links_to_pairs(
    top_records: DataFrame,
    links: DataFrame,
    limit: int | None,
    block_by: Sequence[str] = (),
) -> DataFrame:
    """Expand name links into pairs of the records returned by :func:`top_records_per_name`."""
    if supports_match_lists(limit):
        return explode_match_lists(
            build_match_lists(top_records, links, limit, block_by), block_by
        )
    probes = as_probes(top_records.drop("rank"))
    rankings = rank_candidates(links, top_records, limit, block_by)
    # A limit caps the rows per name on both sides, so the join has no hot keys.
    join = fan_out if limit is None else equi_join
    pairs = join(
        probes, rankings, [*block_by, "source_string"], null_safe=bool(block_by)
    )
    return _to_result_schema(filter_matches(pairs), block_by)


def supports_match_lists(limit: int | None) -> bool:
    """Return whether ``limit`` is low enough for :func:`build_match_lists`."""
    return limit is not None and limit <= _MAX_LIST_LENGTH


def build_match_lists(
    top_records: DataFrame, links: DataFrame, limit: int, block_by: Sequence[str] = ()
) -> DataFrame:
    """Build the pairs of :func:`expand_links_to_pairs` as one row per source record, with sorted ``matched_ids``.

    Matches are dictionary-encoded: ``places`` gives each id's index into ``partners``, which stores each name and score
    once. A pair takes only a few bytes, so join, sort and store these rows, and call :func:`explode_match_lists` last.
    """
    source_key = [*block_by, "source_string"]
    null_safe = bool(block_by)
    # Wrap ids in a struct so that null ids keep their position in the ranking.
    ids = sort_array(collect_list(struct("i"))).i.alias("ids")
    choices = materialize(
        top_records.groupBy(*block_by, col("name").alias("matched_string")).agg(ids)
    )
    links_with_ids = fan_out(
        _links_to_scored_pairs(links), choices, [*block_by, "matched_string"], null_safe
    )
    # Prune early: a name can only have records within the limit if its lowest id is within the limit.
    top_links = top_k(
        links_with_ids, source_key, [desc("similarity_score"), col("ids")[0]], limit
    )
    collected_links = collect_list(
        struct("matched_string", "similarity_score", "ids")
    ).alias("found")

    def build_ranking_entries(link: Column, index: Column) -> Column:
        return transform(
            link.ids,
            lambda i: struct(
                -link.similarity_score, i.alias("i"), index.alias("place")
            ),
        )

    ranking = F.slice(
        sort_array(flatten(transform("found", build_ranking_entries))), 1, limit
    )
    sorted_by_id = sort_array(
        transform(
            ranking,
            lambda entry: struct(entry.i.alias("i"), entry.place.alias("place")),
        )
    )
    partners = transform("found", lambda link: link.dropFields("ids")).alias("partners")
    # Exploding a single-element array stops Spark from re-evaluating the expression at every reference.
    rankings = (
        top_links.groupBy(*source_key)
        .agg(collected_links)
        .select(*source_key, partners, explode(array(sorted_by_id)).alias("cut"))
    )
    rankings = materialize(
        rankings.select(*source_key, "partners", "cut.i", "cut.place")
    )

    match_lists = equi_join(
        as_probes(top_records.drop("rank")), rankings, source_key, null_safe=null_safe
    )
    num_greater_ids = explode(
        array(F.size(F.filter("i", lambda i: i > col("source_id"))))
    )
    tail_slices = {
        "matched_ids": expr("slice(i, -later, later)"),
        "places": expr("slice(place, -later, later)"),
    }
    return (
        match_lists.withColumn("later", num_greater_ids)
        .filter("later > 0")
        .withColumns(tail_slices)
        .drop("i", "place", "later")
    )


def explode_match_lists(
    match_lists: DataFrame, block_by: Sequence[str] = ()
) -> DataFrame:
    """Explode the output of :func:`build_match_lists` into one result row per pair, preserving order."""
    pairs = match_lists.select(
        "*", posexplode("matched_ids").alias("position", "matched_id")
    )
    match = col("partners")[col("places")[col("position")]]
    match_columns = {
        column: match[column] for column in ("matched_string", "similarity_score")
    }
    return _to_result_schema(pairs.withColumns(match_columns), block_by)


def exclude_pairs(match_lists: DataFrame, pairs: DataFrame) -> DataFrame:
    """Remove the given id ``pairs`` from the output of :func:`build_match_lists`, dropping rows left empty."""
    excluded_ids = pairs.groupBy("source_id").agg(
        collect_list("matched_id").alias("known")
    )
    remaining_ids = array_except("matched_ids", ifnull("known", array()))
    match_lists = equi_join(
        match_lists, excluded_ids, ["source_id"], "left"
    ).withColumn("unknown", explode(array(remaining_ids)))
    remaining_matches = F.filter(
        arrays_zip("matched_ids", "places"),
        lambda entry: array_contains("unknown", entry.matched_ids),
    )
    filtered = match_lists.filter("size(unknown) > 0").withColumn(
        "kept", explode(array(remaining_matches))
    )
    other_columns = match_lists.drop(
        "known", "unknown", "matched_ids", "places"
    ).columns
    return filtered.select(*other_columns, "kept.matched_ids", "kept.places")


def as_probes(named_records: DataFrame) -> DataFrame:
    """Rename ``i`` and ``name`` to ``source_id`` and ``source_string`` for the probe side of a match."""
    return named_records.withColumnsRenamed({"i": "source_id", "name": "source_string"})


def rank_candidates(
    links: DataFrame,
    choices: DataFrame,
    limit: int | None,
    block_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` linked records from ``choices`` (name, i) for each source name."""
    links = _links_to_scored_pairs(links)
    candidates = choices.select(*block_by, "name", "i").toDF(
        *block_by, "matched_string", "matched_id"
    )
    if fits_broadcast(candidates):
        # Each link fans out to many rows. Repartition by source name first so they can be ranked without a shuffle.
        links = links.repartition(
            links.sparkSession._jconf.numShufflePartitions(), *block_by, "source_string"
        )
    scored = fan_out(
        links, candidates, [*block_by, "matched_string"], null_safe=bool(block_by)
    )
    return top_k(
        scored,
        [*block_by, "source_string"],
        [desc("similarity_score"), "matched_id"],
        limit,
    )


def find_nearest_names(
    names: DataFrame, k: int, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the top ``k`` other names that meet ``threshold`` for each ``name``, ranked by score, then name.

    A name without matches gets one row with null match columns.
    """
    ranked = top_k(
        symmetrize_pairs(similar_pairs(names, threshold)),
        ["name_a"],
        [desc("score"), "name_b"],
        k,
    )
    matches = ranked.select("name_a", "name_b", "score", "rank").toDF(
        "name", "partner", "score", "match_rank"
    )
    return names.select("name").join(matches, "name", "left")


def filter_matches(scored_pairs: DataFrame, threshold: float = 0) -> DataFrame:
    """Keep pairs that meet ``threshold`` and have ``source_id < matched_id``, excluding self and reversed pairs."""
    return scored_pairs.filter(
        (col("similarity_score") >= threshold) & (col("source_id") < col("matched_id"))
    )


def _links_to_scored_pairs(links: DataFrame) -> DataFrame:
    column_mapping = {
        "name_a": "source_string",
        "name_b": "matched_string",
        "score": "similarity_score",
    }
    return links.withColumnsRenamed(column_mapping)


def _to_result_schema(pairs: DataFrame, block_by: Sequence[str]) -> DataFrame:
    pending = pairs.withColumn("validation_status", lit("pending"))
    return pending.select(
        *[column for column in block_by if column not in RESULT_COLUMNS],
        *RESULT_COLUMNS,
    )


def _estimate_join_cost(num_names: float) -> float:
    return num_names * max(num_names / _LINEAR_COST_MAX_NAMES, 1) ** 0.5


def _should_link_globally(names: DataFrame, block_by: Sequence[str]) -> bool:
    """Return whether linking all names once and filtering by block is cheaper than linking per block.

    A global join shuffles each name once per join key, about one per character. A small block shuffles each name once.
    """
    num_block_names, num_names = names.agg(
        count("*"), approx_count_distinct("name")
    ).first()
    if num_names > _LINEAR_COST_MAX_NAMES or num_block_names <= 2 * num_names:
        return False
    block_stats = names.groupBy(*block_by).agg(
        count("*").alias("_size"), F.sum(length("name") + 1).alias("_keys")
    )
    size = col("_size")
    block_cost = when(
        size <= MAX_TILE_SIZE, size * (1 + size / PAIRS_PER_ROW)
    ).otherwise(col("_keys"))
    num_keys, total_block_cost = block_stats.agg(
        F.sum("_keys"), F.sum(block_cost)
    ).first()
    return (num_keys or 0) * num_names / num_block_names < total_block_cost
