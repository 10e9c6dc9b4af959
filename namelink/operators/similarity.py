"""Similarity join over distinct names, which underlies all matching.

Inputs have one row per non-null ``name`` (and block). They are scanned several times, so materialize
any that are expensive to compute. Their other columns are returned with the suffixes ``_a`` and ``_b``,
so callers can pass counts or ids through without another join.

The join has full recall, unless a caller trades that for speed with custom ``keys`` or a higher ``key_threshold``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.defaults import THRESHOLD
from namelink.functions.scores import weighted_score
from namelink.functions.text import quoted
from namelink.operators.candidates import (
    INDEX_COLUMNS,
    generate_candidate_pairs,
    name_id,
)


def similar_pairs(
    names: DataFrame,
    threshold: float = THRESHOLD,
    block_by: Sequence[str] = (),
    keys: Column | None = None,
) -> DataFrame:
    """Every pair of different names in one block with ``score >= threshold``; ``name_a < name_b``."""
    candidates = generate_candidate_pairs(names, None, threshold, block_by, keys)
    # On a hash collision, the join returns the two names in both orders plus self-pairs. Keep only one row.
    pairs = _join_source_rows(candidates, names, names, block_by).filter(
        "name_a < name_b OR _id_a <> _id_b"
    )
    columns = pairs.drop("_id_a", "_id_b", "bound").columns
    ordered_exprs = [
        f"IF(name_a < name_b, {col}, {other}) AS {col}"
        for col, other in _mirrored_columns(columns)
    ]
    return filter_by_similarity(pairs.selectExpr(*ordered_exprs), threshold)


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float = THRESHOLD,
    block_by: Sequence[str] = (),
    key_threshold: float | None = None,
) -> DataFrame:
    """Join ``left`` (``name_a``) to ``right`` (``name_b``) on ``score >= threshold``, including identical names."""
    return filter_by_similarity(
        similarity_join_candidates(
            left, right, threshold, block_by, key_threshold
        ).drop("bound"),
        threshold,
    )


def similarity_join_candidates(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    block_by: Sequence[str] = (),
    key_threshold: float | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Return the candidate pairs for :func:`similarity_join`, each with an upper ``bound`` on its score."""
    candidates = generate_candidate_pairs(
        left, right, threshold, block_by, key_threshold=key_threshold, slices=slices
    )
    return _join_source_rows(candidates, left, right, block_by).drop("_id_a", "_id_b")


def filter_by_similarity(pairs: DataFrame, threshold: float) -> DataFrame:
    """Add the similarity ``score`` of ``name_a`` and ``name_b``, and keep pairs with ``score >= threshold``."""
    return pairs.withColumn(
        "score", weighted_score("name_a", "name_b", threshold)
    ).filter(F.col("score") >= threshold)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair both as is and with its ``_a`` and ``_b`` columns swapped, in a single pass."""
    columns = _mirrored_columns(pairs.columns)
    original_fields = ", ".join(col for col, _ in columns)
    swapped_fields = ", ".join(f"{other} AS {col}" for col, other in columns)
    return pairs.selectExpr(
        f"inline(array(struct({original_fields}), struct({swapped_fields})))"
    )


def _mirrored_columns(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Pair each quoted column name with its ``_a``/``_b`` counterpart, or with itself if it has none."""
    prefixes = [
        name[:-1]
        for name in columns
        if name.endswith("_a") and f"{name[:-1]}b" in columns
    ]
    counterparts = {
        prefix + side: prefix + other_side
        for prefix in prefixes
        for side, other_side in ("ab", "ba")
    }
    return [(quoted(name), quoted(counterparts.get(name, name))) for name in columns]


def _join_source_rows(
    candidates: DataFrame, left: DataFrame, right: DataFrame, block_by: Sequence[str]
) -> DataFrame:
    """Join candidate id pairs back to their source rows, keeping the ids as ``_id_a`` and ``_id_b``."""
    pairs = candidates.toDF("_id_a", "_id_b", "bound")
    for side, names in (("a", left), ("b", right)):
        side_df = names.drop(*INDEX_COLUMNS).withColumn("_id", name_id(block_by))
        pairs = pairs.join(
            side_df.toDF(*[f"{column}_{side}" for column in side_df.columns]),
            f"_id_{side}",
        )
    for column in block_by:
        same_block_pairs = pairs.filter(
            F.col(f"{column}_a").eqNullSafe(F.col(f"{column}_b"))
        )
        pairs = same_block_pairs.withColumnRenamed(f"{column}_a", column).drop(
            f"{column}_b"
        )
    return pairs
