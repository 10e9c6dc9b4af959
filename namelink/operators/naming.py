"""Choose a canonical name for each distinct pair of matched names.

The input is any table with ``source_string`` and ``matched_string``. Pairs are ordered and compared
with exact, null-safe equality, so ``(a, b)`` and ``(b, a)`` are different pairs.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    format_string,
    greatest,
    least,
    length,
    lit,
    min_by,
    size,
    struct,
    when,
)

from namelink.defaults import MODEL_CONCURRENCY
from namelink.functions.text import (
    empty_to_null,
    has_words,
    normalize_name,
    quoted,
    words,
)
from namelink.operators.graph import resolve_chains
from namelink.operators.skew import skew_join
from namelink.session import materialize

NAME_PAIR_KEY = ["source_string", "matched_string"]
PAIR_DETAIL_COLUMNS = ["similarity_score", "source", "new_name"]
REQUEST_FIELDS = [*NAME_PAIR_KEY, "similarity_score", "source", "current_new_name"]

REQUEST_TEMPLATE = """Two entries in a supplier list appear to be one business.
First entry: %s
Second entry: %s
How alike they are: %s
System they came from: %s
Name used so far: %s

Reply with one concise name for this business, and nothing else. Keep the name if the entries are \
near-identical. Otherwise prefer the more general or more common one. Drop needless detail, such \
as a branch or a town, unless it is what identifies the business."""

# Takes one request (REQUEST_FIELDS plus ``request_text``) and returns a suggested name. Runs on executors.
NamingModel = Callable[[Mapping[str, str]], str | None]

_MAX_RETRIES = 3
_INITIAL_BACKOFF_SECONDS = 0.5


def blank_as_null(rows: DataFrame) -> DataFrame:
    """Convert empty strings in the naming columns to null, since CSV cannot distinguish the two."""
    columns = {*NAME_PAIR_KEY, *PAIR_DETAIL_COLUMNS}
    return rows.withColumns(
        {
            column: empty_to_null(column)
            for column, dtype in rows.dtypes
            if column in columns and dtype == "string"
        }
    )


def deduplicate_pairs(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one row per pair with its ``row_count`` and its first row's ``order_by`` and ``PAIR_DETAIL_COLUMNS``.

    Rows where both names are null are dropped.
    """
    order_by = list(map(quoted, order_by))
    value_columns = dict.fromkeys(
        order_by
        + [quoted(column) for column in PAIR_DETAIL_COLUMNS if column in rows.columns]
    )
    return (
        rows.filter(coalesce(*NAME_PAIR_KEY).isNotNull())
        .groupBy(*NAME_PAIR_KEY)
        .agg(
            min_by(struct(*value_columns), struct(*order_by)).alias("first"),
            F.count("*").alias("row_count"),
        )
        .select(*NAME_PAIR_KEY, "first.*", "row_count")
    )


def with_request(pairs: DataFrame) -> DataFrame:
    """Add a ``request`` struct with the model's ``REQUEST_FIELDS`` and the rendered prompt, ``request_text``.

    Null values and missing columns fall back to defaults.
    """

    def get_string_column(column: str) -> Column:
        return (col(column) if column in pairs.columns else lit(None)).cast("string")

    values = [
        coalesce("source_string", "matched_string"),
        coalesce("matched_string", "source_string"),
        coalesce(get_string_column("similarity_score"), lit("1.0")),
        coalesce(get_string_column("source"), lit("unknown")),
        coalesce(get_string_column("new_name"), "source_string", "matched_string"),
    ]
    fields = [value.alias(field) for value, field in zip(values, REQUEST_FIELDS)]
    request_text = format_string(REQUEST_TEMPLATE, *values).alias("request_text")
    return pairs.withColumn("request", struct(*fields, request_text))


def suggest_by_rule(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Suggest the preferred name of each pair, using name frequencies from ``rows``."""
    return with_rule_suggestion(pairs.select(*NAME_PAIR_KEY), rows)


def with_rule_suggestion(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``suggested_new_name`` as in :func:`suggest_by_rule`, keeping all columns of ``pairs``."""
    preferred = least("source_preference", "matched_preference")["name"].alias(
        "suggested_new_name"
    )
    return with_preferences(pairs, rows).select(*map(quoted, pairs.columns), preferred)


def suggest_by_model(
    pairs: DataFrame, model: NamingModel, concurrency: int = MODEL_CONCURRENCY
) -> DataFrame:
    """Call ``model`` once per pair, with at most ``concurrency`` requests in flight across the job.

    Responses are materialized so that downstream actions do not call the model again. A request
    that exhausts its retries fails the job.
    """
    num_cores = pairs.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        count for count in range(1, num_cores + 1) if concurrency % count == 0
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(concurrency // num_tasks) as pool:
            for batch in batches:
                names = pool.map(
                    lambda request: _call_with_retries(model, request),
                    batch["request"].to_pylist(),
                )
                yield batch.select(NAME_PAIR_KEY).append_column(
                    "suggested_new_name", pa.array(names, pa.string())
                )

    requests = (
        with_request(pairs)
        .select(*NAME_PAIR_KEY, "request")
        .repartition(num_tasks, *NAME_PAIR_KEY)
    )
    return materialize(
        requests.mapInArrow(
            predict_batches,
            "source_string string, matched_string string, suggested_new_name string",
        )
    )


def attach_suggestions(rows: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Join ``suggested_new_name`` onto every row by its name pair."""
    lookup = suggestions.select(*NAME_PAIR_KEY, "suggested_new_name")
    return skew_join(
        rows.drop("suggested_new_name"), lookup, NAME_PAIR_KEY, null_safe=True
    )


def attach_rule_suggestions(rows: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Apply :func:`attach_suggestions` for the rule. Rows with equal names have one candidate and skip the join."""
    is_equal = col("source_string").eqNullSafe(col("matched_string"))
    source_name = col("source_string")
    exact_matches = rows.filter(is_equal).withColumn(
        "suggested_new_name", when(has_words(source_name), source_name)
    )
    return attach_suggestions(rows.filter(~is_equal), suggestions).unionByName(
        exact_matches
    )


def with_preferences(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the ``source_preference`` and ``matched_preference`` sort keys, where the lower key is the preferred name.

    Names are ordered by fewest words, most occurrences in ``rows``, shortest length, and then
    lexicographically. A name without words has a null key.
    """
    names = rows.select(explode(array(*NAME_PAIR_KEY)).alias("name")).filter(
        has_words("name")
    )
    preference = struct(
        size(words("name")).alias("words"),
        (-col("count")).alias("rarity"),
        length("name").alias("length"),
        "name",
    )
    preferences = materialize(
        names.groupBy("name").count().select("name", preference.alias("key"))
    )
    for side in ("source", "matched"):
        pairs = skew_join(
            pairs,
            preferences.toDF(f"{side}_string", f"{side}_preference"),
            f"{side}_string",
        )
    return pairs


def build_rename_map(rows: DataFrame) -> DataFrame:
    """Map each name that is outranked in some pair to its best ``next_name`` and its transitive ``final_name``."""
    differing_pairs = (
        rows.filter(col("source_string") != col("matched_string"))
        .select(*NAME_PAIR_KEY)
        .distinct()
    )
    sort_keys = ["source_preference", "matched_preference"]
    direct_renames = materialize(
        with_preferences(differing_pairs, rows)
        .dropna(subset=sort_keys)
        .select(
            greatest(*sort_keys)["name"].alias("name"),
            least(*sort_keys).alias("winner"),
        )
        .distinct()
        .groupBy("name")
        .agg(
            F.min("winner")["name"].alias("next_name"),
            F.count("*").alias("alternatives"),
        )
    )
    final_names = resolve_chains(
        direct_renames.select("name", "next_name").toDF("src", "dst")
    ).toDF("name", "final_name", "hops")
    return direct_renames.join(final_names, "name").select(
        "name", "next_name", "final_name", "hops", "alternatives"
    )


def strip_terms(names: DataFrame, terms: DataFrame) -> DataFrame:
    """Remove the listed ``term`` words from each distinct ``name``, adding ``short_name`` and a ``dropped`` count.

    A name that consists only of listed words keeps them all.
    """
    stop_words = terms.select(
        normalize_name("term").alias("word"), lit(True).alias("is_detail")
    ).distinct()
    flagged = skew_join(
        names.select("*", explode_outer(words("name")).alias("word")),
        stop_words,
        "word",
    )
    stop_word = when(col("is_detail"), col("word"))
    with_stop_words = flagged.groupBy(*names.columns).agg(
        collect_set(stop_word).alias("details")
    )
    remaining_words = F.filter(
        words("name"), lambda word: ~array_contains("details", word)
    )
    output_words = when(size(remaining_words) > 0, remaining_words).otherwise(
        words("name")
    )
    return with_stop_words.select(
        *names.columns,
        array_join(output_words, " ").alias("short_name"),
        (size(words("name")) - size(output_words)).alias("dropped"),
    )


def _call_with_retries(model: NamingModel, request: Mapping[str, str]) -> str | None:
    """Return the model's trimmed response, retrying network errors with exponential backoff."""
    for attempt in range(_MAX_RETRIES):
        try:
            return _normalize_response(model(request))
        except OSError:
            time.sleep(_INITIAL_BACKOFF_SECONDS * 2**attempt)
    return _normalize_response(model(request))


def _normalize_response(response: str | None) -> str | None:
    return (response or "").strip() or None
