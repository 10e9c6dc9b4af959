"""A toxicity classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al., NeurIPS 2017).

No text is assumed to be clean. Unlabelled data is a mixture of both classes, so the negative-class risk is
estimated as its loss against the clean label, minus the prior-weighted loss of the positives against that label.
When this estimate falls below zero, training takes a gradient ascent step on it, which prevents overfitting.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, ln, when, xxhash64

from namelink.functions.runs import sizes_to_offsets
from namelink.llm.arrays import find_sorted, count_values
from namelink.llm.documents import map_texts, text_slices, sanitize_text
from namelink.llm.words import TokenizedTexts
from namelink.operators.skew import skew_join
from namelink.session import materialize, repartition_by_size, temporary_tables

logger = logging.getLogger(__name__)

THRESHOLD = 0.7

# Word prefixes of these lengths are features alongside whole words, to cover inflected and compound forms.
_STEM_LENGTHS = range(3, 8)
# Counts are scaled down in texts longer than this, and capped, so that neither length nor a single word dominates.
_REFERENCE_WORD_COUNT = 300
_MAX_FEATURE_VALUE = 3.0
# The models used for prior estimation only rank texts, which is insensitive to their own prior and to full convergence.
_RANKING_PRIOR, _RANKING_STEPS = 0.1, 150
# A higher estimate more likely means that the model cannot separate the classes than that most text is toxic.
_MAX_PRIOR_ESTIMATE = 0.5

# COO format: the row indices, column indices and values of the non-zero entries.
SparseMatrix = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits, feature selection settings and optimizer hyperparameters."""

    max_positives: int = 4_000
    max_unlabelled: int = 20_000
    max_features: int = 1_024
    min_evidence: float = 5.0
    steps: int = 600
    learning_rate: float = 0.1
    penalty: float = 3e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over sorted feature hashes. Weights are non-negative, so benign words cannot offset toxic ones."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = _build_feature_matrix(texts, self.features)
        return _sigmoid(
            self.bias + np.bincount(rows, values * self.weights[columns], len(texts))
        )


def train_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    prior: float | None = None,
) -> ToxicityModel:
    """Train with the documents marked toxic in ``labels`` (``doc_id, toxic``) as positives and all ``docs`` as unlabelled.

    Clean labels are neither required nor used. Null labels and null ids are ignored, and conflicting labels
    resolve to toxic. See :func:`train` for ``prior``.
    """
    _validate_prior(prior)
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic") == 1).alias("confirmed")
    )
    with temporary_tables(docs.sparkSession):
        doc_hashes = materialize(docs.select("doc_id", _text_hash()))
        text_labels = materialize(
            skew_join(doc_hashes, doc_labels, "doc_id")
            .groupBy("text_hash")
            .agg(F.max("confirmed").alias("confirmed"))
        )
        positives = _sample_by_hash(
            docs, text_labels.filter("confirmed"), config.max_positives
        )
        return _fit(
            positives,
            _sample_by_hash(docs, text_labels, config.max_unlabelled),
            prior,
            config,
        )


def train(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on toxic and unlabelled texts, where ``prior`` is the fraction of unlabelled texts that are toxic.

    Each input is deduplicated and sampled by text hash, so duplicates count once and sampling is deterministic.
    If no prior is given, :func:`estimate_prior` is used. If that fails, or either input is empty, the model
    scores every text 0. A prior of 1 raises ``ValueError``, since it would classify every text as toxic.
    """
    _validate_prior(prior)
    inputs = (positives, config.max_positives), (unlabelled, config.max_unlabelled)
    samples = [
        _sample_by_hash(docs, docs.select(_text_hash()).distinct(), size)
        for docs, size in inputs
    ]
    with temporary_tables(positives.sparkSession):
        return _fit(*samples, prior, config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1. Null or empty texts get the model's lowest score."""
    return docs.withColumn("toxicity", map_texts(model.scores, "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the documents that score below ``threshold``."""
    return docs.filter(map_texts(model.scores, "double") < threshold)


def pu_risk(
    matrix: SparseMatrix, parameters: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk of ``parameters`` (weights, then bias) under logistic loss, and a gradient.

    This is the gradient of the risk, unless the negative-class risk is below zero, in which case descending it
    moves that term back towards zero. Rows of ``matrix`` where ``is_positive`` is false are unlabelled.
    """
    rows, columns, values = matrix
    pos_weights = is_positive * prior / is_positive.sum()
    neg_weights = ~is_positive / (~is_positive).sum() - pos_weights
    logits = parameters[-1] + np.bincount(
        rows, values * parameters[columns], len(is_positive)
    )
    losses = np.logaddexp(0, logits)
    probs = np.exp(logits - losses)
    neg_risk = np.sum(neg_weights * losses)
    logit_grads = (
        pos_weights * (probs - 1) + neg_weights * probs
        if neg_risk >= 0
        else -neg_weights * probs
    )
    gradient = np.append(
        np.bincount(columns, values * logit_grads[rows], len(parameters) - 1),
        logit_grads.sum(),
    )
    return np.sum(pos_weights * (losses - logits)) + max(neg_risk, 0), gradient


def estimate_prior(
    matrix: SparseMatrix,
    n_features: int,
    is_positive: np.ndarray,
    config: TrainingConfig,
) -> float:
    """Estimate the toxic fraction of the unlabelled rows (Elkan and Noto, KDD 2008), or return 0 if inconclusive.

    Almost no clean text reaches the median score of the positives, so the prior is the fraction of unlabelled rows
    that reach it divided by the fraction of positives that do. Scores come from two-fold cross-validation: each
    fold is scored by a model trained on the other.
    """
    (rows, columns, values), is_high_score = matrix, np.zeros(len(is_positive), bool)
    first_fold = np.arange(len(is_positive)) < len(is_positive) / 2
    ranking_config = replace(config, steps=_RANKING_STEPS)
    for is_train in (first_fold, ~first_fold):
        if (
            len(np.unique(is_positive[is_train])) < 2
            or not is_positive[~is_train].any()
        ):
            return 0.0
        entry_mask = is_train[rows]
        train_matrix = (
            (is_train.cumsum() - 1)[rows[entry_mask]],
            columns[entry_mask],
            values[entry_mask],
        )
        weights, _ = minimize_pu_risk(
            train_matrix,
            n_features,
            is_positive[is_train],
            _RANKING_PRIOR,
            ranking_config,
        )
        scores = np.bincount(rows, values * weights[columns], len(is_positive))
        is_high_score |= (
            ~is_train
            & (scores > 0)
            & (scores >= np.median(scores[is_positive & ~is_train]))
        )
    estimate = (
        is_high_score[~is_positive].mean() / is_high_score[is_positive].mean()
        if is_high_score[is_positive].any()
        else 0.0
    )
    return estimate if estimate <= _MAX_PRIOR_ESTIMATE else 0.0


def minimize_pu_risk(
    matrix: SparseMatrix,
    n_features: int,
    is_positive: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimize :func:`pu_risk` with Adam and return the weights and bias."""
    parameters, mean, variance = np.zeros((3, n_features + 1))
    weights = parameters[:-1]
    for step in range(1, config.steps + 1):
        _, gradient = pu_risk(matrix, parameters, is_positive, prior)
        gradient[:-1] += config.penalty * prior
        mean += 0.1 * (gradient - mean)
        variance += 0.01 * (gradient**2 - variance)
        parameters -= (
            config.learning_rate
            * mean
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


def _validate_prior(prior: float | None) -> None:
    if prior is not None and not 0 <= prior < 1:
        raise ValueError(f"the prior must be at least 0 and below 1, not {prior}")


def _fit(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float | None,
    config: TrainingConfig,
) -> ToxicityModel:
    combined = positives.withColumn("positive", lit(True)).union(
        unlabelled.withColumn("positive", lit(False))
    )
    sample = materialize(combined)
    sizes = sample.agg(count_if("positive"), count_if(~col("positive"))).first()
    noop_model = ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
    if prior == 0 or not all(sizes):
        return noop_model
    sample = repartition_by_size(sample, "text", bytes_per_task=4 << 20)
    features = _select_features(sample, sizes[0] / sum(sizes), config)

    def vectorize(texts: pa.Array) -> pa.Array:
        rows, columns, values = _build_feature_matrix(texts, features)
        entries = pa.StructArray.from_arrays(
            [columns, values.astype(np.float32)], ["column", "value"]
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(rows, minlength=len(texts))), entries
        )

    # Safe to collect: each sampled text has at most ``max_features`` entries, regardless of its length.
    vectors = sample.select(
        "positive",
        map_texts(vectorize, "array<struct<column:int,value:float>>"),
        _text_hash(),
    )
    is_positive, entries, _ = (
        vectors.toArrow()
        .sort_by([("text_hash", "ascending"), ("positive", "ascending")])
        .columns
    )
    matrix = tuple(
        array.to_numpy()
        for array in [
            pc.list_parent_indices(entries),
            *pc.list_flatten(entries).flatten(),
        ]
    )
    training_data = matrix, len(features), is_positive.to_numpy()
    if not (prior := prior or estimate_prior(*training_data, config)):
        logger.warning(
            "%d toxic texts do not tell how common such text is; without a prior, none is flagged",
            sizes[0],
        )
        return noop_model
    logger.info(
        "training on %d toxic and %d unlabelled texts, with a prior of %.3f",
        *sizes,
        prior,
    )
    return ToxicityModel(features, *minimize_pu_risk(*training_data, prior, config))


def _select_features(
    sample: DataFrame, positive_fraction: float, config: TrainingConfig
) -> np.ndarray:
    """Select the features most over-represented in toxic texts relative to unlabelled ones, using a G-test."""
    sums = sample.mapInArrow(
        _sum_features, "feature long, in_toxic double, in_unlabelled double"
    ).groupBy("feature")
    sums = sums.agg(
        F.sum("in_toxic").alias("in_toxic"),
        F.sum("in_unlabelled").alias("in_unlabelled"),
    )
    total = col("in_toxic") + col("in_unlabelled")

    def g_term(column: str, fraction: float) -> Column:
        return when(
            col(column) > 0, col(column) * ln(col(column) / (total * fraction))
        ).otherwise(0.0)

    g_statistic = F.round(
        2
        * (
            g_term("in_toxic", positive_fraction)
            + g_term("in_unlabelled", 1 - positive_fraction)
        ),
        6,
    )
    significant = sums.filter(
        (col("in_toxic") > total * positive_fraction)
        & (g_statistic >= config.min_evidence)
    )
    top_features = significant.orderBy(g_statistic.desc(), "feature").limit(
        config.max_features
    )
    return np.sort(top_features.select("feature").toArrow()[0].to_numpy())


def _sum_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            words = TokenizedTexts(batch["text"][row_slice])
            rows, hashes = _extract_feature_hashes(words)
            features, columns = np.unique(hashes, return_inverse=True)
            rows, columns, values = _normalize_counts(
                words, rows, columns, len(features)
            )
            is_toxic = batch["positive"][row_slice].to_numpy(zero_copy_only=False)[rows]
            sums = [
                np.bincount(columns, values * mask).astype(float)
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [features, *sums], ["feature", "in_toxic", "in_unlabelled"]
            )


def _extract_feature_hashes(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and every stem."""
    rows, hashes = [words.text], [~words.hashes]
    for length in _STEM_LENGTHS:
        long_enough = words.ends - words.starts >= length
        rows.append(words.text[long_enough])
        hashes.append(
            words.characters.between(
                words.starts[long_enough], words.starts[long_enough] + length
            )
        )
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseMatrix:
    words = TokenizedTexts(texts)
    rows, hashes = _extract_feature_hashes(words)
    found, columns = find_sorted(features, hashes)
    return _normalize_counts(words, rows[found], columns, len(features))


def _normalize_counts(
    words: TokenizedTexts, rows: np.ndarray, columns: np.ndarray, n_features: int
) -> SparseMatrix:
    flat_indices, counts = count_values(rows * n_features + columns)
    rows, columns = np.divmod(flat_indices, n_features)
    return (
        rows,
        columns,
        np.minimum(
            counts / (1 + np.diff(words.bounds)[rows] / _REFERENCE_WORD_COUNT),
            _MAX_FEATURE_VALUE,
        ),
    )


def _sample_by_hash(docs: DataFrame, text_hashes: DataFrame, size: int) -> DataFrame:
    """Return the deduplicated texts for the ``size`` lowest of the distinct ``text_hash`` values in ``text_hashes``."""
    sampled = broadcast(
        text_hashes.select("text_hash").orderBy("text_hash").limit(size)
    )
    return (
        docs.select(sanitize_text().alias("text"), _text_hash())
        .join(sampled, "text_hash")
        .select("text")
        .distinct()
    )


def _text_hash() -> Column:
    return xxhash64(sanitize_text()).alias("text_hash")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
