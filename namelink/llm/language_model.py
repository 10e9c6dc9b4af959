"""Perplexity scoring with a hierarchical Pitman-Yor bigram model trained on all the training text.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow it.
These restaurants share one parent, the *root*, which has one customer for each of their tables.
The root's base distribution is uniform over the known words plus one unknown word. The end token of a text
also serves as the context of a first word.

Bigrams are sharded by both context and word, so no single task has to process a whole restaurant. Each Gibbs
sweep resamples the seating of all contexts given the root's latest seating, then the root's given theirs.
"""

import functools
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from namelink.functions.runs import sizes_to_offsets
from namelink.llm.arrays import factorize, count_values
from namelink.llm.keyed_random import derive_keys
from namelink.llm.parcels import (
    MESSAGE_SCHEMA,
    partition_rows,
    lookup_values,
    pack,
    read_responses,
    emit_messages,
    sum_by_key,
    unpack,
)
from namelink.llm.pitman_yor import PitmanYor
from namelink.llm.word_ids import EncodedCorpus, encode_corpus, decode_block_column
from namelink.session import materialize, drop_scratch_tables, task_count

# Additive smoothing for the unigram baseline, applied to every known word and to the unknown word.
BASELINE_SMOOTHING = 0.1

_TABLE_WEIGHT_UNIT = 2.0**-12
_CONTEXT_TABLES, _CONTEXT_APPETITES, _ROOT_TABLES, _ROOT_APPETITE = range(4)
# Bigram row layout: context, word, customers, and extra tables (beyond the first) summed over the samples so far.
_PAIR_WIDTH = 4
# Word count row layout: word id, customers and tables as a context, and customers in the root.
_COUNT_WIDTH = 4
# Resampling the root appends the word's tables in the root and the new-table weight of its own restaurant.
_WORD_WIDTH = 6
_SCORES_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, baseline_score double, score double"


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs sampler settings: the priors, the number of burn-in sweeps, the number of samples to average and the shard size.

    Table counts for dishes with more than ``exact_customers`` use a close approximation. ``None`` samples them all
    exactly, at a cost quadratic in the most frequent word's count. The shard size does not affect the results.
    """

    contexts: PitmanYor = PitmanYor(discount=0.8, strength=50.0)
    root: PitmanYor = PitmanYor(discount=0.7, strength=1.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    exact_customers: int | None = 256
    tokens_per_shard: int = 1_200_000


@dataclass(frozen=True)
class RootState:
    """Customer and table totals for one sample of the root restaurant, over a vocabulary of ``types`` known words."""

    prior: PitmanYor
    types: int
    customers: int
    tables: int

    def probabilities(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the predictive probabilities of words with the given customer and table counts."""
        backoff_prob = self.prior.parent_share(self.tables, self.customers) / (
            self.types + 1
        )
        return self.prior.own_share(customers, tables, self.customers) + backoff_prob


@dataclass(frozen=True)
class LanguageModel:
    """The sampled seatings, stored as DataFrames of packed rows. Each row of ``words`` has three counts per sample."""

    vocabulary: DataFrame
    pairs: DataFrame
    words: DataFrame
    roots: tuple[RootState, ...]
    contexts: PitmanYor
    shards: int
    tokens: int


def score_documents(
    docs: DataFrame,
    training: Column | bool = True,
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Fit a model on the ``training`` documents and :func:`score` all documents. Other input columns are dropped."""
    corpus = encode_corpus(docs, training)
    return score(fit(corpus, config), corpus)


def fit(
    corpus: EncodedCorpus, config: SamplingConfig = SamplingConfig()
) -> LanguageModel:
    """Count the bigrams in the training documents and run the Gibbs sampler. Random draws are keyed by dish."""
    if config.samples < 1 or config.burn_in < 0:
        raise ValueError(
            "at least one seating must be sampled, after no negative number of sweeps"
        )
    num_tokens, vocab_size = corpus.vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    # Shards exchange messages all-to-all, so use only as many as the token count and the cores require.
    sampler = _Sampler(
        config,
        task_count(corpus.blocks.sparkSession, num_tokens, config.tokens_per_shard),
    )

    counts = emit_messages(corpus.blocks, sampler.count_pairs).groupBy("shard")
    bigrams = materialize(
        counts.applyInArrow(
            _merge_bigram_counts, "shard long, repeated boolean, rows binary"
        )
    )
    first_tables = materialize(
        emit_messages(bigrams, sampler.first_tables)
        .groupBy("shard")
        .applyInArrow(_merge_word_counts, MESSAGE_SCHEMA)
    )
    words, root = _resample_root(
        sampler,
        first_tables,
        RootState(config.root, vocab_size, vocab_size, vocab_size),
        0,
    )

    # A dish with one customer always has exactly one table, so only repeated bigrams need resampling.
    seating = materialize(bigrams.filter("repeated").select("shard", "rows"))
    requests = materialize(emit_messages(seating, sampler.request_words))
    samples = []
    for sweep in range(1, config.burn_in + config.samples + 1):
        stale_dfs = [seating] if samples else [seating, words]
        seating = _resample_contexts(
            sampler,
            seating,
            lookup_values(requests, words, 1, _WORD_WIDTH - 1),
            root,
            sweep,
        )
        words, root = _resample_root(
            sampler,
            first_tables.union(emit_messages(seating, sampler.further_tables)),
            root,
            sweep,
        )
        drop_scratch_tables(*stale_dfs)
        if sweep > config.burn_in:
            samples.append((words, root))

    sample_dfs, roots = zip(*samples)
    words = materialize(
        functools.reduce(DataFrame.union, sample_dfs)
        .groupBy("shard")
        .applyInArrow(_stack_samples, MESSAGE_SCHEMA)
    )
    drop_scratch_tables(first_tables, requests, *sample_dfs)
    bigrams = (
        bigrams.filter(~col("repeated"))
        .select("shard", "rows")
        .union(seating.select("shard", "rows"))
    )
    return LanguageModel(
        corpus.vocabulary,
        bigrams,
        words,
        roots,
        config.contexts,
        sampler.shards,
        num_tokens,
    )


def score(model: LanguageModel, corpus: EncodedCorpus) -> DataFrame:
    """Compute the ``score`` of each document. The corpus must be encoded with the model's vocabulary.

    The score is the sum of the log10 token probabilities, with each probability averaged over the sampled seatings.
    The output also has ``doc_id``, ``training``, ``n_tokens``, ``n_known``, the ``baseline_score`` of a smoothed
    unigram model, ``perplexity`` and the model's ``train_tokens``. A null or empty text counts as one end
    token. A model trained on no text has only the unknown word, so it gives every text a score of 0.
    """
    scorer = _Scorer(model.contexts, model.roots, model.shards, model.tokens)
    bigram_responses = materialize(
        lookup_values(
            emit_messages(corpus.blocks, scorer.request_pairs),
            model.pairs,
            2,
            _PAIR_WIDTH - 2,
        )
    )
    block_word_ids = corpus.blocks.select("block", "ids")
    word_responses = materialize(
        lookup_values(
            emit_messages(block_word_ids, scorer.request_words),
            model.words,
            1,
            scorer.word_width,
        )
    )
    responses = bigram_responses.withColumn("of_pairs", lit(True)).union(
        word_responses.withColumn("of_pairs", lit(False))
    )
    cogrouped = corpus.blocks.groupBy("block").cogroup(responses.groupBy("shard"))
    scores = cogrouped.applyInArrow(
        lambda block, block_responses: scorer.score(block, block_responses),
        _SCORES_SCHEMA,
    )
    perplexity = F.pow(10, -col("score") / col("n_tokens"))
    return scores.withColumns(
        {"perplexity": perplexity, "train_tokens": lit(model.tokens).cast("long")}
    )


@dataclass(frozen=True)
class _Sampler:
    """Executor-side logic for bigram counting and Gibbs sampling."""

    sampling: SamplingConfig
    shards: int

    def count_pairs(self, block: pa.RecordBatch) -> pa.RecordBatch:
        documents, (words, _, codes) = block["documents"][0].values, _encode_bigrams(
            block
        )
        _, training, lengths = (
            field.to_numpy(zero_copy_only=False) for field in documents.flatten()
        )
        return partition_rows(
            _build_bigram_rows(
                words, *count_values(codes[np.repeat(training, lengths)])
            ),
            2,
            self.shards,
        )

    def first_tables(self, bigrams: pa.RecordBatch) -> pa.RecordBatch:
        contexts, words, customers, _ = unpack(bigrams["rows"], _PAIR_WIDTH).T
        return self._count_by_word(contexts, words, customers, np.ones_like(customers))

    def further_tables(self, seating: pa.RecordBatch) -> pa.RecordBatch:
        extra_tables = unpack(seating["further_tables"], 1)[:, 0]
        contexts, words, _, _ = unpack(seating["rows"], _PAIR_WIDTH)[extra_tables > 0].T
        return self._count_by_word(
            contexts, words, np.zeros_like(words), extra_tables[extra_tables > 0]
        )

    def request_words(self, seating: pa.RecordBatch) -> pa.RecordBatch:
        words, _ = factorize(unpack(seating["rows"], _PAIR_WIDTH)[:, :2])
        return partition_rows(
            words[:, None], 1, self.shards, seating["shard"][0].as_py()
        )

    def reseat_contexts(
        self, shard: pa.Table, responses: pa.Table, root: RootState, sweep: int
    ) -> pa.Table:
        bigrams = unpack(shard["rows"], _PAIR_WIDTH)
        words, word_indices = factorize(bigrams[:, :2])
        *_, customers, tables, table_weights = read_responses(
            words[:, None], responses, self.shards, _WORD_WIDTH - 1
        ).T
        dish_weights = (
            table_weights[word_indices[:, 0]]
            * _TABLE_WEIGHT_UNIT
            * root.probabilities(customers, tables)[word_indices[:, 1]]
        )
        keys = self._keys(sweep, _CONTEXT_TABLES, bigrams[:, 0], bigrams[:, 1])
        extra_tables = (
            self.sampling.contexts.draw_tables(
                bigrams[:, 2], dish_weights, keys, self.sampling.exact_customers
            )
            - 1
        )
        bigrams[:, 3] += extra_tables * (sweep > self.sampling.burn_in)
        return pa.table(
            {
                "shard": shard["shard"],
                "rows": pack(bigrams),
                "further_tables": pack(extra_tables[:, None]),
            }
        )

    def reseat_root(self, shard: pa.Table, root: RootState, sweep: int) -> pa.Table:
        # The key does not depend on the shard, so every shard draws the same new-table weight for the root.
        (root_weight,) = root.prior.draw_appetites(
            np.array([root.tables]), self._keys(sweep, _ROOT_APPETITE)
        )
        word_counts = sum_by_key(unpack(shard["rows"], _COUNT_WIDTH), 1)
        ids, _, context_tables, customers = word_counts.T
        dish_weights = np.full(len(word_counts), root_weight / (root.types + 1))
        keys = self._keys(sweep, _ROOT_TABLES, ids)
        tables = root.prior.draw_tables(
            customers, dish_weights, keys, self.sampling.exact_customers
        )
        table_weights = self.sampling.contexts.draw_appetites(
            context_tables, self._keys(sweep, _CONTEXT_APPETITES, ids)
        )
        rows = pack(
            np.column_stack(
                [
                    word_counts,
                    tables,
                    np.ceil(table_weights / _TABLE_WEIGHT_UNIT).astype(np.int64),
                ]
            )
        )
        totals = {"customers": [customers.sum()], "tables": [tables.sum()]}
        return pa.table(
            {"shard": shard["shard"][:1], "sweep": [sweep], "rows": rows} | totals
        )

    def _count_by_word(
        self,
        contexts: np.ndarray,
        words: np.ndarray,
        customers: np.ndarray,
        tables: np.ndarray,
    ) -> pa.RecordBatch:
        ids, (context_idx, word_idx) = factorize(np.stack([contexts, words]))
        sums = [
            np.bincount(*args, len(ids))
            for args in [
                (context_idx, customers),
                (context_idx, tables),
                (word_idx, tables),
            ]
        ]
        return partition_rows(
            np.column_stack([ids, *np.array(sums, np.int64)]), 1, self.shards
        )

    def _keys(self, sweep: int, stream_id: int, *ids: np.ndarray) -> np.ndarray:
        return derive_keys(
            np.zeros(1, np.uint64), self.sampling.seed, sweep, stream_id, *ids
        )


@dataclass(frozen=True)
class _Scorer:
    """Requests the counts for a block's distinct words and bigrams, then scores its tokens from the responses."""

    contexts: PitmanYor
    roots: tuple[RootState, ...]
    shards: int
    tokens: int

    @property
    def word_width(self) -> int:
        return 1 + 3 * len(self.roots)

    def request_words(self, block: pa.RecordBatch) -> pa.RecordBatch:
        return partition_rows(
            decode_block_column(block, "ids")[:, None],
            1,
            self.shards,
            block["block"][0].as_py(),
        )

    def request_pairs(self, block: pa.RecordBatch) -> pa.RecordBatch:
        words, _, codes = _encode_bigrams(block)
        return partition_rows(
            _build_bigram_rows(words, count_values(codes)[0]),
            2,
            self.shards,
            block["block"][0].as_py(),
        )

    def score(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        documents, (words, tokens, codes) = block["documents"][
            0
        ].values, _encode_bigrams(block)
        codes, bigram_idx = factorize(codes)
        context_idx, word_idx = _decode_bigram_indices(words, codes)
        is_bigram = responses["of_pairs"].to_numpy()
        customers, extra_tables = read_responses(
            _build_bigram_rows(words, codes),
            responses.filter(is_bigram),
            self.shards,
            2,
        ).T
        word_stats = read_responses(
            words[:, None], responses.filter(~is_bigram), self.shards, self.word_width
        )
        counts, *seatings = word_stats.T.copy()

        # This term is linear in the table counts, so averaging over the samples only requires their sum.
        probs = self.contexts.own_share(
            customers,
            (customers > 0) + extra_tables / len(self.roots),
            counts[context_idx],
        )
        for root, (tables, *root_counts) in zip(
            self.roots, itertools.batched(seatings, 3)
        ):
            backoff_weights = self.contexts.parent_share(tables, counts) / len(
                self.roots
            )
            probs += (
                backoff_weights[context_idx]
                * root.probabilities(*root_counts)[word_idx]
            )
        baseline_probs = (counts + BASELINE_SMOOTHING) / (
            self.tokens + BASELINE_SMOOTHING * (self.roots[0].types + 1)
        )

        doc_starts = sizes_to_offsets(documents.field("n_tokens").to_numpy())[:-1]
        token_metrics = (
            (counts > 0).take(tokens),
            np.log10(baseline_probs).take(tokens),
            np.log10(probs).take(bigram_idx),
        )
        doc_totals = [np.add.reduceat(values, doc_starts) for values in token_metrics]
        return pa.table(
            [*documents.flatten(), *doc_totals],
            [column.split()[0] for column in _SCORES_SCHEMA.split(",")],
        )


def _resample_contexts(
    sampler: _Sampler,
    seating: DataFrame,
    responses: DataFrame,
    root: RootState,
    sweep: int,
) -> DataFrame:
    def resample_shard(shard: pa.Table, shard_responses: pa.Table) -> pa.Table:
        return sampler.reseat_contexts(shard, shard_responses, root, sweep)

    cogrouped = (
        seating.select("shard", "rows")
        .groupBy("shard")
        .cogroup(responses.groupBy("shard"))
    )
    return materialize(
        cogrouped.applyInArrow(
            resample_shard, "shard long, rows binary, further_tables binary"
        )
    )


def _resample_root(
    sampler: _Sampler, counts: DataFrame, root: RootState, sweep: int
) -> tuple[DataFrame, RootState]:
    def resample_shard(shard: pa.Table) -> pa.Table:
        return sampler.reseat_root(shard, root, sweep)

    schema = "shard long, sweep long, rows binary, customers long, tables long"
    words = materialize(counts.groupBy("shard").applyInArrow(resample_shard, schema))
    customers, tables = words.agg(F.sum("customers"), F.sum("tables")).first()
    return words, RootState(root.prior, root.types, customers or 0, tables or 0)


def _encode_bigrams(
    block: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's word ids, its tokens, and one bit-packed (context, token) code per token."""
    tokens = decode_block_column(block, "tokens")
    words = decode_block_column(block, "ids")
    return words, tokens, np.roll(tokens, 1) << len(words).bit_length() | tokens


def _decode_bigram_indices(
    words: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bits = len(words).bit_length()
    return codes >> bits, codes & ((1 << bits) - 1)


def _build_bigram_rows(
    words: np.ndarray, codes: np.ndarray, *extra_columns: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [*map(words.take, _decode_bigram_indices(words, codes)), *extra_columns]
    )


def _merge_bigram_counts(counts: pa.Table) -> pa.Table:
    bigrams = np.pad(sum_by_key(unpack(counts["rows"], 3), 2), [(0, 0), (0, 1)])
    repeated_flags = [False, True]
    rows = pa.concat_arrays(
        [pack(bigrams[(bigrams[:, 2] > 1) == repeated]) for repeated in repeated_flags]
    )
    return pa.table(
        {
            "shard": counts["shard"].take([0, 0]),
            "repeated": repeated_flags,
            "rows": rows,
        }
    )


def _merge_word_counts(counts: pa.Table) -> pa.Table:
    return counts.slice(0, 1).set_column(
        2, "rows", pack(sum_by_key(unpack(counts["rows"], _COUNT_WIDTH), 1))
    )


def _stack_samples(samples: pa.Table) -> pa.Table:
    seatings = unpack(samples.sort_by("sweep")["rows"], _WORD_WIDTH).reshape(
        len(samples), -1, _WORD_WIDTH
    )
    rows = np.hstack([seatings[0, :, :2], *seatings[:, :, 2:5]])
    return pa.table({"shard": samples["shard"][:1], "sender": [0], "rows": pack(rows)})
