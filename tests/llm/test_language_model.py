import itertools
import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from namelink.llm import keyed_random, parcels
from namelink.llm.language_model import SamplingConfig, fit, score
from namelink.llm.pitman_yor import PitmanYor
from namelink.llm.word_ids import END_TOKEN, encode_corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_df_rows, collect_rows

SAMPLING = SamplingConfig(
    PitmanYor(0.7, 2.0), PitmanYor(0.5, 1.0), burn_in=2, samples=2, tokens_per_shard=500
)


def make_random_keys(count, *labels):
    return keyed_random.derive_keys(np.arange(count, dtype=np.uint64), *labels)


def sentence(seed):
    """Generate Markov chain text in which each word strongly predicts the next."""
    rng, words = random.Random(seed), [0]
    while len(words) < 40:
        words.append(
            (3 * words[-1] + rng.choices([1, 2, rng.randrange(60)], [6, 3, 1])[0]) % 60
        )
    return " ".join(f"w{word}" for word in words)


ROWS = [
    *EDGE_CASE_ROWS,
    *[(i, sentence(i)) for i in range(160)],
    (160, "w1 unheard of"),
    (161, ""),
]


def is_training_doc(doc_id):
    return doc_id is not None and doc_id < 140


def tokenize(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        END_TOKEN,
    ]


class ReferenceRestaurantSampler:
    """Standard Chinese restaurant process Gibbs sampler that removes and reseats one customer at a time."""

    def __init__(self, prior, parent, source):
        self.prior = prior
        self.parent = parent
        self.source = source
        self.dishes = {}
        self.customers = self.tables = 0

    def weights(self, dish):
        base_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(dish)
        )
        new_table_weight = (
            self.prior.strength + self.prior.discount * self.tables
        ) * base_prob
        return [
            size - self.prior.discount for size in self.dishes.setdefault(dish, [])
        ] + [new_table_weight]

    def probability(self, dish):
        return sum(self.weights(dish)) / (self.prior.strength + self.customers)

    def move(self, dish, delta):
        weights = self.weights(dish) if delta > 0 else self.dishes[dish]
        sizes = [*self.dishes[dish], 0]
        sizes[self.source.choices(range(len(weights)), weights)[0]] += delta
        table_delta = sum(map(bool, sizes)) - len(self.dishes[dish])
        self.dishes[dish] = list(filter(None, sizes))
        self.customers, self.tables = self.customers + delta, self.tables + table_delta
        if table_delta and isinstance(self.parent, ReferenceRestaurantSampler):
            self.parent.move(dish, table_delta)


@pytest.fixture(scope="module")
def corpus(spark):
    return encode_corpus(
        make_documents_df(spark, ROWS).repartition(3), col("doc_id") < 140
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit(corpus, SAMPLING)


def test_pack_unpack_round_trip():
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 2**62, (100_000, 3)) >> rng.integers(0, 63, (100_000, 3))
    packed = parcels.pack(rows, np.array([0, 10, 70_000]))
    assert (parcels.unpack(packed, 3) == rows).all() and (
        parcels.unpack(packed[1:2], 3) == rows[10:70_000]
    ).all()
    assert parcels.unpack(parcels.pack(rows[:0]), 3).shape == (0, 3)


def test_blocked_gibbs_table_counts_match_reference_sampler():
    prior = PitmanYor(0.6, 1.5)
    customers = [1, 2, 7, 25]
    num_chains = 3_000
    restaurant = ReferenceRestaurantSampler(prior, 0.2, random.Random(0))
    reference_samples = []
    observations = [dish for dish, count in enumerate(customers) for _ in range(count)]
    for sweep in range(num_chains):
        for dish, delta in itertools.product(observations, (-1, 1) if sweep else (1,)):
            restaurant.move(dish, delta)
        reference_samples.append([len(sizes) for sizes in restaurant.dishes.values()])

    tables = np.ones((num_chains, 4), int)
    for sweep in range(12):
        new_table_weights = 0.2 * prior.draw_appetites(
            tables.sum(axis=1), make_random_keys(num_chains, sweep, 0)
        ).repeat(4)
        tables = prior.draw_tables(
            np.tile(customers, num_chains),
            new_table_weights,
            make_random_keys(4 * num_chains, sweep, 1),
        ).reshape(-1, 4)
    assert tables.mean(axis=0) == pytest.approx(
        np.mean(reference_samples, axis=0), rel=0.06
    )


@pytest.mark.parametrize("demand", [0.01, 3.0, 100.0, 5_000.0])
def test_approximate_table_counts_are_close_to_exact_for_large_customer_counts(demand):
    draw_args = np.full(2_000, 400), np.full(2_000, demand), make_random_keys(2_000, 1)
    approximate, exact = (
        PitmanYor(0.8, 1).draw_tables(*draw_args, exact_limit).mean()
        for exact_limit in (256, None)
    )
    assert approximate != exact and approximate == pytest.approx(exact, rel=0.04)


def test_keyed_samples_have_expected_moments_and_are_batch_independent():
    count = 100_000
    keys = make_random_keys(100_000, 7)
    for shape in (0.3, 1.0, 60.0):
        samples = keyed_random.gamma(np.full(count, shape), keys)
        assert [samples.mean(), samples.var()] == pytest.approx(
            [shape, shape], rel=0.04
        )
        assert (
            keyed_random.gamma(np.full(50, shape), keys[:100:2]) == samples[:100:2]
        ).all()
    samples = keyed_random.binomial(np.full(count, 300), np.full(count, 0.1), keys)
    assert [samples.mean(), samples.var()] == pytest.approx([30, 27], rel=0.02)


def test_scores_do_not_depend_on_shards_or_partitions(spark, corpus, model):
    coalesced_corpus = encode_corpus(
        make_documents_df(spark, ROWS).coalesce(1), col("doc_id") < 140
    )
    other_model = fit(coalesced_corpus, replace(SAMPLING, tokens_per_shard=10**6))
    assert other_model.shards < model.shards
    assert_df_rows(
        score(other_model, coalesced_corpus), collect_rows(score(model, corpus))
    )


def test_token_counts_and_baseline_score_match_reference(corpus, model):
    counts = Counter(
        token
        for doc_id, text in ROWS
        if is_training_doc(doc_id)
        for token in tokenize(text)
    )

    def build_expected_row(doc_id, text):
        tokens, total = tokenize(text), counts.total()
        baseline = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        num_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            is_training_doc(doc_id),
            len(tokens),
            num_known,
            total,
            round(baseline, 6),
        )

    columns = [
        "doc_id",
        "training",
        "n_tokens",
        "n_known",
        "train_tokens",
        F.round("baseline_score", 6),
    ]
    assert_df_rows(
        score(model, corpus).select(*columns),
        itertools.starmap(build_expected_row, ROWS),
    )


def test_held_out_scores_match_reference_sampler(corpus, model):
    def extract_bigrams(texts):
        return [
            pair
            for text in texts
            for pair in itertools.pairwise([END_TOKEN, *tokenize(text)])
        ]

    rng = random.Random(0)
    training = extract_bigrams(text for doc_id, text in ROWS if is_training_doc(doc_id))
    root = ReferenceRestaurantSampler(
        SAMPLING.root, 1 / (len({word for _, word in training}) + 1), rng
    )
    contexts = {
        context: ReferenceRestaurantSampler(SAMPLING.contexts, root, rng)
        for context, _ in training
    }
    for sweep in range(6):
        for (context, word), delta in itertools.product(
            training, (-1, 1) if sweep else (1,)
        ):
            contexts[context].move(word, delta)
    held_out = extract_bigrams(map(sentence, range(140, 160)))
    expected = sum(
        math.log10(contexts[context].probability(word)) for context, word in held_out
    )

    scored_df = score(model, corpus).filter("doc_id BETWEEN 140 AND 159")
    actual, baseline = scored_df.selectExpr("sum(score)", "sum(baseline_score)").first()
    assert actual == pytest.approx(expected, rel=0.01)
    assert actual > 0.6 * baseline


def test_perplexity_of_unseen_texts_depends_on_word_order(spark, model):
    fluent_text = sentence("new")
    texts = [
        fluent_text,
        " ".join(reversed(fluent_text.split())),
        "nothing here is known",
        " ".join([fluent_text] * 3_000),
    ]
    scored_df = score(
        model,
        encode_corpus(
            make_documents_df(spark, enumerate(texts)), vocabulary=model.vocabulary
        ),
    )
    perplexity = dict(collect_rows(scored_df.select("doc_id", "perplexity")))
    assert (
        max(perplexity[0], perplexity[3]) < 10 < 50 < min(perplexity[1], perplexity[2])
    )
