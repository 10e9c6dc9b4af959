import itertools
import random
import re

import pytest
import xxhash

from namelink.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_df_rows, collect_rows

ORIGINAL_TEXTS = [generate_text(600, seed) for seed in range(6)]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(
        [
            *ORIGINAL_TEXTS,
            ORIGINAL_TEXTS[0].upper(),
            *[ORIGINAL_TEXTS[1]] * 40,
            "a b c d",
            "a b c a b c a b c",
        ]
    ),
    *[(100 + i, replace_words(ORIGINAL_TEXTS[i % 3], i)) for i in range(60)],
]


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(rows):
    """Return each row's ID, its fingerprint and the set of fingerprints in its connected component."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = {fp: frozenset([fp]) for fp in fingerprints}
    for a, b in itertools.combinations(clusters, 2):
        if (a ^ b).bit_count() <= 2:
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    return [(doc_id, fp, clusters[fp]) for (doc_id, _), fp in zip(rows, fingerprints)]


def get_min_doc_id(clustered_rows, cluster):
    return min(
        (
            doc_id
            for doc_id, _, row_cluster in clustered_rows
            if row_cluster == cluster and doc_id is not None
        ),
        default=None,
    )


@pytest.mark.parametrize(
    "max_distance, shard_size", [(1, 1_000), (2, 1_000), (2, 5), (3, 5)]
)
def test_finds_all_pairs_within_hamming_distance(spark, max_distance, shard_size):
    rng = random.Random(max_distance)
    centers = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(4)]]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 4)) for i in range(150)
    ]
    fingerprints = {center ^ mask for center in centers for mask in flip_masks}
    fingerprints |= {centers[2] ^ low_bits for low_bits in range(300)}
    fingerprints_df = spark.createDataFrame(
        [(signed(fp),) for fp in fingerprints], "fingerprint long"
    )
    expected_pairs = [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        assert_df_rows(
            find_near_duplicate_pairs(fingerprints_df, max_distance, shard_size),
            [sorted(map(signed, pair)) for pair in expected_pairs],
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_clusters_match_brute_force(spark, without_broadcast):
    clustered_rows = reference_clusters(ROWS)
    assert max(len(cluster) for *_, cluster in clustered_rows) > 3
    expected = [
        (doc_id, signed(fp), get_min_doc_id(clustered_rows, cluster))
        for doc_id, fp, cluster in clustered_rows
    ]
    assert_df_rows(group_near_duplicates(make_documents_df(spark, ROWS)), expected)


def test_deduplication_keeps_only_lowest_doc_id_per_cluster(spark):
    clustered_rows = reference_clusters(ROWS)
    cluster_by_fp = {fp: cluster for _, fp, cluster in clustered_rows}
    actual = [
        (i, cluster_by_fp[reference_fingerprint(text)])
        for i, text in collect_rows(
            drop_near_duplicates(make_documents_df(spark, ROWS))
        )
    ]
    assert len(actual) == len(set(cluster_by_fp.values()))
    assert set(actual) == {
        (get_min_doc_id(clustered_rows, cluster), cluster)
        for cluster in cluster_by_fp.values()
    }
