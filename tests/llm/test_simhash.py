import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import jobs
from moodmill.llm.bk_forest import BKForest
from moodmill.llm.components import find_connected_components
from moodmill.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from moodmill.sources.storage import scratch_folder
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    make_documents_df,
    make_df,
    collect_documents,
    split_on_whitespace,
    generate_text,
    word_ngrams,
)

ARTICLE = generate_text("article", 3000)
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        (doc_id, f"{ARTICLE} {generate_text(doc_id, doc_id)}")
        for doc_id in range(40, 0, -4)
    ),
    (50, ARTICLE.upper()),
    (None, ARTICLE),
    (51, generate_text("long", 70_000)),
    (52, "just three words"),
    (53, "five words, so two shingles"),
]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = word_ngrams(words, min(4, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, n_ones in enumerate(bits.sum(axis=0))
        if 2 * n_ones > len(hashes)
    )


def group_fingerprints(fingerprints, radius=4):
    """Map each fingerprint to its connected component using pairwise Hamming distances."""
    groups = {}
    for value in set(fingerprints):
        neighbour_groups = [
            groups[other] for other in groups if (value ^ other).bit_count() <= radius
        ]
        merged = frozenset([value]).union(*neighbour_groups)
        groups |= dict.fromkeys(merged, merged)
    return groups


def brute_force_near_duplicates(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = group_fingerprints(value for _, value in doc_fingerprints)
    min_id_by_group = {}
    for doc_id, value in sorted(row for row in doc_fingerprints if row[0] is not None):
        min_id_by_group.setdefault(groups[value], doc_id)
    return [
        (doc_id, value, min_id_by_group.get(groups[value]))
        for doc_id, value in doc_fingerprints
    ]


def test_groups_match_brute_force(spark):
    rows = find_near_duplicate_groups(make_documents_df(spark, DOCUMENTS)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert Counter(actual) == Counter(brute_force_near_duplicates(DOCUMENTS))
    assert len({value for _, value, component_id in actual if component_id == 4}) > 1


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = collect_documents(
        drop_near_duplicates(make_documents_df(spark, DOCUMENTS))
    )
    groups = group_fingerprints(fingerprint(text) for _, text in DOCUMENTS)
    assert Counter(
        groups[fingerprint(text)] for _, text in deduplicated.elements()
    ) == Counter(set(groups.values()))
    assert {doc_id for doc_id, _ in deduplicated} == {
        min_id for *_, min_id in brute_force_near_duplicates(DOCUMENTS)
    }


def test_empty_table(spark):
    assert not collect_documents(drop_near_duplicates(make_documents_df(spark, [])))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_sharding_skewed_buckets_preserves_connectivity(spark, broadcast_bytes):
    rng = random.Random(1)
    skewed_fingerprints = {0xFEED << 48 | rng.getrandbits(22) for _ in range(400)}
    fingerprints = skewed_fingerprints | {rng.getrandbits(64) for _ in range(100)}
    config = SimHashConfig(shard_nodes=64, broadcast_bytes=broadcast_bytes)
    with scratch_folder(spark) as scratch:
        fingerprints_df = make_df(
            spark,
            [(to_signed_int64(value),) for value in fingerprints],
            "fingerprint BIGINT",
        )
        edges = find_near_duplicate_edges(fingerprints_df, config, scratch).collect()
    components = {value: frozenset([value]) for value in fingerprints}
    for high, low in edges:
        merged = components[high % 2**64] | components[low % 2**64]
        components |= dict.fromkeys(merged, merged)
    assert components == group_fingerprints(fingerprints)
    assert 150 < len(set(components.values())) < 450


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(12), 12)
    edges = [(max(pair), min(pair)) for pair in zip(path_nodes, path_nodes[1:])]
    edges += [(500, leaf) for leaf in range(100, 300)] * 2
    with scratch_folder(spark) as scratch:
        roots = find_connected_components(
            make_df(spark, edges, "high BIGINT, low BIGINT"), scratch
        ).collect()
    expected = [(node, 0) for node in range(1, 12)] + [
        (n, 100) for n in [*range(101, 300), 500]
    ]
    assert sorted(roots) == expected


NODES = st.lists(
    st.tuples(st.integers(0, 2), st.integers(-300, 300)), min_size=1, max_size=60
)


@settings(deadline=None)
@given(NODES, NODES, st.integers(0, 5))
def test_bk_forest_radius_search_matches_brute_force(nodes, queries, radius):
    forest = BKForest.build(*np.array(nodes).T)
    actual = [
        pair
        for hits in forest.search(*np.array(queries).T, radius)
        for pair in zip(*hits)
    ]
    stored_nodes = list(zip(forest.keys.tolist(), forest.values.tolist()))
    assert sorted(stored_nodes) == sorted(nodes)
    assert sorted(actual) == [
        (query_index, node_index)
        for query_index, (query_key, query_value) in enumerate(queries)
        for node_index, (node_key, node_value) in enumerate(stored_nodes)
        if query_key == node_key
        and ((query_value ^ node_value) % 2**64).bit_count() <= radius
    ]


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([1, 10**7, 10**9, 10**12])
)
def test_near_duplicates_share_a_bucket_at_any_corpus_size(flipped_bits, corpus_size):
    assert any(
        mask & sum(1 << bit for bit in flipped_bits) == 0
        for mask in SimHashConfig().masks(corpus_size)
    )


def test_job_matches_brute_force(spark, sample, sample_rows):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in brute_force_near_duplicates(rows)
    ]
    assert sorted(jobs.near_duplicates(spark, sample.folder).collect()) == sorted(
        expected
    )
