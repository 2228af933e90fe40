"""Test the Jaccard similarity join and connected components against a brute-force reference."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from hazardcast.llm import jaccard, queries
from hazardcast.llm.components import connected_components
from hazardcast.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from hazardcast.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_near_duplicate,
    get_ngrams,
    generate_text,
    read_sample_texts,
    split_words,
)


def all_links(texts):
    doc_words = [split_words((text or "").lower()) for text in texts]
    ngrams = {
        doc_id: set(get_ngrams(words, min(5, len(words))))
        for doc_id, words in enumerate(doc_words)
        if words
    }
    similarities = {
        (a, b): len(ngrams[a] & ngrams[b]) / len(ngrams[a] | ngrams[b])
        for a, b in combinations(ngrams, 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def assert_classes(result, texts):
    edges = all_links(texts)
    assert [
        (row.class_id, row.n_links, row.kept) for row in collect_sorted_by_id(result)
    ] == [
        (label, sum(doc_id in edge for edge in edges), label == doc_id)
        for doc_id, label in enumerate(label_connected_components(len(texts), edges))
    ]


@pytest.fixture(scope="module")
def texts():
    """Build a large near-duplicate cluster, duplicates, a chain, a threshold tie and edge cases."""
    original = generate_text(1, 160)
    chain_words = generate_text(2, 400).split()
    boundary_words = generate_text(3, 104).split()
    texts = [make_near_duplicate(original, seed, 1 + seed % 4) for seed in range(50)]
    texts += [original] * 20 + [
        original.upper(),
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
    ]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 12)]
    texts += (
        [generate_text(seed, 40) for seed in range(10, 50)]
        + EDGE_CASE_TEXTS * 2
        + ["a " * 9]
    )
    random.Random(0).shuffle(texts)
    return texts


def test_classes_and_link_counts_match_reference(spark, texts):
    assert_classes(similarity_classes(make_documents_df(spark, texts)), texts)


def test_small_tiles_and_salted_joins_find_all_pairs(spark, texts, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    assert_classes(
        similarity_classes(
            make_documents_df(spark, texts), SimilarityConfig(block_grams=2000)
        ),
        texts,
    )


@pytest.mark.parametrize("block_grams", [512, 4000, 2**19])
def test_deduplication_keeps_lowest_id_per_class(spark, texts, block_grams):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(block_grams=block_grams)
    )
    expected_ids = sorted(set(label_connected_components(len(texts), all_links(texts))))
    assert collect_sorted_by_id(deduplicated_df) == [
        (doc_id, texts[doc_id]) for doc_id in expected_ids
    ]


def test_deduplicating_large_cluster_avoids_comparing_all_blocks(spark, monkeypatch):
    row_counts = []

    def tallies_spy(tiles, config, original_fn=jaccard._tallies):
        row_counts.append(tiles.count())
        return original_fn(tiles, config)

    monkeypatch.setattr(jaccard, "_tallies", tallies_spy)
    texts = [f"{generate_text(1, 200)} ending{i}" for i in range(600)]
    config = SimilarityConfig(block_grams=512 * 20)
    assert drop_near_duplicates(make_documents_df(spark, texts), config).collect() == [
        (0, texts[0])
    ]
    assert sum(row_counts) <= 1.5 * len(texts) * config.banding()[0]


def test_representative_pairs_are_returned_exactly_once(spark, texts):
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, texts), SimilarityConfig(block_grams=4000)
    )
    similarities = all_links(texts)
    representative_by_id = dict(members_df.collect())
    assert all(
        similarities[rep_id, doc_id] == 1
        for doc_id, rep_id in representative_by_id.items()
        if rep_id != doc_id
    )
    representatives = set(representative_by_id.values())
    expected = [
        (*pair, similarity)
        for pair, similarity in similarities.items()
        if set(pair) <= representatives
    ]
    assert sorted(pairs_df.collect()) == expected


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.9), (0.95, 0.99), (1, 0.99)]
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    bands, rows_per_band = SimilarityConfig(threshold, recall=recall).banding()
    miss_prob = 1 - threshold**rows_per_band
    assert (
        bands * rows_per_band <= 320
        and miss_prob**bands <= 1 - recall < miss_prob ** (bands - 1)
    )


def test_band_collision_rate_matches_expected_probability():
    doc_words = [generate_text(seed, 104).split() for seed in range(500)]
    texts = pa.array(
        [" ".join(words[:size]) for words in doc_words for size in (104, 84)]
    )
    hashes = jaccard._compute_band_hashes(
        *jaccard._hash_ngrams(texts, SimilarityConfig()), 40, 7
    )
    collisions = hashes[0::2] == hashes[1::2]
    assert (
        collisions.mean() == pytest.approx(0.8**7, abs=0.015)
        and collisions.any(axis=1).all()
    )


def test_connected_components_on_path_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(40, 80), 40)
    edges = [(n, n + 1) for n in range(39)] + list(zip(shuffled, shuffled[1:]))
    edges += [(n, 130) for n in range(80, 130)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = {
        node: root
        for node, root in enumerate(label_connected_components(131, edges))
        if node != root
    }
    assert dict(connected_components(edges_df).collect()) == expected


def test_jaccard_join_query(spark, sample_data):
    assert_classes(
        queries.jaccard_join(spark, sample_data), read_sample_texts(sample_data)
    )
