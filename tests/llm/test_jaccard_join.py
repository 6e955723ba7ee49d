"""Test the Jaccard similarity join against brute-force pairwise comparison of shingle sets."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from gridcast.llm.arrays import sizes_to_offsets
from gridcast.llm.components import find_component_roots
from gridcast.llm.jaccard_join import JaccardJoin
from gridcast.llm.rtree import CountTree, build_count_vectors
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    lower_ascii,
    generate_text,
    word,
    split_words,
)


def shingle_set(text):
    words = split_words(lower_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def all_links(texts):
    shingle_sets = enumerate(map(shingle_set, texts))
    return {
        (left, right): len(set_a & set_b) / len(set_a | set_b)
        for (left, set_a), (right, set_b) in combinations(shingle_sets, 2)
        if not set_a.isdisjoint(set_b)
        and 4 * len(set_a & set_b) >= 3 * len(set_a | set_b)
    }


def brute_force_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for left, right in edges:
        min_label, max_label = sorted((labels[left], labels[right]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = word(rng.randrange(50))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    words = generate_text(1, 800).split()
    base_text = generate_text(2, 120)
    prefix = generate_text(3, 60)
    sliding_windows = [
        " ".join(words[start : start + 104]) for start in range(0, 600, 12)
    ]
    near_threshold = [
        generate_text(4, 44),
        generate_text(4, 34),
        generate_text(5, 45),
        generate_text(5, 34),
    ]
    near_duplicates = [
        apply_random_edits(base_text, seed % 6, seed) for seed in range(150)
    ]
    prefixed = [f"{prefix} {generate_text(100 + n, n)}" for n in range(60)]
    short = ["a b c", "A\tb  c\n", "a b", "a b c d e", "a b c d e f", "É", "é"]
    long = [
        generate_text(6, 30_000),
        apply_random_edits(generate_text(6, 30_000), 500, 0),
    ]
    unrelated = [generate_text(seed, 30) for seed in range(200, 240)]
    corpus = (
        EDGE_CASE_TEXTS * 2
        + sliding_windows
        + near_threshold
        + near_duplicates
        + prefixed
        + short
        + long
        + unrelated
    )
    random.Random(0).shuffle(corpus)
    return corpus


@pytest.mark.parametrize("page_bytes", [1 << 20, 10_000])
def test_components_match_brute_force(spark, texts, page_bytes):
    rows_by_id = collect_by_doc_id(
        JaccardJoin(page_bytes=page_bytes).components(documents(spark, texts))
    )
    rows = [rows_by_id[doc_id] for doc_id in range(len(texts))]
    assert [row.n_shingles for row in rows] == [
        len(shingle_set(text)) for text in texts
    ]
    assert [row.component_id for row in rows] == brute_force_components(
        len(texts), all_links(texts)
    )


def test_returns_each_similar_pair_of_distinct_texts_once(spark, texts):
    edges, members = JaccardJoin(page_bytes=30_000).pairs(documents(spark, texts))
    word_lists = [split_words(lower_ascii(text)) for text in texts]
    representative_ids = [
        word_lists.index(words) if words else doc_id
        for doc_id, words in enumerate(word_lists)
    ]
    assert [
        row.representative_id for _, row in sorted(collect_by_doc_id(members).items())
    ] == representative_ids
    expected = [
        (*pair, similarity)
        for pair, similarity in all_links(texts).items()
        if {*pair} <= {*representative_ids}
    ]
    assert sorted(map(tuple, edges.collect())) == sorted(expected)


def test_handles_duplicates_null_ids_and_column_collisions(spark):
    text = generate_text(1, 100)
    extra_cols = {
        name: [None] * 5 for name in ("component_id", "page", "digest", "row")
    }
    docs = documents(
        spark,
        [text, text, text + " more", text, None],
        [-7, -7, 3, None, 4],
        **extra_cols,
    )
    actual = [
        (row.doc_id, row.component_id)
        for row in JaccardJoin().components(docs).collect()
    ]
    assert sorted(actual, key=str) == [
        (-7, -7),
        (-7, -7),
        (3, -7),
        (4, 4),
        (None, None),
    ]
    deduped_df = JaccardJoin().drop_near_duplicates(docs)
    assert (deduped_df.columns, sorted(collect_by_doc_id(deduped_df))) == (
        docs.columns,
        [-7, 4],
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_tree_search_matches_brute_force():
    rng = np.random.default_rng(0)
    sets = [
        np.unique(rng.integers(0, size + 5, 2 * size))
        for size in rng.integers(1, 80, 700)
    ]
    points = build_count_vectors(
        np.concatenate(sets).astype(np.uint64), sizes_to_offsets([*map(len, sets)]), 16
    )
    tree = CountTree(points)
    for point in points[:60]:
        is_match = 4 * np.minimum(points, point).sum(1) >= 3 * np.maximum(
            points, point
        ).sum(1)
        assert (
            sorted(tree.search(point, Fraction(3, 4)))
            == np.flatnonzero(is_match).tolist()
        )


def test_finds_components_of_long_paths_and_random_edges(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((node, node + 1) for node in range(200, 300))]
    edges += [(rng.randrange(301, 600), rng.randrange(301, 600)) for _ in range(200)]
    roots = find_component_roots(
        spark.createDataFrame(edges, "left long, right long")
    ).collect()
    expected = [
        pair
        for pair in enumerate(brute_force_components(600, edges))
        if pair[0] != pair[1]
    ]
    assert sorted(map(tuple, roots)) == expected
