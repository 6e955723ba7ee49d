"""Compare substring deduplication with brute force, and the suffix sort with ``sorted``."""

import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm.arrays import Texts
from gridcast.llm.shards import Shards
from gridcast.llm.substring_dedup import remove_repeated_passages
from gridcast.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def brute_force_dedup(texts, min_bytes):
    """Return the removed spans and retained bytes of each text, processed in input order."""
    seen, results = set(), []
    for data in [(text or "").encode() for text in texts]:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_brute_force(spark, texts, min_bytes=100, **options):
    rows_by_id = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts), min_bytes, **options)
    )
    for doc_id, (spans, kept_bytes) in enumerate(brute_force_dedup(texts, min_bytes)):
        row = rows_by_id[doc_id]
        assert ([tuple(span) for span in row.removed_spans], row.kept_bytes) == (
            spans,
            kept_bytes,
        )
        assert (
            row.n_bytes
            == len((texts[doc_id] or "").encode())
            == len(kept_bytes) + row.n_removed
        )


@pytest.mark.parametrize("crowd", [4096, 3])
def test_deduplicates_exact_copies_near_duplicates_and_shared_passages(spark, crowd):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    texts = EDGE_CASE_TEXTS * 2 + [
        passage[:99],
        passage[:99],
        passage[:100],
        passage[:100],
    ]
    texts += [
        f"{generate_text(n, n % 40)} {passage} {generate_text(-n, n % 7)}"
        for n in range(100, 400)
    ]
    texts += [
        long_text,
        long_text[:90_000] + "é" + long_text[90_000:],
        long_text[500:700] + long_text[900:1100],
    ]
    texts += [
        "xy" + "é" * 80,
        "z" + "è" + "é" * 50,
        generate_text(3, 14)[:60],
        generate_text(4, 14)[:60],
    ]
    texts += [texts[-2] + texts[-1]]
    assert_matches_brute_force(spark, texts, crowd=crowd, shard_bytes=20_000)


@pytest.mark.parametrize("min_bytes", [8, 13, 50])
def test_deduplicates_texts_with_binary_alphabet(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = [
        "".join(rng.choices("ab", [9, 1], k=rng.randrange(400))) for _ in range(150)
    ]
    assert_matches_brute_force(spark, [*texts, "a" * 100_000], min_bytes, crowd=40)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    extra_columns = {name: [None] * 4 for name in ("shard", "start", "n_bytes")}
    docs_df = documents(
        spark, [text_a, text_a, text_b, text_b], [-5, -5, None, 2**62], **extra_columns
    )
    actual = [
        (row.doc_id, row.n_removed)
        for row in remove_repeated_passages(docs_df).collect()
    ]
    assert sorted(actual, key=str) == [
        (-5, 0),
        (-5, len(text_a)),
        (2**62, 0),
        (None, len(text_b)),
    ]


def test_anchor_hashes_are_uniformly_distributed(spark, monkeypatch):
    hashes = []
    original_with_counts = Shards.with_counts

    def capture_hashes(shards, hash_fn, *args):
        hashes.append(hash_fn(Texts.of(pa.array([generate_text(1, 100_000)]))))
        return original_with_counts(shards, hash_fn, *args)

    monkeypatch.setattr(Shards, "with_counts", capture_hashes)
    remove_repeated_passages(documents(spark, []))
    bucket_counts = np.bincount((hashes[0] >> 60).astype(int), minlength=16)
    assert bucket_counts.max() < 1.3 * bucket_counts.min()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=30, max_size=400),
    st.integers(1, 20),
    st.data(),
)
def test_suffix_sort_is_stable_within_buckets(byte_values, depth, hypothesis_data):
    data = bytes(byte_values)
    n = len(byte_values) - depth + 1
    boundaries = sorted(
        {0, n, *hypothesis_data.draw(st.lists(st.integers(0, n), max_size=3))}
    )
    order, _ = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(n), np.array(boundaries), depth
    )
    buckets = [
        sorted(range(*bounds), key=lambda offset: data[offset:][:depth])
        for bounds in pairwise(boundaries)
    ]
    assert order.tolist() == [start for bucket in buckets for start in bucket]


def test_suffix_sort_detects_hash_collision_and_retries():
    # With a base of 1 the hash is the sum of the bytes, so "ba" and "ab" collide.
    args = np.frombuffer(b"baaaabab", np.uint8), np.array([0, 4]), np.array([0, 2]), 4
    with pytest.raises(ArithmeticError):
        sort_suffixes(*args, bases=[1])
    order, is_duplicate = sort_suffixes(*args, bases=[1, 257])
    assert (order.tolist(), is_duplicate.any()) == ([4, 0], False)
