"""Test radix-partitioned exact deduplication against a dictionary-based reference."""

from collections import defaultdict

import pytest

from gridcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lower_ascii, generate_text


def expected_groups(texts, normalise):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[normalise(text)].append(doc_id)
    return sorted(
        (n, max(ids), len(ids), n == max(ids)) for ids in groups.values() for n in ids
    )


@pytest.mark.parametrize("fold_case", [True, False])
def test_duplicate_groups_match_reference(spark, fold_case):
    long_text = generate_text(1, 6000)
    radix_boundary_texts = [long_text[:n] for n in (63, 64, 65, 1087, 1088, 1089)]
    split_multibyte_texts = ["x" * 63 + "é", "x" * 63 + "è", "x" * 63 + "É"]
    texts = (EDGE_CASE_TEXTS + radix_boundary_texts + split_multibyte_texts) * 2
    texts += [
        long_text,
        long_text.upper(),
        long_text + " ",
        long_text[:-1] + "?",
        "a\0",
        "a",
        "A",
    ]
    actual = find_exact_duplicates(
        documents(spark, texts), fold_case=fold_case
    ).collect()
    normalise = lower_ascii if fold_case else lambda text: text or ""
    assert sorted(map(tuple, actual)) == expected_groups(texts, normalise)


def test_skewed_group_is_not_split(spark):
    texts = [generate_text(n if n % 3 else 0, 30) for n in range(1500)]
    actual = find_exact_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, actual)) == expected_groups(texts, lower_ascii)


def test_handles_duplicates_null_ids_and_column_collisions(spark):
    extra_cols = {
        name: [None] * 5 for name in ("keep_id", "rest", "group", "row", "n", "a.b")
    }
    docs = documents(
        spark,
        ["same", "Same", "Same", "same", "other"],
        [1, 2, 2, None, 3],
        **extra_cols
    )
    assert sorted(map(tuple, find_exact_duplicates(docs).collect()), key=str) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (None, None, 1, True),
    ]
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id, row.text) for row in deduped_df.collect()) == [
        (2, "Same"),
        (3, "other"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
