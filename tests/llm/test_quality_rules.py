"""Compare the suffix-array quality metrics with brute-force n-gram counts."""

import random
from collections import Counter

from gridcast.llm.quality_rules import QualityRules, assess_quality, drop_low_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    split_words,
)


def covered_word_positions(words, ngram_size):
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return {start + offset for start in starts for offset in range(ngram_size)}


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + ["# a * b $ % & | < > c\n# a"]
    texts += [
        generate_text(n, rng.randrange(200), rng.choice([1, 2, 3, 8, 50]))
        for n in range(150)
    ]
    rules = QualityRules(passage_words=6)
    rows_by_id = collect_by_doc_id(assess_quality(documents(spark, texts), rules=rules))
    for doc_id, text in enumerate(texts):
        row, words = rows_by_id[doc_id], split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == sum(char in "#*$%&|<>" for char in text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(covered_word_positions(words, 3))
        assert row.base_failed == (
            len(words) < 50 or 2 * row.n_repeat_words > len(words)
        )
        covered = covered_word_positions(words, 6)
        assert [i for span in row.repeat_spans for i in range(*span)] == sorted(covered)
        assert row.covered_fraction == len(covered) / max(len(words), 1)
        assert not covered_word_positions(words, row.longest_repeat + 1)
        assert row.longest_repeat == 0 or covered_word_positions(
            words, row.longest_repeat
        )
        assert not (row.kept and row.base_failed)


def test_each_threshold_rejects_independently(spark):
    clean_text = generate_text(1, 300)
    high_coverage = " ".join(
        [generate_text(2, 45), generate_text(3, 110), generate_text(2, 45)]
    )
    long_repeat = " ".join(
        [generate_text(4, 201), generate_text(5, 5000), generate_text(4, 201)]
    )
    short_repeat = " ".join(
        [generate_text(6, 20), generate_text(7, 300), generate_text(6, 20)]
    )
    texts = [
        clean_text,
        high_coverage,
        long_repeat,
        short_repeat,
        generate_text(8, 49),
        generate_text(8, 50),
    ]
    rows_by_id = collect_by_doc_id(assess_quality(documents(spark, texts)))
    assert [rows_by_id[n].kept for n in range(6)] == [
        True,
        False,
        False,
        True,
        False,
        True,
    ]
    assert [n for n in range(6) if rows_by_id[n].base_failed] == [4]


def test_long_text_is_not_truncated(spark):
    text = " ".join(
        [generate_text(1, 600), generate_text(2, 400_000, 10**6), generate_text(1, 600)]
    )
    (row,) = assess_quality(documents(spark, [text])).drop("text").collect()
    assert (row.n_words, row.longest_repeat, row.kept) == (401_200, 600, False)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    extra_columns = {name: ["mine"] * 4 for name in ("KEPT", "n_words", "row", "a.b")}
    docs_df = documents(
        spark, [generate_text(1, 60)] * 3 + [None], [1, 1, None, 2], **extra_columns
    )
    assert sorted(row.n_words for row in assess_quality(docs_df).collect()) == [
        0,
        60,
        60,
        60,
    ]
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [row.KEPT for row in filtered_df.collect()] == ["mine"] * 3


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []
