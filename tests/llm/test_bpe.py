"""Test BPE encoding and decoding against the tokenizers library."""

import os
import random
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridcast.llm import bpe
from gridcast.llm.arrays import Texts
from gridcast.llm.queries import WORD_TOKENIZER, load_word_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_word_vocabulary()


def load_reference_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    )


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer()


def find_encoding_mismatches(vocabulary, reference_tokenizer, texts):
    actual = vocabulary.encode(Texts.of(pa.array(texts, pa.string()))).to_pylist()
    expected = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    return [
        text
        for text, ids, encoding in zip(texts, actual, expected)
        if ids != encoding.ids
    ]


def test_token_ids_and_decoded_text_match_reference(spark, vocabulary, library):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    texts = EDGE_CASE_TEXTS + [
        "It's WE'LL don't ''s 1234.5 x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|≯<|endof",
        long_word,
        *(long_word[:n] for n in (95, 96, 97)),
        *("!" * n for n in (2, 3, 5, 50, 500)),
        generate_text(1, 150_000),
    ]
    encoded = bpe.encode(documents(spark, texts), vocabulary, with_decoded=True)
    actual = collect_by_doc_id(
        bpe.decode(encoded.withColumn("at_once", encoded.decoded), vocabulary)
    )
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id].token_ids == ids
        assert actual[doc_id].decoded == library.decode(ids, skip_special_tokens=False)
        assert actual[doc_id].at_once == actual[doc_id].decoded


def test_unicode_splitting_and_lowercasing_match_reference(vocabulary, library):
    chars = [
        chr(code) for code in range(0x20000) if unicodedata.category(chr(code)) != "Cs"
    ]
    texts = [f"a{char}́!{char}" for char in chars]
    assert find_encoding_mismatches(vocabulary, library, texts) == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=60), min_size=1, max_size=5))
def test_encoding_matches_reference_for_arbitrary_text(vocabulary, library, texts):
    assert find_encoding_mismatches(vocabulary, library, texts) == []


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    rows = [(0, None), (1, []), (2, [320, None, -1, 10**6, 49407])]
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    actual = collect_by_doc_id(bpe.decode(encoded, vocabulary))
    assert [actual[n].decoded for n in range(3)] == ["", "", "a</w> <|endoftext|>"]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(
    spark, vocabulary
):
    docs = documents(spark, ["A"] * 3, [1, 1, None], token_ids=["mine"] * 3)
    assert [row.token_ids for row in bpe.encode(docs, vocabulary).collect()] == [
        [320]
    ] * 3
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
