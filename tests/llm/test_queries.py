"""Tests for the corpus reports and pipeline on sample tables."""

import re
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gridcast.llm import queries
from gridcast.llm.frames import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def fails_luhn_check(value):
    weighted_digits = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(value)
    )
    return (
        value.isdigit()
        and sum(sum(divmod(term, 10)) for term in weighted_digits) % 10 > 0
    )


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = [generate_text(seed, 100) for seed in range(80)]
    texts = [
        *clean_texts,
        clean_texts[0].upper(),
        clean_texts[1] + " more",
        *EDGE_CASE_TEXTS,
        clean_texts[2],
        clean_texts[3],
    ]
    ids = [*range(len(texts) - 2), 2, None]
    sources = [None if 64 <= index < 80 else "web" for index in range(len(texts))]
    extra_columns = {
        name: ["mine"] * len(texts) for name in ("lang", "kept", "position")
    }
    docs_df = input_df = documents(spark, texts, ids, source=sources, **extra_columns)
    stage_id_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, ""), name)
        stage_id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    assert stage_id_counts[0] == Counter([*range(82), 2, None])
    assert stage_id_counts[1] == Counter(range(1, 82))
    assert stage_id_counts[2] == Counter(range(1, 81))
    assert stage_id_counts[4] == stage_id_counts[3] < stage_id_counts[2]
    assert Counter(row.source for row in docs_df.collect()) == {"web": 40, None: 16}
    assert all(row.n_tokens == len(row.token_ids) >= 100 for row in docs_df.collect())
