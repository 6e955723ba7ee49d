"""Small synthetic corpora for the tests."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "ÄÖÜ straße ΟΔΟΣ İstanbul 日本語のテキスト 👩‍👩‍👧 é",
    "no break em\x1cfile\x85next line\x00nul",
    "a" * 3000,
    "ha " * 2000,
    "line one\n\nline one\n \n \nline one\r\nline one",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a reproducible text of random words."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocab_size)) for _ in range(n_words))


def word(index: int) -> str:
    """Return a unique pronounceable word for ``index``."""
    syllables = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]
    quotient, remainder = divmod(index, len(syllables))
    return (word(quotient - 1) if quotient else "") + syllables[remainder]


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def documents(spark, texts, ids=None, **columns):
    """Build a multi-partition DataFrame of texts, numbered from 0 unless ``ids`` is given."""
    ids = list(range(len(texts))) if ids is None else ids
    data = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **columns,
    }
    return spark.createDataFrame(pa.table(data)).repartition(3)


def collect_by_doc_id(df) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
