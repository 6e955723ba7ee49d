"""Byte-pair encoding (BPE) with end-of-word suffixes, vectorized over contiguous rank arrays.

A short word is stored as a row of token ids and a row of merge ranks for adjacent tokens. Each step
finds the minimum rank, merges that pair and recomputes the two neighbouring ranks. Words with the
same token count are merged together, and each distinct word is encoded once per batch.
"""

import heapq
import json
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from gridcast.llm.arrays import (
    Texts,
    sizes_to_offsets,
    list_array,
    list_sums,
    concat_ranges,
)
from gridcast.llm.frames import annotate, columns_except, named

# Scanning for the minimum rank takes quadratic time, so longer words use a heap instead.
_SHORT_WORD_BYTES = 96
_BATCH_BYTES = 1 << 21
_NO_MERGE = np.iinfo(np.int32).max

# The only supported normalizer sequence, as serialized in a tokenizer file.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Latin, Greek, Cyrillic and punctuation are stable across Unicode versions. Lines with any other
# character are normalized and pre-tokenized with the tokenizers library's own Unicode tables.
_NEEDS_NORMALIZATION_PATTERN = r"(?m)^([\x00-\t\v-\u04ff\u2000-\u206f]*+[^\n]+)"

# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary with end-of-word suffixes, for lowercased, whitespace-split text.

    ``pairs`` holds the sorted ``left id << 32 | right id`` keys of all merges, and ``pair_ranks``
    holds their ranks. ``merged`` maps each rank to the id of the merged token.
    """

    tokens: pa.Array
    special_ids: dict[str, int]
    word_pattern: str
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a local JSON file in the ``tokenizers`` library format."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        norm_steps = (spec["normalizer"] or {}).get("normalizers")
        if (
            model["type"] != "BPE"
            or not suffix
            or norm_steps != _NORMALIZERS
            or spec["decoder"]
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE tokenizer with word ends"
            )
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = {token_id: token for token, token_id in (ids | special_ids).items()}
        code_points = iter(range(0x100, 0x200))
        alphabet = [
            chr(b if b in _PRINTABLE_BYTES else next(code_points)) for b in range(256)
        ]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        pairs = np.array([ids[left] << 32 | ids[right] for left, right in merges])
        return cls(
            tokens=pa.array(
                [tokens.get(token_id) for token_id in range(max(tokens) + 1)]
            ),
            special_ids=special_ids,
            word_pattern=spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
            byte_ids=np.array([ids[char] for char in alphabet], np.int32),
            last_byte_ids=np.array([ids[char + suffix] for char in alphabet], np.int32),
            pairs=np.sort(pairs),
            pair_ranks=np.argsort(pairs).astype(np.int32),
            merged=np.array([ids[left + right] for left, right in merges], np.int32),
        )

    def encode(self, texts: Texts) -> pa.Array:
        """Return the token ids for each text."""
        chunks = texts.words()
        words, chunk_offsets = self._cut(chunks.vocabulary)
        dict_encoded = words.dictionary_encode()
        ids, offsets = self._encode_words(dict_encoded.dictionary)
        ids, offsets = _gather_id_lists(
            ids, offsets, dict_encoded.indices.to_numpy(), chunk_offsets
        )
        return list_array(*_gather_id_lists(ids, offsets, chunks.ids, chunks.bounds))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to space-separated tokens, skipping null and unknown ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        is_unknown = (ids < 0) | (ids >= len(self.tokens))
        offsets -= sizes_to_offsets(list_sums(is_unknown, offsets))
        return pc.binary_join(
            list_array(self.tokens.take(ids[~is_unknown]), offsets), " "
        )

    def _cut(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize whitespace-free chunks into special tokens and normalized words."""
        # Terminate each chunk with a newline, which is split out as a sentinel marking its end.
        joined = b"\n".join([*chunks.to_pylist(), b""]).decode(errors="replace")
        special_re = "|".join(
            map(regex.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        words = []
        for segment in (
            regex.split(f"({special_re})", joined) if special_re else [joined]
        ):
            words += (
                [segment]
                if segment in self.special_ids
                else self._normalised_words(segment)
            )
        words = pa.array(words, pa.string())
        is_sentinel = pc.equal(words, "\n")
        ends = np.flatnonzero(is_sentinel.to_numpy(zero_copy_only=False))
        return words.filter(pc.invert(is_sentinel)), np.append(
            0, ends - np.arange(len(ends))
        )

    def _normalised_words(self, text: str) -> list[str]:
        """Normalize text that has no special tokens and split it into words and newlines."""
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        pre_tokenizer = pre_tokenizers.Split(
            Regex(self.word_pattern), "removed", invert=True
        )
        word_or_newline_re = regex.compile(f"{self.word_pattern}|\n")
        words = []
        for i, segment in enumerate(regex.split(_NEEDS_NORMALIZATION_PATTERN, text)):
            if i % 2:
                splits = pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(segment)
                )
                words += [word for word, _ in splits]
            else:
                # Match per-character lowercasing, which never produces a word-final sigma.
                lowered = (
                    unicodedata.normalize("NFC", segment).replace("Σ", "σ").lower()
                )
                words += word_or_newline_re.findall(lowered)
        return words

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-word offsets, merging in place within each byte range."""
        word_bytes = Texts.of(words)
        starts = word_bytes.bounds[:-1]
        sizes = np.diff(word_bytes.bounds)
        ids = self.byte_ids[word_bytes.data]
        ids[starts + sizes - 1] = self.last_byte_ids[
            word_bytes.data[starts + sizes - 1]
        ]
        for token, token_id in self.special_ids.items():
            if (word_idx := words.index(token).as_py()) >= 0:
                ids[starts[word_idx]], sizes[word_idx] = token_id, 1
        long_words = np.flatnonzero(sizes > _SHORT_WORD_BYTES)
        self._merge_short_words(ids, starts, sizes)
        if len(long_words):
            ranks = dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))
            for word_idx, start in zip(long_words, starts[long_words]):
                unmerged_ids = ids[start : start + sizes[word_idx]].tolist()
                merged_ids = _merge_by_heap(unmerged_ids, ranks, self.merged)
                ids[start : start + len(merged_ids)], sizes[word_idx] = merged_ids, len(
                    merged_ids
                )
        return ids[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)

    def _merge_short_words(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge in place, longest first; each merge moves a word into the next shorter batch."""
        n_bytes = sizes.copy()
        max_width = int(n_bytes.max(where=n_bytes <= _SHORT_WORD_BYTES, initial=1))
        active_words = np.zeros(0, np.int64)
        rows = np.zeros((0, max_width), np.int32)
        ranks = np.zeros((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_words = np.flatnonzero(n_bytes == width)
            new_rows = ids[starts[new_words, None] + np.arange(width)]
            active_words = np.concatenate([active_words, new_words])
            rows = np.concatenate([rows, new_rows])
            ranks = np.concatenate(
                [ranks, self._rank(new_rows[:, :-1], new_rows[:, 1:])]
            )
            is_done = ranks.min(axis=1) == _NO_MERGE
            ids[starts[active_words[is_done], None] + np.arange(width)] = rows[is_done]
            sizes[active_words[is_done]] = width
            active_words = active_words[~is_done]
            rows, ranks = self._merge_once(rows[~is_done], ranks[~is_done])
        ids[starts[active_words]], sizes[active_words] = rows[:, 0], 1

    def _merge_once(
        self, rows: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-rank pair in each row, choosing the leftmost on ties."""
        row_idx = np.arange(len(rows))
        merge_pos = ranks.argmin(axis=1)
        merged_ids = self.merged[ranks[row_idx, merge_pos]]
        is_before = np.arange(ranks.shape[1]) < merge_pos[:, None]
        rows = np.where(is_before, rows[:, :-1], rows[:, 1:])
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        rows[row_idx, merge_pos] = merged_ids
        for pair_pos in (merge_pos - 1, merge_pos):
            in_bounds = (pair_pos >= 0) & (pair_pos < ranks.shape[1])
            row = row_idx[in_bounds]
            column = pair_pos[in_bounds]
            ranks[row, column] = self._rank(rows[row, column], rows[row, column + 1])
        return rows, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        idx = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[idx] == pairs, self.pair_ranks[idx], _NO_MERGE)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column and, optionally, the ``decoded`` text in the same pass.

    Special tokens are recognized in the input but never added. Null, empty and whitespace-only
    texts produce no tokens, and texts are never truncated. Invalid UTF-8 is treated as U+FFFD.
    Rows are encoded independently, so duplicate rows get identical results and empty input gives
    empty output. Other columns pass through, including nulls, unless an output column has the
    same name.
    """

    def tokenize(texts: Texts) -> dict:
        ids = vocabulary.encode(texts)
        return {"token_ids": ids} | (
            {"decoded": vocabulary.decode(ids)} if with_decoded else {}
        )

    output_ddl = "token_ids array<int>" + (", decoded string" if with_decoded else "")
    return annotate(docs, text_col, tokenize, output_ddl, _BATCH_BYTES)


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``: space-separated tokens, including their end-of-word suffixes.

    Null and empty lists decode to an empty string. Null and out-of-vocabulary ids are skipped.
    """

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return df.select(
        *columns_except(df, ["decoded"]), decode_udf(named(ids_col)).alias("decoded")
    )


def _gather_id_lists(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray, index_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the id lists at ``indices`` and concatenate them into one list per index list."""
    sizes = np.diff(offsets)[indices]
    return (
        ids[concat_ranges(offsets[indices], sizes)],
        sizes_to_offsets(sizes)[index_offsets],
    )


def _merge_by_heap(
    ids: list, ranks: dict[int, int], merged_ids: np.ndarray
) -> list[int]:
    """Apply BPE merges to one long word in O(n log n), in the same order as for short words."""
    prev_pos = list(range(-1, len(ids)))
    next_pos = list(range(1, len(ids) + 1))

    def rank_at(pos: int) -> int | None:
        if pos < 0 or ids[pos] is None or next_pos[pos] == len(ids):
            return None
        return ranks.get(ids[pos] << 32 | ids[next_pos[pos]])

    heap = [
        (rank, pos) for pos in range(len(ids)) if (rank := rank_at(pos)) is not None
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        if rank_at(pos) != rank:
            continue
        ids[pos], ids[next_pos[pos]] = int(merged_ids[rank]), None
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for pair_pos in (prev_pos[pos], pos):
            if (rank := rank_at(pair_pos)) is not None:
                heapq.heappush(heap, (rank, pair_pos))
    return [token_id for token_id in ids if token_id is not None]
