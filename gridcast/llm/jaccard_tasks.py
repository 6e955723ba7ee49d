"""Executor-side functions of the Jaccard join, applied per shard, page or batch of page pairs."""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow as pa

from gridcast.llm.arrays import Texts, list_sums
from gridcast.llm.shards import CorpusCounts
from gridcast.llm.shingles import ShingleSets, compute_shingle_hashes

# The last four columns are null for documents that cannot be linked.
PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, "
    "digest binary, typicality double, prefix array<long>, text binary"
)
LINK_SCHEMA = "left long, right long, similarity double"


@dataclass(frozen=True)
class JoinTasks:
    """Task functions for a join with a given similarity threshold and shingle size."""

    threshold: Fraction
    shingle_words: int

    def hashes(self, texts: Texts) -> np.ndarray:
        """Return the hashes of each text's distinct shingles."""
        return compute_shingle_hashes(texts, self.shingle_words)[0]

    def profile(self, shard: pa.Table, counts: CorpusCounts) -> pa.Table:
        """Compute each document's shingle count and the prefix shingles it shares with others."""
        texts, (numerator, denominator) = (
            Texts.of(shard["text"]),
            self.threshold.as_integer_ratio(),
        )
        hashes, offsets = compute_shingle_hashes(texts, self.shingle_words)
        sizes = np.diff(offsets)
        frequency = counts.of(hashes)
        prefix_sizes = sizes * (denominator - numerator) // denominator + (sizes > 0)
        n_unique = list_sums(frequency == 1, offsets)
        is_linkable = (n_unique < prefix_sizes) & shard["doc_id"].is_valid().to_numpy()
        digest, typicality, prefix, text = ([None] * len(texts) for _ in range(4))
        for row in np.flatnonzero(is_linkable):
            doc_slice = slice(offsets[row], offsets[row + 1])
            rarest = np.argsort(frequency[doc_slice], kind="stable")[
                : prefix_sizes[row]
            ]
            typicality[row] = np.log(frequency[doc_slice][rarest]).mean()
            prefix[row] = hashes[doc_slice][rarest[n_unique[row] :]].view(np.int64)
            text[row] = b" ".join(texts[row].lower().split())
            digest[row] = sha256(text[row]).digest()
        columns = {
            "digest": digest,
            "typicality": typicality,
            "prefix": prefix,
            "text": text,
        }
        return pa.table({"doc_id": shard["doc_id"], "n_shingles": sizes, **columns})

    def label_page(self, page: pa.Table) -> pa.Table:
        """Label each connected component with the id of one member, preferring the pivot."""
        row_ids = page["doc_id"].to_numpy()
        ids, first_rows = np.unique(row_ids, return_index=True)
        if len(ids) == 1:
            return page
        pivot_idx = np.searchsorted(ids, page["pivot"][0].as_py())
        indices, labels = np.arange(len(ids)), ids.copy()
        self._connect(
            page["text"].take(first_rows), np.roll(indices, -pivot_idx), indices, labels
        )
        labels[labels == labels[pivot_idx]] = ids[pivot_idx]
        row_labels = pa.array(labels[np.searchsorted(ids, row_ids)])
        return page.set_column(
            page.column_names.index("label"), page.field("label"), row_labels
        )

    def spanning_links(self, batch: pa.Table) -> pa.Table:
        """Return a spanning forest over the labels connected by the probe rows' matches."""
        probes, indexed = _split_join_sides(batch)
        labels = batch["label"].to_numpy().copy()
        return _build_link_table(self._connect(batch["text"], probes, indexed, labels))

    def all_links(self, batch: pa.Table) -> pa.Table:
        """Return every link exactly once. Within a page, a text only matches larger ids."""
        (probes, indexed), ids = _split_join_sides(batch), batch["label"].to_numpy()
        is_cross_page = batch["page"].to_numpy() != batch["host"].to_numpy()
        matches = ShingleSets(Texts.of(batch["text"]), self.shingle_words).join(
            probes,
            indexed,
            self.threshold,
            lambda row: (ids[indexed] > ids[row]) | is_cross_page[row],
        )
        links = [
            (*sorted((ids[probe], matched_id)), score)
            for probe, matched_rows, similarity in matches
            for matched_id, score in zip(ids[matched_rows], similarity)
        ]
        return _build_link_table(links)

    def _connect(
        self,
        texts: pa.ChunkedArray,
        probes: np.ndarray,
        indexed: np.ndarray,
        labels: np.ndarray,
    ) -> list[tuple]:
        """Merge the labels of similar texts in place and return one link per merge."""
        matches = ShingleSets(Texts.of(texts), self.shingle_words).join(
            probes, indexed, self.threshold, lambda row: labels[indexed] != labels[row]
        )
        links = []
        for probe, matched_rows, similarity in matches:
            matched_labels, first_indices = np.unique(
                labels[matched_rows], return_index=True
            )
            links += [
                (labels[probe], *link)
                for link in zip(matched_labels, similarity[first_indices])
            ]
            labels[np.isin(labels, matched_labels)] = labels[probe]
        return links


def _split_join_sides(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    is_probe = batch["is_probe"].to_numpy()
    return np.flatnonzero(is_probe), np.flatnonzero(~is_probe)


def _build_link_table(links: list[tuple]) -> pa.Table:
    rows = np.array(
        links, [("left", np.int64), ("right", np.int64), ("similarity", np.float64)]
    )
    return pa.table({name: rows[name] for name in rows.dtype.names})
