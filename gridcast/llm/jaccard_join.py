"""Exact Jaccard self-join on word shingles, using count-vector R-trees.

A single R-tree cannot hold the corpus, so documents are partitioned into *pages* of bounded size.
Each page gets its own tree (``rtree``), whose candidate pairs are verified against the shingles.
Prefix filtering determines which pages must be joined: with all shingles sorted by ascending
frequency, two similar sets must share a prefix shingle (Chaudhuri, Ganti and Kaushik, 2006).

1. Count shingle frequencies. A document whose prefix shingles occur nowhere else has no links.
2. Deduplicate identical texts, keeping the smallest id as the representative.
3. Assign each text a *pivot*, the text with the highest typicality among those it shares a prefix
   shingle with, and hash-partition each pivot's texts into pages.
4. Join each page with itself and its pivot. This connects a near-duplicate cluster of any size in
   linear time.
5. Join pages that share a prefix shingle, unless they are already known to be connected or the
   positional filter rules out a match for sets of their sizes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.components import find_component_roots
from gridcast.llm.frames import (
    select_rows_by_id,
    salted_lookup,
    materialize,
    with_group_aggregates,
)
from gridcast.llm.jaccard_tasks import LINK_SCHEMA, PROFILE_SCHEMA, JoinTasks
from gridcast.llm.shards import SHARD_BYTES, Shards

# Added to each row's size estimate to limit the number of short texts per page.
_ROW_OVERHEAD_BYTES = 2048


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized on ASCII whitespace, ignoring ASCII case. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null, empty and blank texts have no shingles
    and never match. Texts are not truncated. ``page_bytes`` and ``shard_bytes`` control task size
    and do not affect the result.

    Each id must identify one text; duplicate input rows produce duplicate output rows. Rows with
    a null id never match. Other columns are ignored, and empty input produces empty output.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    id_col: str = "doc_id"
    text_col: str = "text"
    page_bytes: int = 1 << 20
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if not 0 < self._ratio <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and shingle_words be at least 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id) per row."""
        profiles = self._profiles(docs)
        labelled = self._label_pages(self._lay_out(profiles), profiles)
        is_pivot_connected = F.col("label") == F.col("pivot")
        # Move texts that are not connected to their pivot to a separate page with its own class.
        page = F.xxhash64("page", is_pivot_connected)
        paged = labelled.withColumns(
            {
                "page": page,
                "class": F.when(is_pivot_connected, F.col("pivot")).otherwise(page),
            }
        )
        members = paged.filter("NOT is_guest")
        page_pairs = _find_candidate_page_pairs(members, self._ratio)
        links = self._join_pages(members, page_pairs, self._tasks.spanning_links)
        # A pivot's id is used as a label on its pages, but its own row may have a different label.
        relabelled = members.filter("doc_id != label").select("doc_id", "label")
        pivot_links = relabelled.join(
            labelled.filter("is_guest").select("doc_id"), "doc_id", "left_semi"
        )
        roots = find_component_roots(links.select("left", "right").union(pivot_links))

        with_roots = salted_lookup(
            members, roots.toDF("label", "root"), ["label"], "doc_id"
        ).select("doc_id", "digest", F.coalesce("root", "label").alias("root"))
        text_classes = with_group_aggregates(
            with_roots, ["root"], "doc_id", class_id=(F.min, "doc_id")
        )
        return _assign_class_ids(profiles, text_classes).withColumnRenamed(
            "class_id", "component_id"
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between distinct texts, and each document's representative.

        The first DataFrame has ``left`` < ``right`` and ``similarity``; the second has ``doc_id``,
        ``n_shingles`` and ``representative_id``. A cluster of n near-duplicates has up to n^2 / 2
        links, so prefer ``components`` when only cluster membership is needed.
        """
        profiles = self._profiles(docs)
        layout = self._lay_out(profiles)
        members = layout.join(_open(profiles), "doc_id").dropDuplicates(["doc_id"])
        singleton_cols = {"label": F.col("doc_id"), "class": F.col("page")}
        members = materialize(members.withColumns(singleton_cols), "pages")
        self_pairs = members.select("page", F.col("page").alias("partner")).distinct()
        page_pairs = _find_candidate_page_pairs(members, self._ratio).union(self_pairs)
        links = self._join_pages(members, page_pairs, self._tasks.all_links)
        classes = _assign_class_ids(
            profiles, members.withColumn("class_id", F.col("doc_id"))
        )
        return links, classes.withColumnRenamed("class_id", "representative_id")

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, preserving all columns."""
        representatives = self.components(docs).filter("doc_id = component_id")
        return select_rows_by_id(docs, representatives, self.id_col, self.text_col)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def _tasks(self) -> JoinTasks:
        return JoinTasks(self._ratio, self.shingle_words)

    def _profiles(self, docs: DataFrame) -> DataFrame:
        shards = Shards.of(docs, self.id_col, self.text_col, self.shard_bytes)
        tasks = self._tasks
        return materialize(
            shards.with_counts(tasks.hashes, tasks.profile, PROFILE_SCHEMA), "profiles"
        )

    def _lay_out(self, profiles: DataFrame) -> DataFrame:
        """Return each text's ``doc_id``, ``pivot``, total pivot ``weight`` and assigned ``page``."""
        grouped_texts = _open(profiles).groupBy(
            "digest", "typicality", "prefix", _estimate_row_bytes().alias("own")
        )
        postings = grouped_texts.agg(F.min("doc_id").alias("doc_id")).select(
            "doc_id", "typicality", "own", F.explode("prefix").alias("shingle")
        )
        pivot_priority = F.struct("typicality", "doc_id")
        candidates = with_group_aggregates(
            postings, ["shingle"], "doc_id", best=(F.max, pivot_priority)
        )
        with_pivots = candidates.groupBy("doc_id", "own").agg(
            F.max("best")["doc_id"].alias("pivot")
        )
        with_weights = with_group_aggregates(
            with_pivots, ["pivot"], "doc_id", weight=(F.sum, "own")
        )
        bucket = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("weight") / self.page_bytes))
        page = F.xxhash64("pivot", bucket).alias("page")
        return materialize(
            with_weights.select("doc_id", "pivot", "weight", page), "layout"
        )

    def _label_pages(self, layout: DataFrame, profiles: DataFrame) -> DataFrame:
        """Join each page with itself and its pivot. Texts that share a ``label`` are connected."""
        pivot_replicas = layout.withColumn("doc_id", F.col("pivot")).distinct()
        assignments = layout.withColumn("is_guest", F.lit(False)).unionByName(
            pivot_replicas.withColumn("is_guest", F.lit(True))
        )
        page_rows = assignments.join(_open(profiles).drop("typicality"), "doc_id")
        page_rows = page_rows.withColumn("label", F.col("doc_id"))
        tasks = self._tasks

        def label_page(page: pa.Table) -> pa.Table:
            return tasks.label_page(page)

        return materialize(
            page_rows.groupBy("page").applyInArrow(label_page, page_rows.schema),
            "pages",
        )

    def _join_pages(
        self,
        members: DataFrame,
        page_pairs: DataFrame,
        find_links: Callable[[pa.Table], pa.Table],
    ) -> DataFrame:
        """Find links between the labels of each page pair, indexing the larger page.

        Probe pages are batched to about ``page_bytes``, so no task gets more than a few pages.
        """
        page_sizes = members.groupBy("page").agg(
            F.sum(_estimate_row_bytes()).alias("weight")
        )
        sized_pairs = page_pairs.join(page_sizes, "page").join(
            page_sizes.toDF("partner", "other"), "partner"
        )
        left = F.struct("weight", "page")
        right = F.struct(F.col("other").alias("weight"), F.col("partner").alias("page"))
        larger = F.greatest(left, right)
        smaller = F.least(left, right)
        probe_pages = sized_pairs.select(larger.page.alias("host"), smaller.alias("by"))
        n_batches = F.ceil(
            F.sum("by.weight").over(Window.partitionBy("host")) / self.page_bytes
        )
        batched = probe_pages.select(
            "host", F.pmod("by.page", n_batches).alias("batch"), "by.page"
        )
        probe_pages = materialize(batched, "visits")
        indexed_pages = probe_pages.select(
            "host", "batch", F.col("host").alias("page")
        ).distinct()
        assignments = indexed_pages.withColumn("is_probe", F.lit(False)).unionByName(
            probe_pages.withColumn("is_probe", F.lit(True))
        )
        batch_rows = assignments.join(members.select("page", "label", "text"), "page")

        def join_batch(batch: pa.Table) -> pa.Table:
            return find_links(batch)

        return batch_rows.groupBy("host", "batch").applyInArrow(join_batch, LINK_SCHEMA)


def _estimate_row_bytes() -> Column:
    return F.length("text").cast("long") + _ROW_OVERHEAD_BYTES


def _open(profiles: DataFrame) -> DataFrame:
    return profiles.filter("digest IS NOT NULL")


def _find_candidate_page_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``page``, ``partner``) pairs from different classes that may contain a link.

    Two sets can only overlap from their first common shingle onward, so its position gives an
    upper bound, ``reach``, on the size of a matching set (Xiao, Wang, Lin and Yu, 2008). This
    positional filter prunes the many texts that only share a template. Only pages outside a
    shingle's largest class probe for partners, which avoids pairing pages within one large class.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
    max_overlap = f"{min_overlap} + from_last"
    max_partner_size = F.expr(
        f"({max_overlap}) * {numerator + denominator} div {numerator} - n_shingles"
    )
    postings = members.select(
        "*", F.posexplode(F.reverse("prefix")).alias("from_last", "shingle")
    )
    page_postings = postings.groupBy("shingle", "page", "class", "weight").agg(
        F.min("n_shingles").alias("size"), F.max(max_partner_size).alias("reach")
    )
    page_postings = with_group_aggregates(
        page_postings,
        ["shingle"],
        "page",
        heaviest=(F.max, F.struct("weight", "class")),
        lightest=(F.min, F.struct("weight", "class")),
        least_size=(F.min, "size"),
        most_reach=(F.max, "reach"),
    )
    candidate_filter = (
        "heaviest != lightest AND reach >= least_size AND size <= most_reach"
    )
    is_probe = F.expr("class != heaviest.class AS seeks")
    page_postings = page_postings.filter(candidate_filter).select(
        "shingle", "page", "class", "size", "reach", is_probe
    )
    page_postings = materialize(page_postings, "holders")
    partners = page_postings.selectExpr(
        "shingle", "page AS partner", "struct(*) AS other"
    )
    candidates = page_postings.filter("seeks").join(partners, "shingle")
    candidates = candidates.filter(
        "class != other.class AND size <= other.reach AND other.size <= reach"
    )
    pair_cols = F.least("page", "partner").alias("page"), F.greatest(
        "page", "partner"
    ).alias("partner")
    return candidates.select(*pair_cols).distinct()


def _assign_class_ids(profiles: DataFrame, text_classes: DataFrame) -> DataFrame:
    """Assign each document the ``class_id`` of its text, or its own id if it cannot be linked."""
    by_digest = materialize(
        text_classes.groupBy("digest").agg(F.min("class_id").alias("class_id")),
        "classes",
    )
    linkable = salted_lookup(_open(profiles), by_digest, ["digest"], "doc_id")
    singletons = profiles.filter("digest IS NULL").select(
        "doc_id", "n_shingles", "doc_id"
    )
    return linkable.select("doc_id", "n_shingles", "class_id").union(singletons)
