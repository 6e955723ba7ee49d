"""Test that mixing keeps each source within one block of its target share at every slot."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridcast.llm.mixing import mix_sources, pfair_period, schedule_sources
from gridcast.llm.pfair import Cohort, PfairSchedule
from tests.llm.corpora import documents


def make_corpus(spark, sizes, **columns):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(spark, [None] * len(sources), source=sources, **columns)


def max_mixing_lag(source_order, weights):
    counts, max_lag = Counter(), 0
    for slot, source in enumerate(source_order, 1):
        counts[source] += 1
        max_lag = max(
            max_lag,
            *(abs(weight * slot - counts[name]) for name, weight in weights.items()),
        )
    return max_lag


@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_lag_stays_below_one_block(shares):
    by_slot = {
        slot: source
        for source, slots in enumerate(pfair_period(shares))
        for slot in slots
    }
    weights = {
        source: Fraction(share, sum(shares)) for source, share in enumerate(shares)
    }
    assert (
        max_mixing_lag([by_slot[slot] for slot in range(sum(shares))] * 2, weights) < 1
    )


def test_slots_match_global_earliest_deadline_first(spark):
    sizes = {"web": 900, "books": 200, None: 101}
    weights = {"web": 5, "books": 3, None: 3}
    rows = schedule_sources(make_corpus(spark, sizes), weights, block_size=2).collect()
    expected, counts = [], Counter()
    while True:
        released = [
            name
            for name in sizes
            if counts[name] * 11 // weights[name] <= len(expected)
        ]
        source = min(
            released, key=lambda name: -(-(counts[name] + 1) * 11 // weights[name])
        )
        if 2 * counts[source] >= sizes[source]:
            break
        expected.append((len(expected), source, counts[source]))
        counts[source] += 1
    assert (
        sorted({(row.slot, row.source, row.block) for row in rows if row.selected})
        == expected
    )
    assert len({row.position for row in rows}) == len(rows) == 1201
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_small_sources_are_upweighted_by_default(spark):
    docs = make_corpus(spark, {"hot": 1600, "mid": 400, "rare": 100})
    rows = schedule_sources(docs, max_lift=3, block_size=1).collect()
    weights = {row.source: row.target_weight for row in rows}
    assert weights == pytest.approx(
        {"hot": 4 / 7, "mid": 2 / 7, "rare": 1 / 7}, abs=1e-4
    )
    mixed = mix_sources(docs.repartition(7), max_lift=3, block_size=1).collect()
    expected_order = sorted((row.position, row.doc_id) for row in rows if row.selected)
    assert [row.doc_id for row in mixed] == [doc_id for _, doc_id in expected_order]
    assert max_mixing_lag([row.source for row in mixed], weights) < 1
    assert Counter(row.source for row in mixed)["rare"] == 100


@given(
    st.lists(
        st.builds(Cohort, *(st.integers(1, limit) for limit in (4, 12, 60))), max_size=6
    ),
    st.integers(1, 40),
)
def test_partitioned_schedule_matches_earliest_deadline_first(cohorts, n_ranges):
    sources = [cohort for cohort in cohorts for _ in range(cohort.n_sources)]
    period = sum(source.share for source in sources)
    expected = {}
    for _, source, block, slot in sorted(
        (-(-(block + 1) * period // share), source, block, block * period // share)
        for source, (_, n_blocks, share) in enumerate(sources)
        for block in range(n_blocks)
    ):
        while slot in expected:
            slot += 1
        expected[slot] = source, block
    schedule = PfairSchedule(cohorts)
    slot_ranges = schedule.stretches(n_ranges)
    tasks = zip(slot_ranges, schedule.backlogs(map(schedule.free_slots, slot_ranges)))
    scheduled_blocks = (block for task in tasks for block in schedule.blocks(*task))
    actual = [
        (slot, (source, block)) for source, _, block, _, _, slot, _ in scheduled_blocks
    ]
    assert actual == sorted(expected.items())


def test_tiny_sources_have_their_own_weights_and_blocks(spark):
    sizes = {"a": 36} | {f"tiny{n}": 1 for n in range(36)}
    rows = schedule_sources(make_corpus(spark, sizes)).collect()
    weights = {row.source: row.target_weight for row in rows}
    assert weights == dict.fromkeys(sizes, 1 / 42) | {"a": 6 / 42}
    assert len({row.position for row in rows}) == len(rows) == 72
    assert len({row.slot for row in rows}) == 9 + 36
    tiny_sources = sorted(
        (row.slot, row.source) for row in rows if row.selected and row.source != "a"
    )
    assert [source for _, source in tiny_sources] == sorted(sizes.keys() - {"a"})


def test_dominant_source_does_not_starve_long_tail(spark):
    sizes = {"hot": 8000} | {f"small{n}": 8 for n in range(2000)}
    rows = schedule_sources(make_corpus(spark, sizes)).collect()
    total = sum(size**0.5 for size in sizes.values())
    weights = {row.source: row.target_weight for row in rows}
    assert weights == pytest.approx(
        {name: size**0.5 / total for name, size in sizes.items()}
    )
    selected_counts = Counter(row.source for row in rows if row.selected)
    assert abs(selected_counts["hot"] - weights["hot"] * selected_counts.total()) < 4
    assert selected_counts == sizes | {"hot": selected_counts["hot"]}
    assert len({row.position for row in rows}) == len(rows) == 24_000
    assert all(row.release <= row.slot < row.deadline for row in rows)
    blocks = sorted({(row.slot, row.source, row.block) for row in rows if row.selected})
    assert [slot for slot, _, _ in blocks] == list(range(len(blocks)))
    for slot, source, block in blocks:
        assert weights[source] * slot - 1 < block < weights[source] * (slot + 1)


def test_small_explicit_weight_is_not_rounded_up(spark):
    docs = make_corpus(spark, {"a": 8, "b": 8})
    rows = schedule_sources(docs, {"a": 1 - 1e-7, "b": 1e-7}).collect()
    assert min(row.target_weight for row in rows) == pytest.approx(1e-7)
    with pytest.raises(ValueError, match="too far apart"):
        schedule_sources(docs, {"a": 1, "b": 1e-30})


@pytest.mark.parametrize("n_stray", [1, 20])
def test_tiny_source_does_not_truncate_mix(spark, n_stray):
    docs = make_corpus(spark, {"web": 10_000, "stray": n_stray})
    assert mix_sources(docs).count() >= 5000


def test_handles_unweighted_sources_and_weights_for_missing_sources(spark):
    docs = make_corpus(spark, {"a": 8, "b": 3, "c": 2})
    rows = schedule_sources(docs, {"a": 0.5, "b": 0, "absent": 0.5}).collect()
    actual = Counter(
        (row.source, row.target_weight, row.selected, row.slot is None) for row in rows
    )
    assert actual == {
        ("a", 1, True, False): 8,
        ("b", 0, False, True): 3,
        ("c", 0, False, True): 2,
    }
    assert mix_sources(docs, weights={"absent": 1}).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        schedule_sources(docs, {"a": -1})


def test_handles_duplicates_null_ids_long_texts_and_column_collisions(spark):
    extra_cols = {
        name: ["mine"] * 4 for name in ("slot", "rank", "stream", "row", "a.b")
    }
    texts = ["", "", None, "x" * 10**6]
    docs = documents(spark, texts, [1, 1, None, None], source=["a"] * 4, **extra_cols)
    assert sorted(row.position for row in schedule_sources(docs).collect()) == [
        0,
        1,
        2,
        3,
    ]
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert [row.slot for row in mixed.collect()] == ["mine"] * 4


def test_empty_input_returns_no_rows(spark):
    assert schedule_sources(make_corpus(spark, {"a": 1}).limit(0)).collect() == []
