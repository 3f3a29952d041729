from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from cohortmail.llm import frames, jaccard_join
from cohortmail.llm.arrays import lengths_to_offsets
from cohortmail.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from cohortmail.llm.queries import near_duplicates
from cohortmail.llm.set_segments import CandidateSearch, Sets, SizeBands
from cohortmail.sources.folders import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edited,
    make_docs_df,
    ascii_lower,
    prose,
    split_words,
)
from tests.support import to_multiset, settings


def get_shingles(text, width=5):
    words = tuple(split_words(ascii_lower(text)))
    return {
        words[n : n + width] for n in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(a, b, threshold):
    return bool(a) and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))


def brute_force_clusters(docs, threshold=0.8, width=5):
    shingle_sets = [get_shingles(text, width) for _, text in docs]
    labels = np.arange(len(docs))
    for a, b in combinations(range(len(docs)), 2):
        if labels[a] != labels[b] and is_similar(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            labels[labels == labels[b]] = labels[a]
    for n, (doc_id, _) in enumerate(docs):
        member_ids = {
            docs[member][0] for member in np.flatnonzero(labels == labels[n])
        } - {None}
        yield doc_id, len(shingle_sets[n]), min(member_ids, default=None)


def generate_near_duplicates(seed):
    """Generate star and chain clusters of near-threshold texts of varied length, plus edge cases."""
    rng = Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for n_words in (6, 9, 14, 30, 70, 150, 400):
        base_text = chained_text = prose(rng, n_words)
        for _ in range(14):
            chained_text = edited(rng, chained_text, 1 + n_words // 60)
            extended_text = (
                f"{base_text} {prose(rng, rng.randint(0, 1 + n_words // 3))}"
            )
            texts += [
                chained_text,
                extended_text,
                edited(rng, base_text, rng.randint(0, 1 + n_words // 30)),
            ]
    rng.shuffle(texts)
    docs = list(enumerate(texts, start=-9))
    return [
        *docs,
        *docs[:4],
        (docs[5][0], texts[6]),
        (None, texts[7]),
        (None, "all alone"),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_candidate_search_finds_all_similar_pairs_and_few_disjoint_pairs(threshold):
    rng, sets = np.random.default_rng(1), []
    for size in [*range(1, 60), 200, 777]:
        pool = rng.integers(0, 2**64, 2 * size + 1, np.uint64)
        max_size = int(size / threshold)
        n_swapped = int(size * (1 - threshold) / (1 + threshold))
        sets += [
            pool[:size],
            pool[:max_size],
            pool[: max_size + 1],
            pool[n_swapped : size + n_swapped],
        ]
    flat_sets = Sets(
        np.concatenate([np.sort(tokens) for tokens in sets]),
        lengths_to_offsets(list(map(len, sets))),
    )
    segments = SizeBands(threshold).cut(flat_sets)
    search = CandidateSearch(segments, segments)
    candidate_pairs = {
        (a, b)
        for segmentation, a in enumerate(segments.sets)
        for b in search.candidates(segmentation)
    }

    sets = [set(tokens.tolist()) for tokens in sets]
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] != sets[b] and is_similar(sets[a], sets[b], threshold):
            assert {(a, b), (b, a)} <= candidate_pairs
    assert (
        sum(sets[a].isdisjoint(sets[b]) for a, b in candidate_pairs)
        < 0.02 * len(sets) ** 2
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.55, 0.8])
@pytest.mark.parametrize("spread_bits", [60, 62, 64])
def test_candidate_search_has_no_false_negatives_with_skewed_segments(
    threshold, spread_bits
):
    universe = np.sort(
        np.random.default_rng(2).integers(0, 2**spread_bits, 9, np.uint64)
    )
    subsets = [
        subset for size in range(1, 10) for subset in combinations(universe, size)
    ]
    flat_sets = Sets(
        np.concatenate(subsets), lengths_to_offsets(list(map(len, subsets)))
    )
    segments = SizeBands(threshold).cut(flat_sets)
    search = CandidateSearch(segments, segments)
    candidate_pairs = {
        (a, b)
        for segmentation, a in enumerate(segments.sets)
        for b in search.candidates(segmentation)
    }

    for (a, set_a), (b, set_b) in combinations(enumerate(map(set, subsets)), 2):
        if is_similar(set_a, set_b, threshold):
            assert {(a, b), (b, a)} <= candidate_pairs


@pytest.mark.parametrize(
    ("threshold", "width", "shard_tokens"),
    [(0.8, 5, 1 << 17), (0.8, 5, 200), (0.6, 2, 500)],
)
def test_groups_match_brute_force(spark, threshold, width, shard_tokens):
    docs = generate_near_duplicates(shard_tokens)
    groups_df = find_near_duplicate_groups(
        make_docs_df(spark, docs), threshold, width, shard_tokens
    )
    assert to_multiset(groups_df) == to_multiset(
        brute_force_clusters(docs, threshold, width)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    docs = list(enumerate(text for _, text in generate_near_duplicates(4)))
    canonical_ids = {}
    for doc_id, text in docs:
        canonical_ids.setdefault(frozenset(get_shingles(text)), doc_id)
    del canonical_ids[frozenset()]

    pairs_df, membership_df = find_similar_pairs(
        make_docs_df(spark, docs), shard_tokens=500
    )
    assert to_multiset(membership_df) == to_multiset(
        (n, canonical_ids.get(frozenset(get_shingles(t)), n)) for n, t in docs
    )
    assert to_multiset(pairs_df) == to_multiset(
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if is_similar(a, b, 0.8)
    )


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    words = [f"w{n}" for n in range(15)]
    long_text = prose(Random(2), 250_000)
    expected = [
        (1, " ".join(words[:12])),
        (3, "a b"),
        (5, None),
        (6, ""),
        (7, long_text),
        (9, "b a"),
    ]
    duplicates = [
        (2, " ".join(words[:14])),
        (3, "a b"),
        (4, "A  B"),
        (8, f"{long_text} end"),
        (None, "a b"),
    ]
    assert to_multiset(
        drop_near_duplicates(make_docs_df(spark, duplicates + expected))
    ) == to_multiset(make_docs_df(spark, expected))


def test_visit_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    rng = Random(3)
    visit_counts = []
    original_connect = jaccard_join._connect
    base_text = prose(rng, 200)
    docs = [(n, edited(rng, base_text, 1)) for n in range(3000)]

    def connect_spy(members_df, visits_df, *args):
        visit_counts.append(visits_df.count())
        return original_connect(members_df, visits_df, *args)

    monkeypatch.setattr(jaccard_join, "_connect", connect_spy)
    groups_df = find_near_duplicate_groups(
        make_docs_df(spark, docs), shard_tokens=10_000
    )
    assert to_multiset(groups_df.select("component_id")) == {(0,): 3000}
    assert sum(visit_counts) <= 2 * 3000


def test_bloom_filter_prunes_non_candidate_texts_before_shuffle(
    spark, corpus_dir, monkeypatch
):
    plans = []

    def materialize_spy(df, scratch=None):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df, scratch)

    monkeypatch.setattr(frames, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        near_duplicates(spark, corpus_dir)
    [shingle_plan] = [plan for plan in plans if "MapInArrow shingle" in plan]
    assert "might_contain" in shingle_plan


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).isEmpty()


def test_groups_match_brute_force_on_generated_corpus(spark, corpus_dir, small_docs):
    assert to_multiset(near_duplicates(spark, corpus_dir)) == to_multiset(
        brute_force_clusters(small_docs)
    )
