from collections import Counter
from itertools import groupby
from math import inf
from random import Random

import numpy as np
import pytest

from cohortmail.llm import excerpts
from cohortmail.llm.queries import repeated_bytes, repeated_passages
from cohortmail.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from cohortmail.llm.suffix_dedup import remove_repeated_bytes, find_tied_suffixes
from tests.llm.support import (
    digest,
    make_docs_df,
    generate_overlapping_docs,
    prose,
    split_words,
)
from tests.support import to_multiset


def sliding_windows(tokens, window):
    return [tokens[n : n + window] for n in range(len(tokens) - window + 1)]


def remove_windows(tokens, starts, window):
    """Remove the given windows; return (token count, removed count, removed spans, kept tokens)."""
    removal_mask = np.zeros(len(tokens), bool)
    for start in starts:
        removal_mask[start : start + window] = True
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(tokens)), removal_mask.__getitem__)
        if is_removed
    ]
    kept_tokens = [
        token
        for token, is_removed in zip(tokens, removal_mask, strict=True)
        if not is_removed
    ]
    return (
        len(tokens),
        int(removal_mask.sum()),
        [(run[0], run[-1] + 1) for run in runs],
        kept_tokens,
    )


def reference_byte_dedup(docs, window):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        ngram for _, data in encoded_docs for ngram in sliding_windows(data, window)
    )
    for doc_id, data in encoded_docs:
        starts = [
            n
            for n, ngram in enumerate(sliding_windows(data, window))
            if counts[ngram] > 1
        ]
        *stats, kept_bytes = remove_windows(data, starts, window)
        yield doc_id, *stats, bytes(kept_bytes)


def reference_passage_dedup(docs, window):
    ranked_docs = [
        (i, inf if i is None else i, tuple(split_words(text))) for i, text in docs
    ]
    min_ranks = {}
    for _, rank, words in ranked_docs:
        min_ranks.update(
            {
                ngram: min(min_ranks.get(ngram, inf), rank)
                for ngram in sliding_windows(words, window)
            }
        )
    for doc_id, rank, words in ranked_docs:
        starts = [
            n
            for n, ngram in enumerate(sliding_windows(words, window))
            if min_ranks[ngram] < rank
        ]
        yield doc_id, *remove_windows(words, starts, window)


def collect_passage_results(deduped_df):
    rows = deduped_df.select(
        "doc_id", "n_words", "n_removed", "removed_spans", "text"
    ).collect()
    return to_multiset((*row[:-1], split_words(row.text)) for row in rows)


def collect_byte_results(deduped_df):
    return to_multiset(
        deduped_df.select(
            "doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"
        )
    )


@pytest.mark.parametrize("depth", [8, 13, 24])
def test_radix_sort_returns_repeated_suffixes_in_order(depth):
    data = bytes(Random(depth).choices(b"\x01\xfe", [9, 1], k=3000))
    windows = sliding_windows(data, depth)
    counts = Counter(windows)
    suffixes = np.arange(len(windows))
    tied_suffixes = find_tied_suffixes(
        np.frombuffer(data, np.uint8), suffixes, np.zeros_like(suffixes), depth
    )
    assert [windows[n] for n in tied_suffixes] == sorted(
        ngram for ngram in windows if counts[ngram] > 1
    )
    assert len(set(tied_suffixes)) == len(tied_suffixes)


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_yields_every_residue(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(("window", "max_bucket"), [(200, 2000), (9, 2000), (45, 6)])
def test_repeated_bytes_match_brute_force(spark, window, max_bucket):
    rng = Random(1)
    full_window, short_window = (
        rng.randbytes(window).hex()[: window - n] for n in (0, 1)
    )
    docs = generate_overlapping_docs(window, 80, window // 4 + 4)
    docs += [
        (-7, f"<{full_window}>({short_window})"),
        (-8, f"[{full_window}]{{{short_window}}}"),
        (-9, full_window),
    ]
    deduped_df = remove_repeated_bytes(make_docs_df(spark, docs), window, max_bucket)
    assert collect_byte_results(deduped_df) == to_multiset(
        reference_byte_dedup(docs, window)
    )


@pytest.mark.parametrize(("window", "max_bucket"), [(50, 2000), (3, 2000), (20, 6)])
def test_repeated_passages_match_brute_force(spark, window, max_bucket):
    docs = generate_overlapping_docs(window, 80, window + 2)
    deduped_df = remove_repeated_passages(make_docs_df(spark, docs), window, max_bucket)
    assert collect_passage_results(deduped_df) == to_multiset(
        reference_passage_dedup(docs, window)
    )


def test_single_window_passage_is_detected_at_every_alignment_pair(spark):
    docs = []
    for pair in range(2 * 31 * 31):
        passage = [f"p{pair}.{n}" for n in range(49 + pair % 2)]
        for offset in divmod(pair // 2, 31):
            docs.append((len(docs), " ".join([f"own{len(docs)}"] * offset + passage)))
    modified_df = remove_repeated_passages(make_docs_df(spark, docs)).filter(
        "n_removed > 0"
    )
    assert to_multiset(modified_df.select("doc_id", "n_removed")) == to_multiset(
        (n, 50) for n, _ in docs[3::4]
    )


def test_passage_dedup_preserves_whitespace_and_other_columns(spark):
    docs = [
        (1, "a b c"),
        (2, " x\ty\na\nb  c z\n"),
        (3, "x a b c "),
        (4, None),
        (5, "a b c"),
    ]
    rows = (
        remove_repeated_passages(make_docs_df(spark, docs), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["a b c", " x\ty\nz\n", "x ", None, ""]
    assert {(row.found, row.kept) for row in rows} == {("extra", "extra")}


def test_deduplicates_texts_longer_than_a_batch(spark):
    rng = Random(2)
    passage = prose(rng, 60)
    long_texts = [
        f"{prose(rng, 150_000)} {n} {passage} {n} {prose(rng, 99_000)}" for n in (1, 2)
    ]
    docs_df = make_docs_df(spark, [*enumerate(long_texts), (2, "z" * 1_200_000)])
    bytes_removed_df = (
        remove_repeated_bytes(docs_df).orderBy("doc_id").select("n_removed")
    )
    assert bytes_removed_df.collect() == [
        (len(passage) + 2,),
        (len(passage) + 2,),
        (1_200_000,),
    ]
    words_removed_df = (
        remove_repeated_passages(docs_df).orderBy("doc_id").select("n_removed")
    )
    assert words_removed_df.collect() == [(0,), (60,), (0,)]


def test_bucket_size_is_bounded_when_all_documents_share_a_passage(spark, monkeypatch):
    rng = Random(3)
    max_bucket_sizes = []
    original_repeated_runs = excerpts._repeated_runs
    passage = prose(rng, 30)
    docs = [(n, f"{prose(rng, n % 17)} {passage} {prose(rng, 9)}") for n in range(3000)]

    def repeated_runs_spy(df, matcher):
        bucket_sizes_df = df.filter("tokens IS NOT NULL").groupBy("key").count()
        max_bucket_sizes.append(bucket_sizes_df.agg({"count": "max"}).first()[0])
        return original_repeated_runs(df, matcher)

    monkeypatch.setattr(excerpts, "_repeated_runs", repeated_runs_spy)
    deduped_df = remove_repeated_passages(
        make_docs_df(spark, docs), window=20, max_bucket=100
    )
    assert collect_passage_results(deduped_df) == to_multiset(
        reference_passage_dedup(docs, 20)
    )
    assert max_bucket_sizes[0] <= 100


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_docs_df(spark, [])).isEmpty()


def test_reports_match_brute_force_on_generated_corpus(spark, corpus_dir, small_docs):
    assert to_multiset(repeated_bytes(spark, corpus_dir)) == to_multiset(
        (*stats, len(spans), digest(kept_tokens))
        for *stats, spans, kept_tokens in reference_byte_dedup(small_docs, 200)
    )
    assert to_multiset(repeated_passages(spark, corpus_dir)) == to_multiset(
        (*stats, digest(" ".join(kept_tokens)))
        for *stats, _, kept_tokens in reference_passage_dedup(small_docs, 50)
    )
