from collections import Counter
from dataclasses import replace
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pytest

from cohortmail.llm.lm_scoring import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from cohortmail.llm.log_bilinear import Model, NoiseDistribution, ModelShape
from cohortmail.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    ascii_lower,
    prose,
    split_words,
)
from tests.support import to_multiset

SHAPE = ModelShape(n_tokens=11, dimension=3, context=2)


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def expected_unigram_stats(text, counts):
    tokens = tokenize(text)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    base_score = sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(base_score, 1e-9),
    )


def make_random_model(rng):
    return Model(
        SHAPE, rng.normal(size=sum(n_rows * n_cols for n_rows, n_cols in SHAPE.tables))
    )


def test_probabilities_sum_to_one_in_every_context():
    model = make_random_model(np.random.default_rng(1))
    for context in ([0, 3], [10, 10], [11, 11]):
        log_probs = model.log_probabilities(np.tile(context, (11, 1)), np.arange(11))
        assert np.exp(log_probs).sum() == pytest.approx(1)


def test_contexts_do_not_cross_document_boundaries():
    contexts = SHAPE.contexts(np.array([1, 2, 3, 4, 5, 6]), np.array([0, 3, 4, 6]))
    assert contexts.tolist() == [[11, 11], [1, 11], [2, 1], [11, 11], [11, 11], [5, 11]]


def test_noise_is_sampled_within_class_by_frequency():
    noise = NoiseDistribution(SHAPE, np.arange(1, 12))
    [samples] = noise.draw(np.array([1]), 100_000, np.random.default_rng(2))
    expected = np.exp(noise.log_chances) * [n >= 11 or n % 3 == 1 for n in range(14)]
    assert np.bincount(samples) / 100_000 == pytest.approx(expected, abs=0.01)


def test_noise_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    noise = NoiseDistribution(SHAPE, np.arange(1, 12))
    n_noise = 2
    model = make_random_model(rng)
    contexts = rng.integers(12, size=(11, 2))
    tokens = np.arange(11)
    samples = noise.draw(np.arange(3), n_noise, np.random.default_rng(4))

    def compute_loss(params):
        input_weights, position_weights, output_weights = SHAPE.split(params)
        total = 0
        for context, token in zip(contexts, tokens, strict=True):
            scores = output_weights @ np.append(
                input_weights[context].ravel() @ position_weights, 1
            )
            odds = np.exp(scores - noise.log_chances) / n_noise
            total += np.log1p(1 / odds[[token, 11 + token % 3]]).sum()
            total += np.log1p(odds[samples[token % 3]]).sum()
        return total

    steps = 1e-6 * np.eye(len(model.values))
    numeric_grad = [
        (compute_loss(model.values + step) - compute_loss(model.values - step)) / 2e-6
        for step in steps
    ]
    analytic_grad = model.gradient(
        contexts, tokens, noise, n_noise, np.random.default_rng(4)
    )
    assert analytic_grad == pytest.approx(numeric_grad, abs=1e-4)


def test_model_learns_word_order(spark):
    rng = Random(5)

    def generate_cyclic_sequence():
        start = rng.randrange(30)
        return [f"n{(start + step) % 30}" for step in range(100)]

    docs = [(n, " ".join(generate_cyclic_sequence())) for n in range(600)]
    model = train_language_model(
        make_docs_df(spark, docs), TrainingConfig(batch_tokens=256)
    )
    words = generate_cyclic_sequence()
    eval_docs = [(0, " ".join(words)), (1, " ".join(rng.sample(words, len(words))))]
    ordered, shuffled = sorted(
        score_documents(make_docs_df(spark, eval_docs), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > ordered.base_score / 5
    assert shuffled.score < shuffled.base_score


def test_edge_case_scores_match_for_in_memory_and_joined_counts(spark):
    rng = Random(6)
    training_docs = list(
        enumerate([*EDGE_CASE_TEXTS, prose(rng, 900, 300), "a b " * 99])
    )
    docs = [
        *training_docs,
        *training_docs[3:5],
        (None, "new w1"),
        (3, prose(rng, 300_000)),
    ]
    counts = Counter(token for _, text in training_docs for token in tokenize(text))
    expected = [
        (doc_id, *expected_unigram_stats(text, counts)) for doc_id, text in docs
    ]

    def train_and_score(config):
        model = train_language_model(make_docs_df(spark, training_docs), config)
        return sorted(
            score_documents(make_docs_df(spark, docs), model).collect(),
            key=lambda r: str(r[:3]),
        )

    config = TrainingConfig(vocabulary=3, rounds=1)
    in_memory_rows = train_and_score(config)
    joined_rows = train_and_score(replace(config, common_tokens=3))
    assert [row[:4] for row in joined_rows] == sorted(
        expected, key=lambda row: str(row[:3])
    )
    assert [row.score for row in joined_rows] == pytest.approx(
        [row.score for row in in_memory_rows]
    )
    assert all(row.score < 0 for row in in_memory_rows)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(make_docs_df(spark, []), TrainingConfig(rounds=1))
    [row] = score_documents(make_docs_df(spark, [(1, "two words")]), model).collect()
    assert row == pytest.approx((1, 3, 0, 0, 0))
    assert score_documents(make_docs_df(spark, []), model).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(
    spark, corpus_dir, small_docs
):
    held_out = {
        doc_id: crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in small_docs
    }
    counts = Counter(
        t for doc_id, text in small_docs if not held_out[doc_id] for t in tokenize(text)
    )
    scored_rows = language_model_scores(spark, corpus_dir).collect()
    texts_by_id = dict(small_docs)

    assert to_multiset([row[:2] for row in scored_rows]) == to_multiset(
        held_out.items()
    )
    for row in scored_rows:
        assert (row.n_tokens, row.n_known, row.base_score) == expected_unigram_stats(
            texts_by_id[row.doc_id], counts
        )
        assert row.train_tokens == counts.total()
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
