from collections import Counter
from fractions import Fraction
from math import comb
from random import Random

import numpy as np
import pytest

from cohortmail.llm import quality
from cohortmail.llm.queries import quality_verdicts
from cohortmail.sources.local import create_local_df
from tests.llm.support import (
    make_docs_df,
    generate_overlapping_docs,
    prose,
    split_words,
)
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id long, quality int"


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    characters = "".join(words)
    return (
        len(words),
        len(characters),
        sum(character in "#*$%&|<>" for character in characters),
        sum("A" <= character <= "Z" for character in characters),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_quality_metrics_match_brute_force_on_edge_cases(spark, small_docs):
    repeated_passage = " ".join(f"u{n}" for n in range(15))
    boundary_text = (
        f"{repeated_passage} {' '.join(f'v{n}' for n in range(30))} {repeated_passage}"
    )
    docs = [
        *generate_overlapping_docs(1, 30, 20),
        *small_docs,
        (1, prose(Random(1), 300_000)),
        (2, boundary_text),
    ]
    docs.append((3, "a b\n\n \n\na b\na b \n \na b"))
    metrics_df = quality.compute_quality_metrics(make_docs_df(spark, docs)).select(
        "doc_id", *quality.METRIC_COLUMNS, "base_failed"
    )
    assert to_multiset(metrics_df) == to_multiset(
        [(doc_id, *expected_quality_metrics(text)) for doc_id, text in docs]
    )


@pytest.mark.parametrize("n", [0, 1, 58, 59, 300, 2000])
def test_binomial_critical_count_is_exact(n):
    rate = Fraction(1, 20)

    def probability_below(k):
        return sum(comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k))

    critical_count = quality.binomial_critical_count(n, 0.05, 0.05)
    assert (
        probability_below(critical_count)
        <= 0.05
        < probability_below(critical_count + 1)
    )


def test_false_rejection_bound_holds_when_every_rule_uses_full_allowance():
    rng = np.random.default_rng(2)
    bound = quality.FalseRejectionBound(0.05, 0.9)
    n_trials, n_strata, n_good = 1000, 3, 600
    allowance = bound.allowance(n_good, n_strata)
    sorted_scores = np.sort(
        rng.random((n_trials, n_strata, len(quality.RULES), n_good))
    )
    false_rejection_rates = 1 - sorted_scores[..., -1 - allowance].prod(axis=-1)
    assert allowance > 0
    assert (false_rejection_rates > 0.05).any(axis=1).mean() <= 0.1
    assert false_rejection_rates.mean() > 0.02


def test_cutoff_respects_allowance_and_avoids_unnecessary_rejections():
    def histogram(*bin_indices):
        return np.bincount(np.array(bin_indices, int), minlength=quality.RATIO_BINS + 1)

    good_hist = histogram(10, 20, 300)
    bad_hist = histogram(101, 101, 101, 501)
    assert quality.choose_cutoff(good_hist, bad_hist, allowance=1) == 60
    assert quality.choose_cutoff(good_hist, bad_hist, allowance=0) == 400
    assert (
        quality.choose_cutoff(good_hist, bad_hist, allowance=-1) == quality.RATIO_BINS
    )
    assert (
        quality.choose_cutoff(good_hist, histogram(), allowance=2) == quality.RATIO_BINS
    )


def test_cutoffs_are_calibrated_per_stratum(spark):
    rng, rows, labels = Random(3), [], []
    strata = {"prose": (300, 0), None: (300, 0), "code": (300, 1), "rare": (20, 0)}
    for lang, (n_plain, symbol_label) in strata.items():
        for n in range(n_plain + 10):
            is_plain = n < n_plain
            labels.append((len(rows), 1 if is_plain else symbol_label))
            rows.append(
                (
                    len(rows),
                    prose(rng, 60).replace(" ", " " if is_plain else "## "),
                    lang,
                )
            )
    rows += [
        (None, rows[300][1], "prose"),
        rows[300],
        (-1, rows[300][1], "new"),
        (-2, None, "prose"),
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, lang string")
    labels = create_local_df(
        spark, [*labels, (0, 0), (1, None), (None, 0), (10**6, 1)], LABELS_SCHEMA
    )

    cutoffs_df = quality.calibrate_cutoffs(docs_df, labels)
    assert to_multiset(cutoffs_df.select("stratum", "n_good")) == to_multiset(
        [("prose", 300), (None, 300), ("code", 310), ("rare", 20)]
    )
    rejected_df = (
        quality.apply_quality_rules(docs_df, cutoffs_df)
        .where("NOT kept")
        .select("lang", "broken_rules")
    )
    assert to_multiset(rejected_df) == {
        ("prose", ("symbols",)): 12,
        (None, ("symbols",)): 10,
        ("prose", ()): 1,
    }


def test_only_fixed_rules_apply_without_calibration_data(spark):
    docs_df = make_docs_df(
        spark, [(1, prose(Random(4), 50)), (2, prose(Random(4), 49))]
    )
    cutoffs_df = quality.calibrate_cutoffs(
        docs_df.limit(0), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert to_multiset(quality.filter_by_quality(docs_df, cutoffs_df)) == to_multiset(
        docs_df.where("doc_id = 1")
    )
    assert quality.apply_quality_rules(docs_df.limit(0), cutoffs_df).isEmpty()


def test_quality_verdicts_agree_with_labels(spark, data_root):
    labels_df = spark.read.parquet(str(data_root / "sf0.1/labels.parquet"))
    verdicts_df = quality_verdicts(spark, str(data_root / "sf0.1")).where(
        "NOT base_failed"
    )
    pass_rate_by_label = (
        verdicts_df.join(labels_df, "doc_id").toPandas().groupby("quality").kept.mean()
    )
    assert pass_rate_by_label[1] > 0.99
    assert pass_rate_by_label[0] < 0.1
