"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule caps a ratio, such as symbols per character. Its cutoff is calibrated per stratum on a
labelled holdout set, and the bound comes from a distribution-free tolerance region (Tukey,
"Non-parametric estimation II", 1947). If each of R rules rejects at most k of n good labelled
documents, the probability that together they reject more than a fraction `a` of all good documents
is at most P(Binomial(n, a) < R * (k + 1)). This holds simultaneously for all such cutoffs, which
accounts for trying many cutoffs and rules; a Bonferroni correction is then applied across strata.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.llm.arrays import combine, segmented_count
from cohortmail.llm.documents import (
    doc_key_columns,
    transform_preserving_columns,
    text_bytes,
    select_texts,
)
from cohortmail.llm.frames import (
    Columns,
    map_batches,
    unique_column_name,
    materialise,
    with_computed_columns,
)
from cohortmail.llm.words import Words, is_whitespace, is_uppercase, window_hashes
from cohortmail.operators.skew import prepare_for_skew_join
from cohortmail.sources.folders import temporary_folder

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The numerator and denominator columns of each calibrated rule's ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
RATIO_BINS = 1000

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class FalseRejectionBound:
    """A cap on the false rejection rate that holds in all strata with probability `confidence`."""

    max_false_rejection: float = 0.05
    confidence: float = 0.9

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "max_false_rejection must lie in (0, 1) and confidence in [0.5, 1)"
            )

    def allowance(self, n_good: int, n_strata: int) -> int:
        """Return the false rejections allowed per rule; negative if `n_good` is too small."""
        alpha = (1 - self.confidence) / n_strata
        return (
            binomial_critical_count(n_good, self.max_false_rejection, alpha)
            // len(RULES)
            - 1
        )


def binomial_critical_count(n: int, rate: float, alpha: float) -> int:
    """Return the largest k with P(Binomial(n, rate) < k) <= alpha. Requires alpha <= 0.5."""
    # Terms further below the mean than this underflow in double precision.
    min_count = max(0, int(n * rate - 40 * math.sqrt(n * rate)))
    counts = np.arange(min_count, min(n, math.ceil(n * rate)) + 1)
    log_binom = [
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) for k in counts
    ]
    pmf = np.exp(log_binom + counts * math.log(rate) + (n - counts) * math.log1p(-rate))
    return min_count + int(np.searchsorted(np.cumsum(pmf), alpha, "right"))


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts.cast(pa.binary()).view(pa.string()), "\n")
    non_blank = pc.greater(
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())), 0
    )
    rows = pc.list_parent_indices(lines).filter(non_blank).to_numpy()
    line_ids = lines.flatten().filter(non_blank).dictionary_encode().indices.to_numpy()
    is_dup = pd.Index(rows << 32 | line_ids).duplicated()
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        rows[is_dup], minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, counts = words.windows(REPEAT_WIDTH)
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = combine(window_hashes(words.hashes(), REPEAT_WIDTH)[starts], rows)
    repeated = np.zeros(len(words.starts), bool)
    repeated[
        starts[pd.Index(keys).duplicated(keep=False), None] + np.arange(REPEAT_WIDTH)
    ] = True
    return segmented_count(repeated, words.offsets)


def _measure(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    data, offsets = words.data, words.byte_offsets
    is_space_or_continuation = is_whitespace(data) | (data & 0xC0 == 0x80)
    return (
        words.counts,
        np.diff(offsets) - segmented_count(is_space_or_continuation, offsets),
        segmented_count(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), offsets
        ),
        segmented_count(is_uppercase(data), offsets),
        *_count_lines(batch["text"]),
        _count_repeated_words(words),
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add METRIC_COLUMNS and `base_failed`, which flags documents that fail either fixed rule.

    `word_chars` counts code points in words, `n_capitals` the letters A-Z, `n_lines` non-blank
    lines and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words
    covered by a trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    metrics = with_computed_columns(docs, {"text": text_bytes()}, _measure, schema)
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | repetitive
    )


def _bin_ratios() -> list[Column]:
    """Return each rule's ratio as a bin index: scaled by RATIO_BINS and rounded up."""
    return [
        F.ceil(RATIO_BINS * F.col(num) / F.greatest(denom, F.lit(1)))
        for num, denom in RULES.values()
    ]


def choose_cutoff(good: np.ndarray, bad: np.ndarray, allowance: int) -> int:
    """Choose the bin above which a rule rejects, given histograms of good and bad documents.

    Of the cutoffs within the allowance, the one with the fewest misclassifications is chosen, to
    avoid needless false rejections. Ties go to RATIO_BINS, which rejects nothing, if it is among
    them, and otherwise to the median tied cutoff.
    """
    good_rejected = good.sum() - np.cumsum(good)
    errors = np.where(
        good_rejected <= allowance, good_rejected + np.cumsum(bad), np.inf
    )
    best = np.flatnonzero(errors == errors.min())
    return RATIO_BINS if best[-1] == RATIO_BINS else int(best[len(best) // 2])


def _build_label_histograms(
    docs: DataFrame, labels: DataFrame, stratum: str
) -> DataFrame:
    """Count `good` and `bad` documents by `rule` and `level` (bin), as `cells` per `stratum`."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("quality").cast("int") > 0).alias("good")
    )
    metrics = compute_quality_metrics(
        select_texts(
            docs, F.col(stratum).cast("string").alias("stratum"), *doc_key_columns()
        )
    )
    holdout = (
        metrics.where(~F.col("base_failed"))
        .select(
            "doc_id", "text_hash", "stratum", F.array(_bin_ratios()).alias("levels")
        )
        .join(doc_labels.dropna(), "doc_id")
        .distinct()
    )
    return (
        holdout.select("stratum", "good", F.posexplode("levels").alias("rule", "level"))
        .groupBy("stratum", "rule", "level")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .groupBy("stratum")
        .agg(F.collect_list(F.struct("rule", "level", "good", "bad")).alias("cells"))
    )


def _calibrate_stratum(
    cells: pa.StructArray, bound: FalseRejectionBound, n_strata: int
) -> tuple:
    """Return one stratum's good document count, allowance and (rule, cutoff) pairs."""
    rule_idx, bin_idx, *counts = (column.to_numpy() for column in cells.flatten())
    good, bad = histograms = np.zeros((2, len(RULES), RATIO_BINS + 1), np.int64)
    histograms[:, rule_idx, bin_idx] = counts
    n_good = int(good[0].sum())
    allowance = bound.allowance(n_good, n_strata)
    cutoffs = [
        (name, choose_cutoff(good[i], bad[i], allowance))
        for i, name in enumerate(RULES)
    ]
    return n_good, allowance, cutoffs


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    bound: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Return `n_good`, the per-rule `allowance` and `cutoffs` (as bins) per labelled `stratum`.

    `labels` has columns `doc_id` and `quality`, where 1 means good. The bound applies to documents
    that pass the fixed rules, and assumes the labelled ones are a random sample of them. Null
    labels are ignored, a document with any good label is good, and duplicate documents count once.
    """
    with temporary_folder(docs.sparkSession, "quality") as temp_dir:
        histograms = materialise(
            _build_label_histograms(docs, labels, stratum), temp_dir
        )
        n_strata = histograms.count()

        def calibrate_batch(batch: pa.RecordBatch) -> Columns:
            rows = [
                _calibrate_stratum(cells.values, bound, n_strata)
                for cells in batch["cells"]
            ]
            return batch["stratum"], *zip(*rows, strict=True)

        schema = "stratum string, n_good long, allowance long, cutoffs map<string, int>"
        return materialise(map_batches(histograms, calibrate_batch, schema))


def apply_quality_rules(
    docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add the `compute_quality_metrics` columns, `broken_rules` and `kept` to the documents.

    `cutoffs` comes from `calibrate_cutoffs`. A ratio equal to its cutoff passes. If a stratum has
    too few labels for the bound, only the fixed rules apply. Null is treated as its own stratum.

    Each row is evaluated independently and in full, regardless of length or id, so duplicates are
    preserved and an empty input produces no rows. A null or empty text has no words and fails. The
    added columns overwrite existing columns of the same name.
    """
    temp_col = unique_column_name(docs, "calibration")
    calibration = prepare_for_skew_join(
        cutoffs.select(F.struct("stratum", "cutoffs").alias(temp_col))
    )
    same_stratum = F.col(stratum).cast("string").eqNullSafe(F.col(temp_col)["stratum"])
    violations = [
        F.when(ratio_bin > F.col(temp_col)["cutoffs"][rule], rule)
        for rule, ratio_bin in zip(RULES, _bin_ratios(), strict=True)
    ]
    return (
        compute_quality_metrics(docs.join(calibration, same_stratum, "left"))
        .withColumn("broken_rules", F.array_compact(F.array(violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .drop(temp_col)
    )


def filter_by_quality(
    docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with only their original columns."""
    return transform_preserving_columns(
        docs,
        ["text", stratum],
        lambda df: apply_quality_rules(df, cutoffs, stratum).where("kept"),
    )
