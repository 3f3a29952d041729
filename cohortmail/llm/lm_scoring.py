"""Document scoring with a log-bilinear language model trained on the corpus itself.

Each text is tokenised into ASCII-lowercased words followed by an EOS token. Tokens are identified
by a 64-bit hash. The network predicts the most frequent tokens plus an UNK class for the rest. The
UNK probability is distributed in proportion to exact corpus counts; as in Witten-Bell smoothing,
unseen tokens get a pseudo-count for each distinct token mapped to UNK. In every context, the
probabilities of all training tokens and of the "unseen" outcome therefore sum to one.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.llm.arrays import (
    segmented_count,
    lengths_to_offsets,
    pack_lists,
    flag_run_starts,
    unpack_bytes,
)
from cohortmail.llm.documents import select_texts
from cohortmail.llm.frames import Columns, map_batches, map_partitions, materialise
from cohortmail.llm.log_bilinear import Adagrad, Model, NoiseDistribution, ModelShape
from cohortmail.llm.words import Words
from cohortmail.operators.skew import prepare_for_skew_join
from cohortmail.sources.folders import temporary_folder

EOS_TOKEN = 0
UNK_ID = 0
SMOOTHING = 0.5

_COUNTING_BYTES = 4 << 20
_MODEL_PARTS = 16
_REPLICAS_PER_GROUP = 1024
_PART_SCHEMA = "part int, weight long, values binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    `common_tokens` caps the number of token counts each task holds in memory. The remaining counts
    are joined in, so it does not affect results as long as it is well above `vocabulary`. Each
    training token is used once, in one of the `rounds`. Each round uses twice as many documents as
    the previous one and ends by averaging the per-partition models.
    """

    vocabulary: int = 8192
    dimension: int = 16
    context: int = 3
    noise_samples: int = 8
    batch_tokens: int = 8192
    learning_rate: float = 0.2
    rounds: int = 3
    common_tokens: int = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens by descending count, with totals over all training tokens.

    The first `n_modelled` tokens have network ids starting at 1; all others map to UNK_ID.
    """

    tokens: pd.Index
    counts: np.ndarray
    n_modelled: int
    n_total: int
    n_distinct: int

    @property
    def n_unmodelled(self) -> int:
        return self.n_total - int(self.counts[: self.n_modelled].sum())

    @property
    def unseen_shares(self) -> int:
        return self.n_distinct - self.n_modelled + 1

    def network_ids(self, indices: np.ndarray) -> np.ndarray:
        """Map indices into `tokens` to network ids. An index of -1 means out of vocabulary."""
        return np.where(
            (indices >= 0) & (indices < self.n_modelled), indices + 1, UNK_ID
        )


@dataclass(frozen=True)
class LanguageModel:
    """The network, its vocabulary, and the materialised `count` of every training `token`."""

    network: Model
    lexicon: Vocabulary
    counts: DataFrame


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise the texts into a flat token array and per-text offsets."""
    words = Words.of(texts, lower=True)
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], EOS_TOKEN)
    return tokens, lengths_to_offsets(words.counts + 1)


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        tokens = np.sort(_tokenise(batch["text"])[0])
        run_starts = np.flatnonzero(flag_run_starts(tokens))
        return tokens[run_starts], np.diff(run_starts, append=len(tokens))

    partial_counts = map_batches(
        texts, count_batch_tokens, "token long, count long", _COUNTING_BYTES
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _collect_vocabulary(counts: DataFrame, config: TrainingConfig) -> Vocabulary:
    """Collect the most frequent tokens, in whole log-count buckets, up to `common_tokens`."""
    bucket = F.floor(8 * F.log2("count"))
    histogram = counts.groupBy(bucket.alias("step")).agg(
        F.count("*").alias("n"), F.sum("count")
    )
    histogram = sorted(histogram.collect(), reverse=True)
    running_totals = zip(histogram, accumulate(row.n for row in histogram), strict=True)
    cutoff = next(
        (row.step for row, n in running_totals if n > config.common_tokens), -1
    )
    common = counts.where(bucket > cutoff).toArrow()
    common = common.sort_by([("count", "descending"), ("token", "ascending")])
    common_counts = common["count"].to_numpy()
    return Vocabulary(
        tokens=pd.Index(common["token"].to_numpy()),
        counts=common_counts,
        n_modelled=min(config.vocabulary - 1, int((common_counts > 1).sum())),
        n_total=sum(total for _, _, total in histogram),
        n_distinct=sum(row.n for row in histogram),
    )


def _weighted_means(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    sums = defaultdict(float)
    weights = defaultdict(int)
    for row in (row for batch in batches for row in batch.to_pylist()):
        sums[row["part"]] += np.frombuffer(row["values"], np.float32) * np.float64(
            row["weight"]
        )
        weights[row["part"]] += row["weight"]
    for part, total in sums.items():
        yield [part], [weights[part]], [
            (total / weights[part]).astype(np.float32).tobytes()
        ]


def _train_round(
    texts: DataFrame,
    initial_network: Model,
    vocab: Vocabulary,
    noise: NoiseDistribution,
    config: TrainingConfig,
    round_index: int,
) -> Model:
    """Train one replica per partition, then average the replicas within and across groups."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rng = np.random.default_rng([round_index, TaskContext.get().partitionId()])
        network = Model(initial_network.shape, initial_network.values.copy())
        n_seen = 0
        optimiser = Adagrad(network.values, config.learning_rate / (1 + round_index))
        for batch in batches:
            tokens, offsets = _tokenise(batch["text"])
            ids = vocab.network_ids(vocab.tokens.get_indexer(tokens))
            contexts = network.shape.contexts(ids, offsets)
            n_steps = math.ceil(len(ids) / config.batch_tokens)
            for step in range(n_steps):
                minibatch = contexts[step::n_steps], ids[step::n_steps]
                optimiser.step(
                    network.gradient(*minibatch, noise, config.noise_samples, rng)
                )
            n_seen += len(ids)
        if n_seen:
            parts = [
                part.tobytes() for part in np.array_split(network.values, _MODEL_PARTS)
            ]
            yield range(_MODEL_PARTS), [n_seen] * _MODEL_PARTS, parts

    replicas = map_partitions(texts, train_partition, _PART_SCHEMA)
    replica_groups = replicas.withColumn(
        "team", F.floor(F.spark_partition_id() / _REPLICAS_PER_GROUP)
    )
    means = map_partitions(
        replica_groups.repartition("part", "team"), _weighted_means, _PART_SCHEMA
    )
    means = map_partitions(means.repartition("part"), _weighted_means, _PART_SCHEMA)
    values, _ = unpack_bytes(means.toArrow().sort_by("part")["values"].combine_chunks())
    return (
        Model(initial_network.shape, values.view(np.float32))
        if len(values)
        else initial_network
    )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count the tokens in the `text` column and train the network on all of them.

    Null texts are treated as empty, and duplicate rows are counted each time. With no documents,
    every token is unseen and the "unseen" outcome has probability one.
    """
    texts = select_texts(docs)
    counts = materialise(_count_tokens(texts))
    vocab = _collect_vocabulary(counts, config)
    shape = ModelShape(vocab.n_modelled + 1, config.dimension, config.context)
    noise = NoiseDistribution(
        shape, np.append(vocab.n_unmodelled + 1, vocab.counts[: vocab.n_modelled])
    )
    network = Model.untrained(shape, noise)
    hash_bucket = 1 + F.pmod(F.xxhash64("doc_id"), F.lit(2**config.rounds - 1))
    for round_index in range(config.rounds):
        round_texts = texts.where(F.shiftright(hash_bucket, round_index) == 1)
        network = _train_round(round_texts, network, vocab, noise, config, round_index)
    return LanguageModel(network, vocab, counts)


def _score_common_tokens(
    texts: DataFrame, network: Model, vocab: Vocabulary
) -> DataFrame:
    """Compute partial scores per text, omitting count terms for out-of-vocabulary `rare` tokens."""
    log_unk_total = math.log10(vocab.n_unmodelled + vocab.unseen_shares)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        base_terms = np.append(np.log10(vocab.counts + SMOOTHING), 0)
        unk_terms = np.append(np.log10(vocab.counts), 0) - log_unk_total
        unk_terms[: vocab.n_modelled] = 0
        for batch in batches:
            tokens, offsets = _tokenise(batch["text"])
            indices = vocab.tokens.get_indexer(tokens)
            ids = vocab.network_ids(indices)
            is_rare = indices < 0
            log_probs = network.log_probabilities(
                network.shape.contexts(ids, offsets), ids
            )
            yield (
                batch["doc_id"],
                np.diff(offsets),
                np.add.reduceat(base_terms[indices], offsets[:-1]),
                np.add.reduceat(
                    log_probs / math.log(10) + unk_terms[indices], offsets[:-1]
                ),
                pack_lists(
                    tokens[is_rare],
                    lengths_to_offsets(segmented_count(is_rare, offsets)),
                ),
            )

    schema = (
        "doc_id long, n_tokens long, base_score double, score double, rare array<long>"
    )
    return map_partitions(texts, score_partition, schema)


def _score_rare_tokens(partial_scores: DataFrame, model: LanguageModel) -> DataFrame:
    rare_tokens = partial_scores.select("row", F.explode("rare").alias("token"))
    rare_counts = rare_tokens.join(prepare_for_skew_join(model.counts), "token", "left")
    return rare_counts.groupBy("row").agg(
        F.count_if(F.col("count").isNull()).alias("n_unseen"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias(
            "rare_base_score"
        ),
        F.sum(F.log10(F.coalesce("count", F.lit(model.lexicon.unseen_shares)))).alias(
            "rare_score"
        ),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two scores.

    `score` is the model's log10 probability of the full text, and `base_score` is its log10
    probability under a unigram model with additive SMOOTHING. A null or empty text is scored as a
    single EOS token. Rows are scored independently regardless of length or id, so duplicate rows
    are preserved and empty input gives empty output. Other columns are ignored.
    """
    vocab = model.lexicon
    log_total = math.log10(vocab.n_total + SMOOTHING * (vocab.n_distinct + 1))
    with temporary_folder(docs.sparkSession, "scoring") as scratch:
        partial_scores = _score_common_tokens(select_texts(docs), model.network, vocab)
        partial_scores = materialise(
            partial_scores.withColumn("row", F.monotonically_increasing_id()), scratch
        )
        joined_scores = partial_scores.join(
            _score_rare_tokens(partial_scores, model), "row", "left"
        )
        base_score = F.col("base_score") + F.zeroifnull("rare_base_score")
        scores = joined_scores.select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.zeroifnull("n_unseen")).alias("n_known"),
            (base_score - F.col("n_tokens") * log_total).alias("base_score"),
            (F.col("score") + F.zeroifnull("rare_score")).alias("score"),
        )
        return materialise(scores)
