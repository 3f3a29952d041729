"""Email bounce and order cancellation risk models trained on historical data."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.functions.logic import union_all
from cohortmail.functions.text import domain_of, mailbox_of
from cohortmail.functions.times import format_month
from cohortmail.operators.eligibility import CANCELLED, flag_bounced, known_addresses
from cohortmail.operators.skew import prepare_for_skew_join
from cohortmail.sources.folders import Folder, materialize, temporary_folder
from cohortmail.sources.local import create_local_df
from cohortmail.sources.stored import StoredTable, new_version, get_latest_version

log = logging.getLogger(__name__)

ADDRESS_FEATURES = ("domain", "suffix", "shape", "is_ascii")
ORDER_FEATURES = ("doc_state", "order_type", "subscription_type", "month")

# Pseudo-count for smoothing each category's rate towards the base rate: rare categories have little
# effect on the score, while frequent ones approach their observed rate.
PRIOR_EXAMPLES = 20

# L2 (ridge) penalty, expressed as the precision of the prior on each feature's coefficient.
PRIOR_PRECISION = 1.0
TOLERANCE = 1e-4

SCORE_DIGITS = 5


def build_address_examples(contacts: DataFrame, hard_bounces: DataFrame) -> DataFrame:
    """Return each known `address` with a `bounced` label and features derived only from its text."""
    address = F.col("address")
    masked_mailbox = F.regexp_replace(mailbox_of(address), r"\p{L}+", "a")
    return flag_bounced(
        known_addresses(contacts), hard_bounces, normalize=True
    ).withColumns(
        {
            "is_holdout": F.md5(address) < "4",
            "domain": domain_of(address),
            "suffix": F.substring_index(domain_of(address), ".", -1),
            "shape": F.regexp_replace(masked_mailbox, r"\d+", "9"),
            "is_ascii": (F.length(address) == F.octet_length(address)).cast("string"),
        }
    )


def build_order_examples(subscriptions: DataFrame) -> DataFrame:
    """Return each `order_id` with a `cancelled` label and features that do not leak its status."""
    return (
        subscriptions.groupBy("order_id")
        .agg(
            F.bool_or(F.col("status").eqNullSafe(CANCELLED)).alias("cancelled"),
            F.max("doc_state").alias("doc_state"),
            F.min("order_type").alias("order_type"),
            F.min("subscription_type").alias("subscription_type"),
            format_month(F.min("activated_at")).alias("month"),
        )
        .withColumn("is_holdout", F.col("order_id") % 5 == 0)
    )


def quality(scored: DataFrame, label: str) -> DataFrame:
    """Evaluate `score` against the label and return one row of calibration metrics and ROC AUC."""
    predictions = scored.select("score", F.col(label).cast("double").alias("label"))
    n_rows, positive_rate, mean_score = predictions.agg(
        F.count("*"), F.avg("label"), F.avg("score")
    ).first()
    auc = None
    if n_rows and 0 < positive_rate < 1:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="score", numBins=0
        ).evaluate(predictions)
    schema = "n_rows bigint, positive_share double, mean_score double, auc double"
    return create_local_df(
        scored.sparkSession, [(n_rows, positive_rate, mean_score, auc)], schema
    )


def _value_counts(weighted_examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count total (`n`) and positive (`n_positive`) examples per `feature` and `value`."""
    values = F.posexplode(F.array(*features)).alias("feature", "value")
    n_positive = F.sum(F.col("weight") * F.col("label")).alias("n_positive")
    grouped = weighted_examples.select(values, "label", "weight").groupBy(
        "feature", "value"
    )
    return grouped.agg(F.sum("weight").alias("n"), n_positive)


def _target_encode(
    df: DataFrame,
    rates: DataFrame,
    features: Sequence[str],
    train_label: Column | None = None,
) -> DataFrame:
    """Target-encode each feature as the log-odds of its smoothed rate relative to the base rate.

    Unseen categories encode to zero. Pass `train_label` for leave-one-out encoding of training data;
    otherwise target leakage would make rare categories look like perfect predictors.
    """
    n = F.col("n")
    n_positive = F.col("n_positive")
    base_rate = F.col("base_rate")
    if train_label is not None:
        n, n_positive = n - 1, n_positive - train_label
    log_odds_ratio = F.log1p(n_positive / (PRIOR_EXAMPLES * base_rate)) - F.log1p(
        (n - n_positive) / (PRIOR_EXAMPLES * (1 - base_rate))
    )
    columns = df.columns
    for index, feature in enumerate(features):
        feature_rates = rates.filter(F.col("feature") == index).withColumnRenamed(
            "value", feature
        )
        joined = df.join(prepare_for_skew_join(feature_rates), feature, "left")
        df = joined.withColumn(feature, F.zeroifnull(log_odds_ratio)).select(columns)
    return df


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression on target-encoded categorical features, persisted to a folder.

    Encodings are stored as a table and applied with a join, so high-cardinality features scale.
    """

    folder: Folder
    features: Sequence[str]
    label: str

    @property
    def held_out_quality(self) -> StoredTable:
        return StoredTable(self.folder / "held_out_quality")

    @property
    def _versions(self) -> Folder:
        return self.folder / "model"

    def _rates(self, version: Folder) -> DataFrame:
        return version.spark.read.parquet((version / "rates").path)

    def _filled(self, examples: DataFrame) -> DataFrame:
        return examples.fillna("(none)", list(self.features))

    def _cells(self, examples: DataFrame) -> DataFrame:
        """Aggregate identical examples into weighted rows so training scans far fewer rows."""
        label = F.col(self.label).cast("double")
        weight = F.count("*").cast("double")
        grouped = self._filled(examples).groupBy(*self.features, label.alias("label"))
        return grouped.agg(weight.alias("weight"))

    def train(self, examples: DataFrame) -> PipelineModel:
        """Fit the model and save it with its target encoding statistics."""
        spark = self.folder.spark
        with temporary_folder(spark, "training") as temp_dir, new_version(
            self._versions
        ) as version:
            weighted_examples = materialize(self._cells(examples), temp_dir)
            # A pseudo-count of 0.5 per class keeps the fit finite if one or both classes are missing.
            pseudo_examples = create_local_df(
                spark, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
            )
            class_counts = dict(
                union_all([weighted_examples, pseudo_examples])
                .groupBy("label")
                .sum("weight")
                .collect()
            )
            n_examples = sum(class_counts.values())
            rates = _value_counts(weighted_examples, self.features)
            rates = rates.withColumn("base_rate", F.lit(class_counts[1] / n_examples))
            rates.write.parquet((version / "rates").path)

            encoded = _target_encode(
                weighted_examples, self._rates(version), self.features, F.col("label")
            )
            regression = LogisticRegression(
                weightCol="weight",
                regParam=PRIOR_PRECISION / n_examples,
                standardization=False,
                tol=TOLERANCE,
            )
            assembler = VectorAssembler(
                inputCols=list(self.features), outputCol="features"
            )
            training_data = materialize(
                union_all([encoded, pseudo_examples]).fillna(0), temp_dir
            )
            model = Pipeline(stages=[assembler, regression]).fit(training_data)
            model.save((version / "regression").path)
        return model

    def score(
        self, examples: DataFrame, model: PipelineModel | None = None
    ) -> DataFrame:
        """Replace the features with the latest model's `score`. Pass `model` to skip loading it."""
        version = get_latest_version(self._versions)
        model = model or PipelineModel.load((version / "regression").path)
        encoded = _target_encode(
            self._filled(examples), self._rates(version), self.features
        )
        probability = F.round(vector_to_array(F.col("probability"))[1], SCORE_DIGITS)
        passthrough_columns = [
            name for name in examples.columns if name not in self.features
        ]
        return model.transform(encoded).select(
            *passthrough_columns, probability.alias("score")
        )

    def train_and_score(self, examples: DataFrame) -> DataFrame:
        """Train on rows where `is_holdout` is false, score all rows, and record holdout metrics."""
        with temporary_folder(self.folder.spark, "examples") as temp_dir:
            examples = materialize(examples, temp_dir)
            model = self.train(examples.filter(~F.col("is_holdout")))
            scored = materialize(self.score(examples, model))
        metrics = self.held_out_quality.replace(
            quality(scored.filter("is_holdout"), self.label)
        )
        log.info("held-out quality for %s: %s", self.label, metrics.first().asDict())
        return scored
