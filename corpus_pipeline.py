"""Build training sequences from raw documents: filter, deduplicate documents and passages, pack.

Each stage takes a Spark session, the previous stage's output, and the input data directory. All
stages except the last preserve their input columns, regardless of name, and every stage returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmail.llm.frames import materialise
from cohortmail.llm.jaccard_join import drop_near_duplicates
from cohortmail.llm.quality import calibrate_cutoffs, filter_by_quality
from cohortmail.llm.queries import packing_plan, read_table
from cohortmail.llm.substring_dedup import drop_repeated_passages
from cohortmail.sources.folders import temporary_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, calibrated per language on the `labels` table.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(
        docs, calibrate_cutoffs(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Texts with no words are never near-duplicates. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in a lower-ID document, and drop documents that lose all words.

    `n_chars` is recomputed. Other documents, including null and empty texts, are unchanged.
    """
    return drop_repeated_passages(docs, derived={"n_chars": F.length("text")})


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences. A null or empty text yields only its EOS token."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run STAGES on the `documents` table in `sf_dir` and return the final stage's output.

    Intermediate outputs are materialized as Parquet under the checkpoint directory. Only the files
    that the returned DataFrame reads are retained.
    """
    *upstream_stages, (_, last_filter), (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_folder(spark, "corpus") as scratch:
        for _, stage in upstream_stages:
            docs = materialise(stage(spark, docs, sf_dir), scratch)
        docs = materialise(last_filter(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
