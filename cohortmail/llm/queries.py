"""Report queries that run each operator with production settings over a table in a data directory.

Large outputs, such as texts and token ids, are reported as digests to keep the results compact.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmail.llm import quality
from cohortmail.llm.byte_bpe import BytePairCodec, decode_documents, encode_documents
from cohortmail.llm.chat_trees import build_prefix_trees, read_conversations
from cohortmail.llm.jaccard_join import find_near_duplicate_groups
from cohortmail.llm.lm_scoring import score_documents, train_language_model
from cohortmail.llm.neighbours import build_index, search_index
from cohortmail.llm.packing import pack_documents
from cohortmail.llm.substring_dedup import remove_repeated_passages
from cohortmail.llm.suffix_dedup import remove_repeated_bytes
from cohortmail.llm.tokenizing import TextTokenizer

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

N_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
N_FOLDS, HELD_OUT_FOLD = 5, 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a file in `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder of {name}"
        )
    return Path(folder, name)


def _sha256(column: Column | str) -> Column:
    return F.sha2(column, 256)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether it passes its language's calibrated rules."""
    docs = read_table(spark, data_dir, "documents")
    results = quality.apply_quality_rules(
        docs, quality.calibrate_cutoffs(docs, read_table(spark, data_dir, "labels"))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", broken_rules
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the inner-product nearest neighbours of every 20th `vec_id`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search_index(build_index(embeddings), queries, N_NEIGHBOURS)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, reporting token counts and digests."""
    codec = BytePairCodec.from_file(resolve_vocabulary_path(BYTE_RANKS, tokenizer_dir))
    encoded = encode_documents(read_table(spark, data_dir, "documents"), codec)
    return decode_documents(encoded.select("doc_id", "token_ids"), codec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.btrim(F.to_json("token_ids"), F.lit("[]"))).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.lexicon.n_total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def chat_round_trip(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each conversation's turns and loss text, as decoded from its prefix tree."""
    codec = BytePairCodec.from_file(resolve_vocabulary_path(BYTE_RANKS, tokenizer_dir))
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return read_conversations(build_prefix_trees(conversations, codec), codec).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        _sha256("loss_text").alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Report each document piece's position after packing into 4,096-token sequences."""
    tokenizer = TextTokenizer(resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(docs, tokenizer, END_OF_DOCUMENT).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing plan for the full documents table."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word passages found in an earlier document."""
    text = F.coalesce("text", F.lit(""))
    normalised_text = F.trim(
        F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
