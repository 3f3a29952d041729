from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from cohortmail.sources.folders import materialize
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, prose
from tests.support import to_multiset


def write_corpus(output_dir, docs_df, labels):
    pq.write_table(docs_df.toArrow(), output_dir / "documents.parquet")
    columns = pa.array(labels.keys(), pa.int64()), pa.array(labels.values(), pa.int32())
    pq.write_table(
        pa.table(columns, ["doc_id", "quality"]), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean_docs = {n: prose(rng, 120) for n in range(200)} | {200: prose(rng, 200_000)}
    low_quality_docs = {n: prose(rng, 80).replace(" ", "%%% ") for n in range(-9, 0)}
    unique_text = prose(rng, 70)
    passage = " ".join(clean_docs[1].split()[:60])
    overlapping_docs = {
        300: f"{clean_docs[0]} more",
        301: f"{unique_text}\n{passage}",
        302: f"{clean_docs[2]} {clean_docs[3]}",
    }
    rows = [
        *(clean_docs | low_quality_docs | overlapping_docs).items(),
        *enumerate(EDGE_CASE_TEXTS, start=400),
        (5, clean_docs[5]),
    ]
    rows.append((None, prose(rng, 90)))
    docs_df = make_docs_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    data_dir = write_corpus(
        tmp_path, docs_df, dict.fromkeys(clean_docs, 1) | {-1: 0, -2: 0}
    )

    input_dtypes = docs_df.dtypes
    clean_ids = [*clean_docs, None]
    expected_ids_by_stage = [
        [*clean_ids, 300, 301, 302, 5],
        [*clean_ids, 301, 302],
        [*clean_ids, 301],
    ]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        assert to_multiset(docs_df.select("doc_id", "n_words", "kept")) == to_multiset(
            (doc_id, "extra", "extra") for doc_id in expected_ids
        )
    expected_texts = dict(rows) | {301: f"{unique_text}\n"}
    for row in docs_df.collect():
        assert (row.text, row.n_chars) == (
            expected_texts[row.doc_id],
            len(expected_texts[row.doc_id]),
        )

    def count_tokens_by_document(pieces_df):
        return to_multiset(pieces_df.groupBy("doc_id").sum("length"))

    packed_df = corpus_pipeline.pack(spark, docs_df, data_dir)
    assert count_tokens_by_document(
        corpus_pipeline.run(spark, data_dir)
    ) == count_tokens_by_document(packed_df)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, make_docs_df(spark, []), {})
    ).isEmpty()
