from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmail.llm import id_cache
from cohortmail.llm.__main__ import main
from cohortmail.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
    decode_token_ids,
)
from cohortmail.llm.queries import byte_pair_round_trip
from tests.llm.support import EDGE_CASE_TEXTS, digest, make_docs_df, prose
from tests.support import to_multiset


@settings(database=None, deadline=None, max_examples=60)
@given(
    st.lists(st.text("the'sl1.é日🌻—   \n\t\x1c\x85\xa0 　", max_size=30), max_size=60)
)
def test_encoding_matches_tiktoken(codec, library_encoding, texts):
    actual = codec.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [library_encoding.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("n_texts", [3, 400])
def test_ties_merge_leftmost_and_vocabulary_tokens_are_not_split(n_texts, monkeypatch):
    monkeypatch.setattr(id_cache, "CACHE_BYTES", 1000)
    rng = Random(n_texts)
    merged_tokens = {
        "".join(rng.choices("ab", k=rng.randint(2, 6))) for _ in range(40)
    } | {"aa"}
    tokens = [bytes([n]) for n in range(256)] + [b"xyz"]
    tokens += rng.sample(
        sorted(token.encode() for token in merged_tokens), len(merged_tokens)
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "ab", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    codec = BytePairCodec(ranks)
    for _ in range(3):
        texts = [
            "".join(rng.choices("aab", k=rng.randint(1, 70))) for _ in range(n_texts)
        ]
        texts += ["xyz", "xyzxyz", "a" * 31, "a" * 32, "a" * 33]
        assert codec.encode(pa.array(texts)).to_pylist() == list(
            map(reference.encode, texts)
        )


def test_edge_case_documents_round_trip(spark, codec, library_encoding):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(rng.choices("etaoin", k=20_000)),
        prose(rng, 900_000),
    ]
    docs = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    decoded_df = decode_documents(
        encode_documents(make_docs_df(spark, docs), codec), codec
    )
    assert to_multiset(
        decoded_df.select("doc_id", "token_ids", "decoded", "tokens")
    ) == to_multiset(
        (
            doc_id,
            library_encoding.encode_ordinary(text or ""),
            (text or "").encode(),
            "extra",
        )
        for doc_id, text in docs
    )
    assert decode_documents(
        encode_documents(make_docs_df(spark, []), codec), codec
    ).isEmpty()


def test_invalid_utf8_and_very_long_piece_round_trip(codec):
    # Synthetic input with deliberately invalid UTF-8.
    texts = [b"\xff\xfe ok \xe2\x82 \xed\xa0\x80", b"ab" * 100_000]
    assert (
        decode_token_ids(codec.tokens, codec.encode(pa.array(texts))).to_pylist()
        == texts
    )


def test_decode_skips_null_ids_and_raises_on_unknown_ids(codec):
    assert decode_token_ids(
        codec.tokens, pa.array([None, [], [64, None]])
    ).to_pylist() == [b"", b"", b"a"]
    with pytest.raises(IndexError):
        decode_token_ids(codec.tokens, pa.array([[codec.n_ids]]))


def test_report_hashes_match_tiktoken_ids(
    spark, corpus_dir, small_docs, library_encoding
):
    encoded = [
        (*doc, library_encoding.encode_ordinary(doc[1] or "")) for doc in small_docs
    ]
    assert to_multiset(byte_pair_round_trip(spark, corpus_dir)) == to_multiset(
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text or ""))
        for doc_id, text, ids in encoded
    )


def test_cli_saves_report(spark, corpus_dir, small_docs, tmp_path):
    main(
        [
            "byte_pair_round_trip",
            "--data",
            corpus_dir,
            "--save",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == len(small_docs)
