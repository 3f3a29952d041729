from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortmail.llm.packing import (
    ID_TYPE,
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    pack_stream,
)
from cohortmail.llm.queries import (
    WORD_TOKENIZER,
    packed_pieces,
    resolve_vocabulary_path,
)
from cohortmail.llm.tokenizing import TextTokenizer
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, prose
from tests.support import to_multiset


def reference_token_ids(texts, name=WORD_TOKENIZER, literal_specials=False):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
    tokenizer.encode_special_tokens = literal_specials
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_contiguous(pieces, group_col, offset_col):
    pieces = pieces.sort_values([group_col, offset_col])
    assert (
        pieces.groupby(group_col).length.cumsum() == pieces[offset_col] + pieces.length
    ).all()


@pytest.mark.parametrize("literal_specials", [False, True])
@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_with_cold_and_warm_cache(
    small_docs, name, literal_specials
):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        text for _, text in small_docs[:40]
    ]
    rng, fragments = Random(1), [
        *"aZ.!#' \n9éİ\N{COMBINING ACUTE ACCENT}",
        "'s",
        "<|endoftext|>",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(2000)
    ]
    tokenizer = TextTokenizer(resolve_vocabulary_path(name), literal_specials)
    for batch in (texts[:3], texts[::2], texts):
        actual = tokenizer.encode(pa.array(batch, pa.binary())).to_pylist()
        assert actual == reference_token_ids(batch, name, literal_specials)


def test_each_placement_minimises_the_sum_of_squares():
    rng = Random(1)
    packer = SumOfSquaresPacker(20)
    fill_levels = {}
    for length in (rng.randint(1, 20) for _ in range(1500)):

        def compute_cost(sequence_id, length=length):
            new_levels = fill_levels | {
                sequence_id: fill_levels.get(sequence_id, 0) + length
            }
            counts = Counter(level for level in new_levels.values() if level < 20)
            return (
                new_levels[sequence_id] > 20,
                sum(n * n for n in counts.values()),
                -new_levels[sequence_id],
            )

        sequence_id, offset = packer.place(length)
        assert compute_cost(sequence_id) == min(map(compute_cost, [*fill_levels, None]))
        assert offset == fill_levels.pop(sequence_id, 0)
        if offset + length < 20:
            fill_levels[sequence_id] = offset + length


@pytest.mark.parametrize("fill_gaps", [False, True])
def test_packing_limits_padding_and_document_splits(fill_gaps):
    lengths = np.random.default_rng(2).lognormal(4, 1, 6000).astype(int) + 1
    documents = (
        Piece(n, length, 0, np.zeros(length)) for n, length in enumerate(lengths)
    )
    placements = list(pack_stream(documents, 256, fill_gaps))
    n_sequences = len({row[1] for row in placements})
    min_pieces = (-(-lengths // 256)).sum()
    if fill_gaps:
        assert n_sequences == -(-lengths.sum() // 256)
        assert len(placements) < 1.03 * min_pieces
    else:
        assert n_sequences < 1.03 * lengths.sum() / 256
        assert len(placements) == min_pieces


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, prose(Random(3), 20_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    tokenizer = TextTokenizer(resolve_vocabulary_path(WORD_TOKENIZER))
    packed_df = pack_documents(
        make_docs_df(spark, docs), tokenizer, end_id=2, capacity=12, fill_gaps=False
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 12).collect()
    }

    actual = []
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)[piece.offset :]
        assert piece.offset in sequences[piece.sequence_id].offsets
        actual += [
            (piece.doc_id, *indexed_token)
            for indexed_token in enumerate(ids[: piece.length], piece.start)
        ]
    expected = zip(docs, reference_token_ids(text for _, text in docs), strict=True)
    assert to_multiset(actual) == to_multiset(
        (doc[0], *indexed_token)
        for doc, ids in expected
        for indexed_token in enumerate([*ids, 2])
    )
    for sequence in sequences.values():
        n_padding = 0 if sequence.n_tokens in (1, 2, 4, 8) else 12 - sequence.n_tokens
        assert (
            np.frombuffer(sequence.ids, ID_TYPE)[sequence.n_tokens :].tolist()
            == [7] * n_padding
        )
    assert pack_documents(make_docs_df(spark, []), tokenizer, end_id=2).isEmpty()


def test_packing_plan_covers_generated_corpus_without_gaps(
    spark, corpus_dir, small_docs
):
    doc_ids, texts = zip(*small_docs, strict=True)
    tokens_by_doc = {
        n: np.array([*ids, 2], ID_TYPE)
        for n, ids in zip(doc_ids, reference_token_ids(texts), strict=True)
    }
    pieces = packed_pieces(spark, corpus_dir).toPandas()

    assert_contiguous(pieces, "doc_id", "start")
    assert_contiguous(pieces, "sequence_id", "offset")
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        n: len(tokens_by_doc[n]) for n in tokens_by_doc
    }
    assert set(sorted(pieces.groupby("sequence_id").length.sum())[1:]) == {4096}
    for piece in pieces.itertuples():
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        assert piece.ids_crc32 == crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
