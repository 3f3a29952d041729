from random import Random
from urllib.parse import unquote

import numpy as np
import pytest

from cohortmail.llm.token_files import (
    TokenFormat,
    count_document_tokens,
    write_token_files,
)
from cohortmail.sources.local import create_local_df
from tests.support import to_multiset, list_data_files


def find_document_spans(ids, separator):
    ends = [n for n, token in enumerate(ids) if token == separator]
    ends += [len(ids)] if ids and ids[-1] != separator else []
    spans = zip([0, *(end + 1 for end in ends)], ends, strict=False)
    return [
        (n, start, end - start, end < len(ids)) for n, (start, end) in enumerate(spans)
    ]


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), (">u4", 7), ("<u2", 10_000)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    rng = Random(block_tokens)
    ids_by_file = {
        "mixed.bin": rng.choices([0x0102, 0x0201, 0x0200, 1], [1, 3, 3, 3], k=300),
        "one long #1 100%.bin": [5] * 100 + [0x0102],
        "unterminated.bin": [0x0102] * 9 + [5] * 19,
        "empty.bin": [],
    }
    for name, ids in ids_by_file.items():
        np.array(ids, dtype).tofile(tmp_path / name)
    counts_df = count_document_tokens(
        spark, str(tmp_path), TokenFormat(0x0102, dtype), block_tokens
    )
    assert to_multiset(
        (unquote(row.file).rpartition("/")[2], *row[1:]) for row in counts_df.collect()
    ) == to_multiset(
        (name, *span)
        for name, ids in ids_by_file.items()
        for span in find_document_spans(ids, 0x0102)
    )


def test_written_files_contain_only_token_ids_and_separators(spark, tmp_path):
    documents = [list(range(65_000)), None, [], [10, 13, 0], [10, 13, 0]]
    encoded_df = create_local_df(
        spark, zip(documents, documents), "token_ids array<int>, value array<int>"
    )
    write_token_files(
        encoded_df.coalesce(1), str(tmp_path / "out"), TokenFormat(65_279)
    )

    [file] = list_data_files(tmp_path / "out")
    assert np.fromfile(file, "<u2").tolist() == [
        i for ids in documents for i in [*(ids or []), 65_279]
    ]
    counts_df = count_document_tokens(
        spark, str(tmp_path / "out"), TokenFormat(65_279), 1000
    )
    assert [row.n_tokens for row in counts_df.orderBy("document_no").collect()] == [
        65_000,
        0,
        0,
        3,
        3,
    ]


@pytest.mark.parametrize(
    ("ids", "error"), [([1, 9], "holds the separator"), ([70_000], "not fit")]
)
def test_write_rejects_separator_and_out_of_range_ids(spark, tmp_path, ids, error):
    encoded_df = create_local_df(spark, [(ids,)], "token_ids array<int>")
    with pytest.raises(Exception, match=error):
        write_token_files(encoded_df, str(tmp_path / "out"), TokenFormat(9))


def test_empty_directory_returns_no_documents_and_truncated_file_raises(
    spark, tmp_path
):
    assert count_document_tokens(spark, str(tmp_path), TokenFormat(0)).isEmpty()
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="middle of an id.*cut.bin"):
        count_document_tokens(spark, str(tmp_path), TokenFormat(0))
