import base64

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from cohortmail.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec
from cohortmail.llm.queries import BYTE_RANKS, resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def small_docs(small_dir):
    """The generated documents, plus the edge-case texts with unique negative IDs."""
    table = pq.read_table(f"{small_dir}/documents.parquet")
    generated_docs = zip(
        table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True
    )
    return [*generated_docs, *enumerate(EDGE_CASE_TEXTS, start=-len(EDGE_CASE_TEXTS))]


@pytest.fixture(scope="session")
def corpus_dir(small_docs, tmp_path_factory):
    """A data directory with `small_docs` as its `documents` table."""
    data_dir = tmp_path_factory.mktemp("corpus")
    columns = list(zip(*small_docs, strict=True))
    pq.write_table(
        pa.table(columns, ["doc_id", "text"]), data_dir / "documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec.from_file(resolve_vocabulary_path(BYTE_RANKS))


@pytest.fixture(scope="session")
def library_encoding():
    lines = map(
        bytes.split, resolve_vocabulary_path(BYTE_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
