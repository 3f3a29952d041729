import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmail.llm.arrays import merge_spans
from cohortmail.llm.words import Words, window_hashes
from tests.llm.support import ascii_lower, split_words

TEXTS = st.lists(
    st.none() | st.text("aAé\0 \n\r\x1c", max_size=40), min_size=1, max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 6))
def test_window_hashes_match_iff_words_match(texts, width):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [split_words(ascii_lower(text)) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]

    windows = [
        tuple(doc_words[n : n + width])
        for doc_words in expected
        for n in range(len(doc_words) - width + 1)
    ]
    hashes = window_hashes(words.hashes(), width)[words.windows(width)[0]].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5))))
def test_merge_spans_returns_maximal_contiguous_ranges(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    starts, ends = merge_spans(starts, starts + lengths)
    assert starts.tolist() == sorted(pos for pos in covered if pos - 1 not in covered)
    assert ends.tolist() == sorted(pos + 1 for pos in covered if pos + 1 not in covered)
