"""Encode text as token ids using a `tokenizers` JSON file, for token-based operators."""

from collections.abc import Callable
from functools import cached_property, partial
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from cohortmail.llm.arrays import chunk_by_size, pack_lists, take_spans, unpack_bytes
from cohortmail.llm.id_cache import IdCache
from cohortmail.llm.words import Words

_PUNCTUATION = ".,;:!?#$%&*"
_PROBE_TEXT = f" It's  one,\ttwo .\r\n3 4\v\f{ascii_letters} é " + " ".join(
    f"An{m}d{m}" for m in _PUNCTUATION
)
_IS_MARK, _IS_LETTER = (
    np.isin(range(256), list(chars.encode())) for chars in (_PUNCTUATION, ascii_letters)
)
_ID_LISTS = pa.list_(pa.int32())
_CALL_BYTES = 512


def _ids(tokenizer: Tokenizer, text: bytes) -> list[int]:
    batch = [text.decode(errors="replace")]
    return tokenizer.encode_batch_fast(batch, add_special_tokens=False)[0].ids


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    return pa.array([_ids(tokenizer, text) for text in texts.to_pylist()], _ID_LISTS)


class _CachedWordEncoder:
    """Encodes each distinct word once and caches its token ids.

    Requires a tokenizer that encodes words independently of context. It must discard whitespace,
    split letters from trailing punctuation, and pass ASCII alphabetic words to its model either
    unchanged or lowercased.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._tokenizer = tokenizer
        self._word_end = tokenizer.token_to_id("\n")
        self._lowers = _ids(tokenizer, b"A") == _ids(tokenizer, b"a")
        self._cache = IdCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        punct_pos = np.flatnonzero(_IS_MARK[words.data])
        insert_idx = np.searchsorted(words.starts, punct_pos, "right")
        after_letter = _IS_LETTER[words.data[punct_pos - 1]] & (
            words.starts[insert_idx - 1] < punct_pos
        )
        starts, ends = (
            np.insert(
                bounds, insert_idx[after_letter] - is_end, punct_pos[after_letter]
            )
            for is_end, bounds in enumerate((words.starts, words.ends))
        )
        offsets = np.searchsorted(starts, words.byte_offsets)
        return self._cache.encode(
            take_spans(words.data, starts, ends), offsets, self._encode_new
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.ascii_is_alpha(words.view(pa.large_string())).to_numpy(
            zero_copy_only=False
        )
        non_alpha = words.filter(~is_alpha)
        alpha = words.filter(is_alpha)
        encoded = pa.concat_arrays(
            [self._encode_others(non_alpha), self._encode_plain(alpha)]
        )
        return encoded.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        words = words.view(pa.large_string())
        tokenize = self._tokenizer.model.tokenize
        normalised = (pc.ascii_lower(words) if self._lowers else words).to_numpy(
            zero_copy_only=False
        )
        ids, offsets = [], [0]
        for word in normalised:
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        return pack_lists(np.array(ids, np.int32), np.array(offsets))

    def _encode_others(self, words: pa.Array) -> pa.Array:
        strings = words.to_numpy(zero_copy_only=False)
        lengths = np.diff(unpack_bytes(words)[1])
        lines = (
            b"\n".join(strings[chunk]) + b"\n"
            for chunk in chunk_by_size(lengths, _CALL_BYTES)
        )
        id_lists = (_ids(self._tokenizer, line) for line in lines)
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        is_end = ids == self._word_end
        ends = np.flatnonzero(is_end) - np.arange(len(words))
        return pack_lists(ids[~is_end], np.append(0, ends))


class TextTokenizer:
    """Encodes texts without adding special tokens, truncating or padding.

    If `literal_specials` is set, special token strings in the input are encoded as ordinary text.
    The tokenizer file is read on the driver, so executors do not need access to it.
    """

    def __init__(self, path: str | Path, literal_specials: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._literal_specials = literal_specials

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._literal_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encoder(self) -> Callable[[pa.Array], pa.Array]:
        """The cached word encoder if the tokenizer supports it, otherwise the full-text encoder.

        Support is detected by comparing both on probe texts that test all the cache's assumptions.
        """
        tokenizer = self._load()
        added_token_texts = (
            f"a{token.content}"
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([_PROBE_TEXT, *added_token_texts], pa.binary())
        expected = _encode_full_texts(tokenizer, probe)
        encode_cached = _CachedWordEncoder(tokenizer).encode
        if encode_cached(probe).equals(expected):
            return encode_cached
        return partial(_encode_full_texts, self._load())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. `texts` must be a binary array without nulls."""
        return self._encoder(texts)
