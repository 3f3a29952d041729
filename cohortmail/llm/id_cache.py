"""Per-task token id cache that avoids re-tokenising repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from cohortmail.llm.arrays import pack_lists, unpack_lists

CACHE_BYTES = 24 << 20
BATCH_BYTES = 4 << 20


class IdCache:
    """A cache from byte strings to token ids, capped at CACHE_BYTES with no eviction."""

    def __init__(self) -> None:
        self._strings = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        parts: pa.Array,
        offsets: np.ndarray,
        encode_uncached: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return the token ids of each text, where text i is `parts[offsets[i]:offsets[i + 1]]`.

        `encode_uncached` receives the distinct cache misses and returns a list of ids for each.
        """
        n_cached = len(self._strings)
        dict_encoded = pa.concat_arrays([self._strings, parts]).dictionary_encode()
        strings, ids = dict_encoded.dictionary, self._ids
        if len(strings) > n_cached:
            ids = pa.concat_arrays([ids, encode_uncached(strings[n_cached:])])
        if strings.nbytes + ids.nbytes <= CACHE_BYTES:
            self._strings, self._ids = strings, ids
        values, part_offsets = unpack_lists(ids.take(dict_encoded.indices[n_cached:]))
        return pack_lists(values, part_offsets[offsets])
