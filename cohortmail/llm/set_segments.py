"""Partition-based set similarity join over bounded batches of shingle sets.

Follows Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins" (2015). The token universe is partitioned into segments. Similar sets differ in at most H
tokens, where H is derived from their sizes. Probing the index with a set's subset in one segment
finds the sets that match exactly in that segment, and also probing its 1-deletion neighbourhood
finds those that differ by one token. Any set not found by H + 1 such probes differs in more than H
tokens and can be pruned. Probes are selected by cost.

A token missing from a candidate lowers the similarity more than an extra token does. If the bound
H still holds with missing tokens counted twice, as at low thresholds, the neighbourhood can omit
the smaller subsets. These are then mostly empty and would match sets with no overlap.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa

from cohortmail.llm.arrays import (
    segmented_count,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    flag_run_starts,
    unpack_bytes,
)
from cohortmail.llm.words import Words, window_hashes

_SPARE_SHARE = 0.15
_SPARE_SEGMENTS = 16
_FIRST_CANDIDATES = 4


@dataclass(frozen=True)
class Sets:
    """A batch of sets of sorted 64-bit hashes. Set `s` is `tokens[offsets[s]:offsets[s + 1]]`."""

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> "Sets":
        """Build the set of distinct, lowercased `width`-word shingles for each text.

        A text with at least one word but fewer than `width` produces a single shingle.
        """
        words = Words.of(texts, lower=True)
        padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        text_starts = lengths_to_offsets(padded_counts)[:-1]
        hashes = np.zeros(padded_counts.sum(), np.uint64)
        hashes[concat_ranges(text_starts, words.counts)] = words.hashes()
        counts = np.maximum(padded_counts - width + 1, 0)
        tokens = mix64(window_hashes(hashes, width)[concat_ranges(text_starts, counts)])
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            tokens[start:end].sort()
        distinct = flag_run_starts(tokens)
        distinct[offsets[:-1][counts > 0]] = True
        return cls(
            tokens[distinct], lengths_to_offsets(segmented_count(distinct, offsets))
        )

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Sets":
        data, offsets = unpack_bytes(column)
        return cls(data.view(np.uint64), offsets // 8)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Segments:
    """Sets partitioned into segments, once per size band that may contain a match.

    For each partitioning, `sets` holds the set index, `needs` the required number of probes
    (H + 1), and `offsets` the range of its segments, including empty ones. `needs_smaller`
    indicates whether its neighbourhoods must include the subsets with one token deleted.

    Segments are stored consecutively in `tokens`, with their lengths in `sizes`. A signature is a
    hash of the band, the segment and the subset of tokens in that segment.
    """

    sets: np.ndarray
    bands: np.ndarray
    needs: np.ndarray
    needs_smaller: np.ndarray
    offsets: np.ndarray
    signatures: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray

    @property
    def cuttings(self) -> np.ndarray:
        """The index of the partitioning that each segment belongs to."""
        return parent_indices(np.diff(self.offsets))

    def deletions(self) -> np.ndarray:
        """Return, for each token, the signature of its segment with that token deleted."""
        return np.repeat(self.signatures, self.sizes) - self.tokens


class SizeBands:
    """Ranges of set sizes, each with its own number of segments.

    Two sets are compared in the smaller set's band, so each set is partitioned for its own band
    and at most one lower band. Each band has more segments than its sets require, so that the
    cheapest probes can be selected.
    """

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must lie in (0, 1]")
        self._shared, self._of = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        upper_bounds = [0]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(int((upper_bounds[-1] + 1) * max(1.5, threshold**-2)))
        self._tops = np.array(upper_bounds)
        max_probes = self._tops * (self._of - self._shared) // self._shared + 1
        self._n_segments = (max_probes * (1 + _SPARE_SHARE)).astype(
            np.int64
        ) + _SPARE_SEGMENTS

    def are_similar(
        self, n_intersection: np.ndarray, n_union: np.ndarray
    ) -> np.ndarray:
        return n_intersection * self._of >= n_union * self._shared

    def cuttings(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, band and probe count (H + 1) of each partitioning.

        Partitionings in which only exact duplicates could match are omitted.
        """
        shared = self._shared
        differing = self._of - self._shared
        own_band = np.searchsorted(self._tops, sizes)
        lower_band = np.searchsorted(self._tops, -(-sizes * shared // self._of))
        diff_larger = sizes * differing // shared
        diff_smaller = (
            (sizes + self._tops[lower_band]) * differing // (self._of + shared)
        )
        max_diff = np.column_stack(
            [diff_larger, np.where(lower_band < own_band, diff_smaller, 0)]
        )
        indices = np.nonzero(max_diff)
        return (
            indices[0],
            np.column_stack([own_band, lower_band])[indices],
            max_diff[indices] + 1,
        )

    def _most_weighted_differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum token difference from a similar set, counting missing tokens twice."""
        slack = sizes * (self._of - self._shared)
        return np.maximum(slack // self._shared, 2 * slack // self._of)

    def cut(self, sets: Sets) -> Segments:
        set_ids, bands, n_probes = self.cuttings(sets.sizes)
        sizes = sets.sizes[set_ids]
        n_segments = self._n_segments[bands]
        offsets = lengths_to_offsets(n_segments)
        tokens = sets.tokens[concat_ranges(sets.offsets[set_ids], sizes)]
        # Segments are hash ranges, so each segment's tokens are contiguous in a sorted set.
        scaled = (tokens >> np.uint64(33)).view(np.int64) * np.repeat(n_segments, sizes)
        segment_ids = np.repeat(offsets[:-1], sizes) + (scaled >> 31)
        subset_sizes = np.bincount(segment_ids, minlength=offsets[-1])
        sums = np.diff(
            np.append(np.uint64(0), np.cumsum(tokens))[lengths_to_offsets(subset_sizes)]
        )
        signatures = sums + mix64(
            concat_ranges(bands << 40, n_segments).view(np.uint64)
        )
        needs_smaller = n_probes <= self._most_weighted_differences(sizes)
        return Segments(
            set_ids,
            bands,
            n_probes,
            needs_smaller,
            offsets,
            signatures,
            subset_sizes,
            tokens,
        )


class _PostingLists:
    """Inverted index posting lists of set ids, one per query signature."""

    def __init__(
        self, signatures: np.ndarray, set_ids: np.ndarray, queries: np.ndarray
    ) -> None:
        codes, uniques = pd.factorize(np.append(signatures, queries))
        indexed = codes[: len(signatures)]
        queries = codes[len(signatures) :]
        lengths = np.bincount(indexed, minlength=len(uniques))
        self._sets = set_ids[np.argsort(indexed)]
        self._starts = lengths_to_offsets(lengths)[queries]
        self.costs = lengths[queries]

    def sets(self, query_ids: np.ndarray) -> np.ndarray:
        return self._sets[concat_ranges(self._starts[query_ids], self.costs[query_ids])]


class CandidateSearch:
    """Generates candidates by probing an index of subsets and their 1-deletion neighbourhoods."""

    def __init__(self, indexed: Segments, probing: Segments) -> None:
        set_ids = indexed.sets[indexed.cuttings]
        self._probing = probing
        self._token_offsets = lengths_to_offsets(probing.sizes)
        self._equal = _PostingLists(indexed.signatures, set_ids, probing.signatures)
        self._one_less = _PostingLists(indexed.signatures, set_ids, probing.deletions())
        token_set_ids = np.repeat(set_ids, indexed.sizes)
        self._one_more = _PostingLists(
            indexed.deletions(), token_set_ids, probing.signatures
        )
        deletion_costs = np.diff(
            lengths_to_offsets(self._one_less.costs)[self._token_offsets]
        )
        deletion_costs *= probing.needs_smaller[probing.cuttings]
        # A neighbourhood probe is only useful after the exact probe, so it must not rank earlier.
        self._wider_costs = np.maximum(
            self._equal.costs, self._one_more.costs + deletion_costs
        )

    def candidates(self, partitioning: int) -> np.ndarray:
        """Return the ids of the indexed sets found by the partitioning's H + 1 cheapest probes."""
        segments = slice(*self._probing.offsets[partitioning : partitioning + 2])
        costs = np.append(self._equal.costs[segments], self._wider_costs[segments])
        selected = np.argsort(costs, kind="stable")[: self._probing.needs[partitioning]]
        is_fuzzy, selected = np.divmod(selected, len(costs) // 2)
        exact, fuzzy = (segments.start + selected[is_fuzzy == kind] for kind in (0, 1))
        n_deleted = (
            self._probing.sizes[fuzzy] * self._probing.needs_smaller[partitioning]
        )
        deleted = concat_ranges(self._token_offsets[fuzzy], n_deleted)
        hits = (
            self._equal.sets(exact),
            self._one_more.sets(fuzzy),
            self._one_less.sets(deleted),
        )
        return np.flatnonzero(np.bincount(np.concatenate(hits)))


class BlockJoin:
    """Similarity join between an indexed batch (`build_sets`) and a probe batch (`probe_sets`)."""

    def __init__(self, build_sets: Sets, probe_sets: Sets, bands: SizeBands) -> None:
        self._bands = bands
        self._probing = bands.cut(probe_sets)
        self._search = CandidateSearch(bands.cut(build_sets), self._probing)
        codes, universe = pd.factorize(np.append(build_sets.tokens, probe_sets.tokens))
        self._residents = Sets(codes[: len(build_sets.tokens)], build_sets.offsets)
        self._visitors = np.split(
            codes[len(build_sets.tokens) :], probe_sets.offsets[1:-1]
        )
        self._sizes = build_sets.sizes
        self._in_visitor = np.zeros(len(universe), np.int32)

    def _verify(
        self, probe_id: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates similar to the probe set, with their exact Jaccard similarity."""
        probe_tokens = self._visitors[probe_id]
        sizes = self._sizes[candidates]
        build_tokens = self._residents.tokens[
            concat_ranges(self._residents.offsets[candidates], sizes)
        ]
        self._in_visitor[probe_tokens] = 1
        n_intersection = np.add.reduceat(
            self._in_visitor[build_tokens], lengths_to_offsets(sizes)[:-1]
        )
        self._in_visitor[probe_tokens] = 0
        n_union = sizes + len(probe_tokens) - n_intersection
        is_similar = self._bands.are_similar(n_intersection, n_union)
        return candidates[is_similar], (n_intersection / n_union)[is_similar]

    def all_links(self, labels: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the labels and similarity of all similar pairs whose build label is the greater.

        `labels` holds one label per build set, followed by one per probe set.
        """
        build_labels, probe_labels = np.split(labels, [len(self._sizes)])
        for probe_id, partitionings in groupby(
            enumerate(self._probing.sets), itemgetter(1)
        ):
            candidates = reduce(
                np.union1d, (self._search.candidates(i) for i, _ in partitionings)
            )
            label = probe_labels[probe_id]
            matches, similarity = self._verify(
                probe_id, candidates[build_labels[candidates] > label]
            )
            yield np.full(len(matches), label), build_labels[matches], similarity

    def spanning_links(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a minimal set of edges connecting the labels of all similar probe and build sets.

        Each label is linked only to the smallest label in its connected component. Pairs that are
        already in the same component skip verification.
        """
        unique_labels, nodes = np.unique(labels, return_inverse=True)
        roots = np.arange(len(unique_labels))
        build_nodes, probe_nodes = np.split(nodes, [len(self._sizes)])

        def is_disconnected(probe_id: int) -> np.ndarray:
            return roots[build_nodes] != roots[probe_nodes[probe_id]]

        for partitioning, probe_id in enumerate(self._probing.sets):
            if not is_disconnected(probe_id).any():
                continue
            # Among near-duplicates, the first few candidates connect the probe set to all the rest.
            for candidates in np.split(
                self._search.candidates(partitioning), [_FIRST_CANDIDATES]
            ):
                if len(candidates := candidates[is_disconnected(probe_id)[candidates]]):
                    matches, _ = self._verify(probe_id, candidates)
                    to_merge = np.zeros(len(unique_labels), bool)
                    to_merge[roots[build_nodes[matches]]] = True
                    to_merge[roots[probe_nodes[probe_id]]] = True
                    roots[to_merge[roots]] = to_merge.argmax()
        is_child = roots != np.arange(len(unique_labels))
        return unique_labels[roots[is_child]], unique_labels[is_child]
