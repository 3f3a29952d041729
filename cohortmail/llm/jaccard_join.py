"""Exact near-duplicate clustering by Jaccard similarity of word shingles.

Candidate pairs come from the segment signatures in `set_segments`, which have no false negatives.
The steps are arranged so that a group of n near duplicates takes about n comparisons, not n^2:

1. Deduplicate documents with identical shingle sets into a single node.
2. Prune nodes with H + 1 unique signatures, which cannot have a match. This removes most nodes.
3. Partition the rest into size-bounded shards, co-locating similar nodes. Join each node with its
   own shard and with the first shard of its family, which connects most of every group.
4. Look up each node's H + 1 lowest-cost signatures to find shards with candidates from components
   larger than its own, and join it with those shards to complete the groups.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmail.functions.logic import union_all
from cohortmail.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    flag_run_starts,
)
from cohortmail.llm.documents import DOC_KEY, doc_key_columns, select_texts
from cohortmail.llm.frames import (
    Columns,
    map_batches,
    map_groups,
    unique_column_name,
    materialise,
)
from cohortmail.llm.set_segments import BlockJoin, Sets, SizeBands
from cohortmail.operators.graph import connected_components
from cohortmail.operators.skew import prepare_for_skew_join
from cohortmail.sources.folders import Folder, temporary_folder

SHARD_TOKENS = 1 << 17

_MIN_WEIGHT = 64
_NODE_BITS = 57

# Counting signatures is the largest shuffle. Bands share no signatures, so they can be counted in
# separate passes to reduce peak disk usage.
_WAVES = 2

# Spark can prune rows before a join's shuffle with a runtime Bloom filter if the other side is
# filtered and small enough. Text rows are wide enough to make this worthwhile at any row count.
_BLOOM_JOIN_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
}


def _compute_digests(sets: Sets) -> np.ndarray:
    """Return a 128-bit digest of each set as two longs."""
    spans = pairwise(sets.offsets.tolist())
    digests = b"".join(
        xxhash.xxh3_128_digest(sets.tokens[start:end]) for start, end in spans
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _profile_documents(texts: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """Compute each document's set size, `digest` and lookups per segmentation (`cuttings`)."""

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        sets = Sets.of_shingles(batch["text"], width)
        digests = _compute_digests(sets)
        set_indices, band_ids, lookup_counts = bands.cuttings(sets.sizes)
        segmentations = [digests[set_indices, 0] + band_ids, lookup_counts]
        return (
            *batch.select(["doc_id", *DOC_KEY]).columns,
            sets.sizes,
            pack_bytes(digests.ravel(), 2 * np.arange(len(batch) + 1)),
            pack_lists(
                pa.StructArray.from_arrays(segmentations, ["cutting", "need"]),
                lengths_to_offsets(np.bincount(set_indices, minlength=len(batch))),
            ),
        )

    schema = (
        "doc_id long, doc long, text_hash long, n_shingles long, digest binary, "
        "cuttings array<struct<cutting long, need long>>"
    )
    return map_batches(texts, profile_batch, schema)


def _build_nodes(profiles: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct non-empty shingle set and record its `first` document."""
    first_doc = F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
    by_digest = profiles.filter(F.col("n_shingles") > 0).groupBy("digest")
    nodes = by_digest.agg(first_doc, F.first("cuttings").alias("cuttings"))
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _count_unique_signatures(
    texts: DataFrame, width: int, bands: SizeBands, pass_index: int
) -> DataFrame:
    """Count the signatures unique to each segmentation (`cutting`) for the bands in this pass."""

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        sets = Sets.of_shingles(batch["text"], width)
        segments = bands.cut(sets)
        segmentation_ids = _compute_digests(sets)[segments.sets, 0] + segments.bands
        segmentation_indices = segments.cuttings
        mask = (segments.sizes > 0) & (segments.bands % _WAVES == pass_index)[
            segmentation_indices
        ]
        return (
            segments.signatures[mask].view(np.int64),
            segmentation_ids[segmentation_indices[mask]],
        )

    return (
        map_batches(
            texts.select("text"), compute_signatures, "signature long, cutting long"
        )
        .groupBy("signature")
        .agg(F.min("cutting").alias("cutting"), F.max("cutting").alias("last"))
        .filter(F.col("cutting") == F.col("last"))
        .groupBy("cutting")
        .agg(F.count("*").alias("n_private"))
    )


def _compute_shortfalls(nodes: DataFrame, unique_counts: DataFrame) -> DataFrame:
    """Compute each node's `shortfall`: how many more unique signatures it needs to be pruned."""
    segmentations = nodes.select("node", "first.*", F.inline("cuttings"))
    segmentations = segmentations.join(unique_counts, "cutting", "left")
    shortfall = F.max(F.col("need") - F.zeroifnull("n_private"))
    return segmentations.groupBy("node", *DOC_KEY).agg(shortfall.alias("shortfall"))


def _build_shingle_sets(
    texts: DataFrame, candidate_nodes: DataFrame, width: int
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = Sets.of_shingles(batch["text"], width)
        weights = np.maximum(sets.sizes, _MIN_WEIGHT)
        return batch["node"], weights, pack_bytes(sets.tokens, sets.offsets)

    candidate_texts = texts.join(candidate_nodes, DOC_KEY).select("node", "text")
    return map_batches(
        candidate_texts, shingle_batch, "node long, weight long, tokens binary"
    ).distinct()


def _build_postings(
    sets: DataFrame, bands: SizeBands, *passthrough_cols: str
) -> DataFrame:
    """Return one row per segment of each segmentation, with the long-typed `passthrough_cols`."""

    def emit_postings(batch: pa.RecordBatch) -> Columns:
        segments = bands.cut(Sets.of_bytes(batch["tokens"]))
        segmentation_indices = segments.cuttings
        return (
            segments.signatures.view(np.int64),
            segments.sizes == 0,
            segments.bands[segmentation_indices],
            segments.needs[segmentation_indices],
            *batch.select(passthrough_cols)
            .take(segments.sets[segmentation_indices])
            .columns,
        )

    long_fields = ", ".join(
        f"{name} long" for name in ("band", "need", *passthrough_cols)
    )
    schema = f"signature long, is_empty boolean, {long_fields}"
    return map_batches(sets.select("tokens", *passthrough_cols), emit_postings, schema)


def _partition_by_weight(
    rows: DataFrame, key: str, name: str, max_weight: int
) -> DataFrame:
    """Hash each key's nodes into buckets of up to about `max_weight`, with ids in column `name`."""
    bucket_counts = rows.groupBy(key).agg(
        F.ceil(F.sum("weight") / max_weight).alias("n_parts")
    )
    bucket_id = F.xxhash64(key, F.pmod(F.xxhash64("node", key), "n_parts"))
    return (
        rows.join(prepare_for_skew_join(bucket_counts), key)
        .withColumn(name, bucket_id)
        .drop("n_parts")
    )


def _assign_shards(sets: DataFrame, bands: SizeBands, shard_tokens: int) -> DataFrame:
    """Assign each node a `family` and a `shard` within that family.

    The family is the most frequent minimum node id across the node's shared signatures.
    """
    postings = _build_postings(sets, bands, "node").filter(~F.col("is_empty"))
    signature_stats = postings.groupBy("signature").agg(
        F.min("node").alias("first"), F.count("*").alias("n")
    )
    votes = postings.join(
        prepare_for_skew_join(signature_stats.filter(F.col("n") > 1)), "signature"
    )
    vote_counts = votes.groupBy("node", "first").agg((-F.count("*")).alias("against"))
    top_voted = vote_counts.groupBy("node").agg(
        F.min(F.struct("against", "first"))["first"].alias("first")
    )
    families = sets.join(top_voted, "node", "left").select(
        "node", "weight", F.coalesce("first", "node").alias("family")
    )
    return _partition_by_weight(families, "family", "shard", shard_tokens)


def _find_family_probes(shard_assignments: DataFrame) -> DataFrame:
    first_shards = shard_assignments.groupBy("family").agg(F.min("shard").alias("lead"))
    shards = F.explode(F.array_distinct(F.array("shard", "lead"))).alias("shard")
    return shard_assignments.join(prepare_for_skew_join(first_shards), "family").select(
        "node", "weight", shards
    )


def _find_remaining_probes(
    members: DataFrame, bands: SizeBands, scratch: Folder
) -> DataFrame:
    """For each node, find the shards that may contain a match with a higher label.

    Labels increase with component size, so nodes in large components do not probe smaller ones.
    """
    postings = materialise(
        _build_postings(members, bands, "node", "weight", "label", "shard"), scratch
    )
    signature_stats = postings.groupBy("signature").agg(
        F.max("label").alias("top"), F.count("*").alias("n")
    )
    cost = F.when(F.col("top") > F.col("label"), F.col("n")).otherwise(0)
    cost_window = Window.partitionBy("node", "band").orderBy("cost", "signature")
    lookups = (
        postings.join(prepare_for_skew_join(signature_stats), "signature")
        .withColumn("cost", cost)
        .withColumn("place", F.row_number().over(cost_window))
        .filter((F.col("place") <= F.col("need")) & (F.col("cost") > 0))
        .select("signature", "node", "weight", "label")
    )
    shards = postings.groupBy("signature", "shard").agg(F.max("label").alias("top"))
    probes = lookups.join(shards, "signature").filter(F.col("top") > F.col("label"))
    return probes.select("node", "weight", "shard").distinct()


def _build_join_blocks(
    members: DataFrame, visits: DataFrame, shard_tokens: int, scratch: Folder
) -> DataFrame:
    """Build join blocks (`party`), each with one shard's sets and a bounded number of probes."""
    blocks = materialise(
        _partition_by_weight(visits, "shard", "party", shard_tokens), scratch
    )
    probe_side = blocks.select("party", "node").join(members, "node")
    build_side = blocks.select("party", "shard").distinct().join(members, "shard")
    return union_all(
        side.select(
            "party", "label", "tokens", F.lit(side is probe_side).alias("is_visitor")
        )
        for side in (build_side, probe_side)
    )


def _iter_block_joins(
    batch: pa.RecordBatch, bands: SizeBands
) -> Iterator[tuple[BlockJoin, np.ndarray]]:
    """Yield a `BlockJoin` and its row labels for each block in the batch."""
    bounds = np.append(
        np.flatnonzero(flag_run_starts(batch["party"].to_numpy())), len(batch)
    )
    for start, end in pairwise(bounds):
        block = batch[start:end].sort_by("is_visitor")
        n_build_rows = block["is_visitor"].false_count
        sides = map(
            Sets.of_bytes,
            (block["tokens"][:n_build_rows], block["tokens"][n_build_rows:]),
        )
        yield BlockJoin(*sides, bands), block["label"].to_numpy()


def _connect(
    members: DataFrame,
    visits: DataFrame,
    bands: SizeBands,
    shard_tokens: int,
    scratch: Folder,
) -> DataFrame:
    """Join nodes with the shards they probe; return the `component` and `size` of linked labels."""

    def find_spanning_edges(batch: pa.RecordBatch) -> Columns:
        edges = [
            block_join.spanning_links(labels)
            for block_join, labels in _iter_block_joins(batch, bands)
        ]
        return list(np.concatenate(edges, axis=1))

    blocks = _build_join_blocks(members, visits, shard_tokens, scratch)
    edges = map_groups(blocks, "party", find_spanning_edges, "a long, b long")
    return connected_components(edges, scratch).withColumnRenamed("node", "label")


class _Corpus(NamedTuple):
    """Document profiles, distinct shingle sets, and shard assignments for the candidate nodes.

    `members` holds the candidate nodes with their tokens, `shard` and a `label` initialised to
    their `node` id.
    """

    profiles: DataFrame
    nodes: DataFrame
    homes: DataFrame
    members: DataFrame


def _prepare_corpus(
    docs: DataFrame, bands: SizeBands, width: int, shard_tokens: int, scratch: Folder
) -> _Corpus:
    texts = select_texts(docs, *doc_key_columns())
    is_candidate = F.col("shortfall") > 0
    profiles = materialise(_profile_documents(texts, width, bands), scratch)
    nodes = materialise(_build_nodes(profiles), scratch)
    unique_counts = [
        materialise(_count_unique_signatures(texts, width, bands, i), scratch)
        for i in range(_WAVES)
    ]
    candidate_nodes = materialise(
        _compute_shortfalls(nodes, union_all(unique_counts)).filter(is_candidate),
        scratch,
    )
    sets = materialise(
        _build_shingle_sets(texts, candidate_nodes.filter(is_candidate), width),
        scratch,
        _BLOOM_JOIN_CONF,
    )
    shard_assignments = materialise(_assign_shards(sets, bands, shard_tokens), scratch)
    members = sets.join(shard_assignments.select("node", "shard"), "node").withColumn(
        "label", F.col("node")
    )
    return _Corpus(profiles, nodes, shard_assignments, members)


def _find_components(
    corpus: _Corpus, bands: SizeBands, shard_tokens: int, scratch: Folder
) -> DataFrame:
    """Map each `node` to its connected component (`group`), identified by one of its node ids."""
    members = corpus.members
    family_components = _connect(
        members, _find_family_probes(corpus.homes), bands, shard_tokens, scratch
    )

    size_ordered_label = F.shiftleft(F.floor(F.log2("size")), _NODE_BITS) + F.col(
        "component"
    )
    members = members.join(family_components, "label", "left").withColumn(
        "label", F.coalesce(size_ordered_label, "node")
    )
    members = materialise(members.drop("component", "size"), scratch)
    probes = _find_remaining_probes(members, bands, scratch)
    merged_components = _connect(members, probes, bands, shard_tokens, scratch)

    group = F.coalesce("component", "label").bitwiseAND((1 << _NODE_BITS) - 1)
    return members.join(
        prepare_for_skew_join(merged_components), "label", "left"
    ).select("node", group.alias("group"))


def _cluster_documents(
    docs: DataFrame, threshold: float, width: int, shard_tokens: int
) -> DataFrame:
    """Return each row's id, DOC_KEY and `n_shingles`, and the `first` row of its group, if any."""
    bands = SizeBands(threshold)
    with temporary_folder(docs.sparkSession, "jaccard") as scratch:
        corpus = _prepare_corpus(docs, bands, width, shard_tokens, scratch)
        grouped = corpus.nodes.join(
            _find_components(corpus, bands, shard_tokens, scratch), "node", "left"
        )
        grouped = grouped.select(
            "digest", "first", F.coalesce("group", "node").alias("group")
        )
        grouped = materialise(grouped, scratch)
        representatives = grouped.groupBy("group").agg(F.min("first").alias("first"))
        digest_representatives = grouped.drop("first").join(
            prepare_for_skew_join(representatives), "group"
        )
        clustered = corpus.profiles.join(digest_representatives, "digest", "left")
        return materialise(clustered.select("doc_id", *DOC_KEY, "n_shingles", "first"))


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Each document is represented by its set of `width`-word shingles, ASCII-lowercased and hashed to
    64 bits; a shorter document forms a single shingle. Two documents match if their Jaccard
    similarity is at least `threshold`. `shard_tokens` limits how much a task joins at a time and
    does not affect the result.

    Null texts and texts with no words match nothing. Each row is compared on its own full text, so
    duplicate rows get the same result. Rows with null ids match normally, but `component_id` is
    null only if the component has no other id. Other columns are ignored, and empty input gives
    empty output.
    """
    component = F.coalesce("first.doc_id", "doc_id").alias("component_id")
    return _cluster_documents(docs, threshold, width, shard_tokens).select(
        "doc_id", "n_shingles", component
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    shard_tokens: int = SHARD_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs that match under `find_near_duplicate_groups`, and a membership table.

    Documents with identical shingle sets are represented by their smallest id. The first DataFrame
    has `id_a`, `id_b` and `similarity` for each matching pair of representatives, with
    `id_a <= id_b`. The second maps every row's `doc_id` to its `representative_id`. The number of
    pairs can be quadratic in the size of a near-duplicate group.
    """
    bands = SizeBands(threshold)

    def find_all_edges(batch: pa.RecordBatch) -> Columns:
        edges = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for block_join, labels in _iter_block_joins(batch, bands):
            edges += block_join.all_links(labels)
        return [np.concatenate(column) for column in zip(*edges, strict=True)]

    with temporary_folder(docs.sparkSession, "jaccard") as scratch:
        profiles, nodes, _, members = _prepare_corpus(
            docs, bands, width, shard_tokens, scratch
        )
        probes = _find_remaining_probes(members, bands, scratch)
        blocks = _build_join_blocks(members, probes, shard_tokens, scratch)
        edges = map_groups(
            blocks, "party", find_all_edges, "a long, b long, similarity double"
        )
        for endpoint in "ab":
            edges = edges.join(
                nodes.select("node", "first").toDF(endpoint, f"first_{endpoint}"),
                endpoint,
            )
        ids = [
            selector("first_a", "first_b")["doc_id"]
            for selector in (F.least, F.greatest)
        ]
        pairs = edges.select(*ids, "similarity").toDF("id_a", "id_b", "similarity")
        representative = F.coalesce("first.doc_id", "doc_id").alias("representative_id")
        membership = profiles.join(nodes, "digest", "left").select(
            "doc_id", representative
        )
        return materialise(pairs), materialise(membership)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    All columns are preserved. Rows with no words are kept, but rows with the same id and text are
    always deduplicated.
    """
    clustered = _cluster_documents(docs, threshold, width, shard_tokens)
    is_representative = F.struct(*DOC_KEY) == F.col("first").dropFields("doc_id")
    join_keys = [unique_column_name(docs, name) for name in DOC_KEY]
    retained_keys = (
        clustered.filter(F.col("first").isNull() | is_representative)
        .select(DOC_KEY)
        .toDF(*join_keys)
    )
    keyed_docs = docs.withColumns(dict(zip(join_keys, doc_key_columns(), strict=True)))
    return (
        keyed_docs.join(retained_keys, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )
