"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, STOC 2002), compared exactly in tiles.

The Hamming distance between two fingerprints is at least the difference between their popcounts, and the same bound
holds per segment. Distinct fingerprints are therefore partitioned into cells by their per-segment popcounts, and each
cell is split into tiles. A tile is compared only with tiles whose popcounts are within the maximum distance of its own;
other tile pairs are never generated. Each task compares its tile pairs using XOR and popcount, and emits a spanning
forest instead of all edges.

Popcount pruning alone leaves a constant fraction of all pairs, which is too many beyond a few million fingerprints.
Larger inputs are bucketed first: two near-duplicate fingerprints agree on at least one of `max_distance + 1` disjoint
bands of bits, so each band's values define buckets that are tiled independently. Bucket sizes stay roughly constant up
to about 17 billion distinct fingerprints.

There are no false negatives. The numbers of segments and buckets scale with the corpus and affect only performance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.batches import make_text_udf
from sparkbars.operators.components import find_connected_components
from sparkbars.operators.joins import salted_join
from sparkbars.session import get_shuffle_partitions
from sparkbars.sources.scratch import write_scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIZE = 2048

_FINGERPRINT_BITS = 64
_SEED = 42
_SEGMENT_CHOICES = (1, 2, 4, 8)
_TILES_PER_BUCKET = 128
_VOTES_PER_BATCH = 1 << 16
_COMPARISONS_PER_BATCH = 1 << 16


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than `shingle_words` words
    forms a single shingle. Null texts and texts with no words have a fingerprint of zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(data, shingle_words)
                for data in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return make_text_udf(hash_batch, "long")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every (doc_id, text) row.

    `component_id` is the minimum doc_id in the row's connected component, where edges connect fingerprints within
    Hamming distance `max_distance`. Texts with no words are clustered like any other. Rows with a null doc_id are
    clustered too, but are ignored when choosing the component id.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(
        write_scratch_table(fingerprints, "fingerprints"), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the minimum doc_id, preserving all columns.

    Null ids sort last. Ties on doc_id are broken by a hash of the text. If both match, an arbitrary row is kept.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_key"),
    ).alias("place")
    fingerprints = write_scratch_table(
        docs.select(row_key, fingerprint("text", shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    key_counts = fingerprints.groupBy("place", "fingerprint").agg(
        F.count("*").alias("copies")
    )
    representatives = _find_component_representatives(
        key_counts.select("fingerprint", F.struct("place", "copies").alias("member")),
        max_distance,
    )
    retained_keys = write_scratch_table(
        representatives.where("is_root").select("leader.*"), "kept"
    )

    # Shuffle the texts only once. Only the few retained rows with duplicate keys need a second shuffle to deduplicate.
    keyed_rows = docs.select(row_key, F.struct("*").alias("row"))
    deduplicated = keyed_rows.join(
        retained_keys.where("copies = 1"), "place", "left_semi"
    )
    duplicate_keys = retained_keys.where("copies > 1")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_rows.join(duplicate_keys, "place", "left_semi").dropDuplicates(
                ["place"]
            )
        )
    return deduplicated.select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of (doc_id, fingerprint)."""
    representatives = _find_component_representatives(
        fingerprints.select("fingerprint", F.col("doc_id").alias("member")),
        max_distance,
        tile_size,
    )
    clustered = salted_join(
        fingerprints.select("doc_id", "fingerprint"),
        representatives,
        ["fingerprint"],
        ["doc_id"],
    )
    return clustered.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def candidate_tile_pairs(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the (left, right) tiles of distinct fingerprints that pass the popcount filter, with each pair once."""
    n_fingerprints = distinct_fingerprints.count()
    bucket_bits = _choose_bucket_bits(
        n_fingerprints // (tile_size * _TILES_PER_BUCKET), max_distance
    )
    n_segments = _choose_segment_count(n_fingerprints >> bucket_bits, tile_size)
    segment_bits = _FINGERPRINT_BITS // n_segments
    popcounts = (
        F.bit_count(_extract_bits(segment_bits * segment, segment_bits)).cast("long")
        for segment in range(n_segments)
    )
    cell_in_bucket = sum(
        popcount * _place_value(segment, segment_bits)
        for segment, popcount in enumerate(popcounts)
    )
    cell_ids = (
        bucket_id * _place_value(n_segments, segment_bits) + cell_in_bucket
        for bucket_id in _bucket_ids(bucket_bits, max_distance)
    )
    cell_assignments = distinct_fingerprints.select(
        "fingerprint", F.explode(F.array(*cell_ids)).alias("cell")
    )

    cells = write_scratch_table(
        cell_assignments.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_size).alias("tiles")
        ),
        "cells",
    )
    with_tile_counts = salted_join(cell_assignments, cells, ["cell"], ["fingerprint"])
    tile_id = F.pmod(F.xxhash64("cell", "fingerprint"), "tiles").alias("tile")
    tiles = write_scratch_table(
        with_tile_counts.groupBy("cell", tile_id).agg(
            F.collect_list("fingerprint").alias("members")
        ),
        "tiles",
    )

    offsets = F.lit(
        np.array(
            sorted(
                {
                    offset
                    for offset in _neighbor_cell_offsets(
                        n_segments, segment_bits, max_distance
                    )
                    if offset >= 0
                }
            ),
            np.int64,
        )
    )
    left_tiles = tiles.select(
        F.col("members").alias("left"), "tile", "cell", F.explode(offsets).alias("step")
    )
    left_tiles = left_tiles.withColumn("cell", F.col("cell") + F.col("step")).join(
        cells, "cell"
    )
    first_right_tile = F.when(F.col("step") == 0, F.col("tile")).otherwise(0)
    left_tiles = left_tiles.select(
        "left",
        "cell",
        F.explode(F.sequence(first_right_tile, F.col("tiles") - 1)).alias("tile"),
    )

    # Tiles are small but expensive to compare, so repartition explicitly to stop AQE from coalescing their partitions.
    n_partitions = get_shuffle_partitions(distinct_fingerprints.sparkSession)
    left_tiles, right_tiles = (
        side.repartition(n_partitions, "cell", "tile") for side in (left_tiles, tiles)
    )
    return left_tiles.join(right_tiles.hint("merge"), ["cell", "tile"]).select(
        "left", F.col("members").alias("right")
    )


def _find_component_representatives(
    members: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each distinct fingerprint with `leader`, its component's minimum member, and `is_root`.

    `is_root` is true for exactly one fingerprint per component.
    """
    distinct_fingerprints = write_scratch_table(
        members.groupBy("fingerprint").agg(F.min("member").alias("member")), "distinct"
    )
    tile_pairs = candidate_tile_pairs(distinct_fingerprints, max_distance, tile_size)
    edges = tile_pairs.mapInArrow(
        lambda batches: _compute_tile_edges(batches, max_distance),
        "one long, other long",
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    components = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = write_scratch_table(components, "components")
    with_representatives = salted_join(
        components,
        components.groupBy("root").agg(F.min("member").alias("leader")),
        ["root"],
        ["fingerprint"],
    )
    return with_representatives.select(
        "fingerprint",
        "leader",
        (F.col("root") == F.col("fingerprint")).alias("is_root"),
    )


def _simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _extract_bits(offset: int, n_bits: int) -> Column:
    """Extract `n_bits` bits of the fingerprint as an integer, starting `offset` bits from the most significant bit."""
    return F.shiftrightunsigned(
        F.shiftleft("fingerprint", offset), _FINGERPRINT_BITS - n_bits
    )


def _choose_bucket_bits(target_buckets: int, max_distance: int) -> int:
    """Return how many bits of each band form the bucket key, or 0 unless bucketing more than halves the comparisons."""
    bucket_bits = min(
        max(target_buckets, 1).bit_length() - 1, _FINGERPRINT_BITS // (max_distance + 1)
    )
    return bucket_bits if 1 << bucket_bits > 2 * (max_distance + 1) else 0


def _bucket_ids(bucket_bits: int, max_distance: int) -> list[Column]:
    """Return the ids of the buckets that a fingerprint belongs to."""
    if not bucket_bits:
        return [F.lit(0).cast("long")]
    return [
        _extract_bits(band * (_FINGERPRINT_BITS // (max_distance + 1)), bucket_bits)
        + (band << bucket_bits)
        for band in range(max_distance + 1)
    ]


def _choose_segment_count(n_fingerprints: int, tile_size: int) -> int:
    """Return the largest segment count at which a uniformly random fingerprint's cell averages at least half a tile."""

    def expected_cell_size(n_segments: int) -> float:
        segment_bits = _FINGERPRINT_BITS // n_segments
        return (
            n_fingerprints
            * (math.comb(2 * segment_bits, segment_bits) / 4**segment_bits)
            ** n_segments
        )

    return max(
        (
            n_segments
            for n_segments in _SEGMENT_CHOICES
            if expected_cell_size(n_segments) >= tile_size / 2
        ),
        default=1,
    )


def _place_value(segment: int, segment_bits: int) -> int:
    """Return a segment's place value in a cell id, whose digits are the per-segment popcounts.

    The base is large enough that adding a neighbor offset never carries into an unrelated cell.
    """
    return (2 * segment_bits + 1) ** segment


def _neighbor_cell_offsets(
    n_segments: int, segment_bits: int, max_distance: int
) -> Iterator[int]:
    """Yield the id offsets between cells whose popcounts differ by at most `max_distance` in total."""
    if not n_segments:
        yield 0
        return
    max_delta = min(max_distance, segment_bits)
    for delta in range(-max_delta, max_delta + 1):
        for remaining_offset in _neighbor_cell_offsets(
            n_segments - 1, segment_bits, max_distance - abs(delta)
        ):
            yield delta * _place_value(n_segments - 1, segment_bits) + remaining_offset


def _compute_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [
            _spanning_forest_edges(
                left.values.to_numpy(), right.values.to_numpy(), max_distance
            )
            for left, right in zip(batch["left"], batch["right"])
        ]
        yield pa.record_batch(
            list(np.concatenate(forests, axis=1)), names=["one", "other"]
        )


def _spanning_forest_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return at most one edge per fingerprint, with the same connectivity as all near-duplicate pairs of the two tiles."""
    rows_per_batch = _COMPARISONS_PER_BATCH // len(right) + 1
    match_indices = []
    for start in range(0, len(left), rows_per_batch):
        distances = np.bitwise_count(
            (left[start : start + rows_per_batch, None] ^ right).view(np.uint64)
        )
        match_indices.append(
            np.flatnonzero(distances <= max_distance) + start * len(right)
        )
    src, dst = np.divmod(np.concatenate(match_indices), len(right))
    dst += len(left)

    nodes = np.concatenate([left, right])
    parent = np.arange(len(nodes))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]
