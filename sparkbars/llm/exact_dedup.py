"""Exact deduplication using composable polynomial fingerprints, verified against the original texts.

A text's bytes are the coefficients of a polynomial H, so H(AB) = H(A) + x^len(A) * H(B). The chunks of a very large
document can therefore be hashed by different tasks, shifted by their byte offsets, and combined with a plain sum.

Only texts that share a fingerprint are read again. They are verified by comparing the min and max chunk at each offset.
Map-side partial aggregation handles skew: even a text that makes up a third of the corpus is shuffled only once per
task. Groups with a hash collision are fingerprinted again at random evaluation points until the collision is resolved.
"""

from __future__ import annotations

import uuid
from random import SystemRandom

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    struct_array,
    make_text_udf,
)
from sparkbars.llm.corpus import null_as_empty
from sparkbars.operators.joins import salted_join
from sparkbars.operators.series import get_latest_rows
from sparkbars.sources.scratch import write_scratch_table

CHUNK_BYTES = 64 << 10

# Two primes small enough that a product of residues fits in 64 bits, and the polynomial's evaluation point for each.
MODULI = (2**31 - 1, 2**31 - 19)
HASH_BASES = (1_583_458_089, 784_588_716)

# A float64 can sum this many byte * residue products without losing precision.
_BLOCK_BYTES = 128

_HASH_FIELDS = ("high", "low")
_FINGERPRINT_COLUMNS = ["n_bytes", "fingerprint"]


def normalize_text(text: Column | str) -> Column:
    """Normalize text for comparison: lowercase ASCII letters only, and treat null as the empty string."""
    return make_text_udf(lambda texts: pc.ascii_lower(texts), "string")(text)


def fingerprints(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    points: tuple[int, int] = HASH_BASES,
) -> DataFrame:
    """Return (doc_id, n_bytes, fingerprint, copies) per distinct (doc_id, text) row, independent of `chunk_bytes`."""
    return _compute_fingerprints(_select_keyed_texts(docs), chunk_bytes, points).select(
        "document.doc_id", *_FINGERPRINT_COLUMNS, "copies"
    )


def with_duplicate_groups(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    points: tuple[int, int] = HASH_BASES,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to (doc_id, text) rows. `chunk_bytes` and `points` never affect the result.

    Rows are grouped by their `normalize_text` value, so null and empty texts share a group. `keep_id` is the group's
    highest doc_id, with nulls ordered first, and `group_size` is its row count, including repeated rows. `kept` is true
    for every row in the group with that id. `docs` is scanned three times, so it should be materialized.
    """
    annotated, group_col = _with_group_struct(docs, chunk_bytes, points)
    return annotated.withColumns(
        {
            field: annotated[group_col][field]
            for field in ("keep_id", "group_size", "kept")
        }
    ).drop(group_col)


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Keep one unmodified row per `with_duplicate_groups` group, even if several rows share its highest doc_id."""
    annotated, group_col = _with_group_struct(docs, chunk_bytes, HASH_BASES)
    kept_rows = annotated.select(
        F.struct("*").dropFields(group_col).alias("row"), f"{group_col}.*"
    ).where("kept")
    deduplicated = get_latest_rows(
        kept_rows.where("group_size > 1"), ["leader"], ["document"]
    )
    return kept_rows.where("group_size = 1").unionByName(deduplicated).select("row.*")


def _document_key() -> Column:
    """Build a composite key from doc_id and a text hash, to distinguish rows with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(null_as_empty("text")).alias("text_key"))


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        _document_key().alias("document"), null_as_empty("text").alias("text")
    )


def _with_group_struct(
    docs: DataFrame, chunk_bytes: int, points: tuple[int, int]
) -> tuple[DataFrame, str]:
    """Return `docs` with a struct column describing each row's duplicate group, and that column's unique name."""
    key_col, match_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    duplicates = _find_verified_duplicates(
        _select_keyed_texts(docs), chunk_bytes, points
    )
    duplicates = duplicates.select(
        F.col("document").alias(key_col),
        F.struct("leader", "group_size").alias(match_col),
    )
    leader = F.coalesce(f"{match_col}.leader", key_col)
    group_struct = F.struct(
        F.col(key_col).alias("document"),
        leader.alias("leader"),
        leader["doc_id"].alias("keep_id"),
        F.coalesce(f"{match_col}.group_size", F.lit(1)).alias("group_size"),
        leader["doc_id"].eqNullSafe(F.col("doc_id")).alias("kept"),
    )
    joined = docs.withColumn(key_col, _document_key()).join(
        duplicates.hint("merge"), key_col, "left"
    )
    return joined.withColumn(key_col, group_struct).drop(match_col), key_col


def _find_verified_duplicates(
    texts: DataFrame, chunk_bytes: int, points: tuple[int, int]
) -> DataFrame:
    """Return (document, leader, group_size) for documents whose text appears in more than one row."""
    fingerprinted = write_scratch_table(
        _compute_fingerprints(texts, chunk_bytes, points), "fingerprints"
    )
    groups = fingerprinted.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.max("document").alias("leader"), F.sum("copies").alias("group_size")
    )
    candidates = salted_join(
        fingerprinted,
        groups.where("group_size > 1"),
        _FINGERPRINT_COLUMNS,
        ["document"],
    )
    candidates = write_scratch_table(
        candidates.select("document", "leader", "group_size"), "suspects"
    )

    # Force a sort-merge join: the candidate set grows with the corpus, so it must not be broadcast.
    collision_groups = write_scratch_table(
        _find_collision_groups(
            texts.join(candidates.hint("merge"), "document"), chunk_bytes
        ),
        "collisions",
    )
    if collision_groups.isEmpty():
        return candidates
    colliding_texts = texts.join(
        candidates.join(collision_groups, "leader", "left_semi"),
        "document",
        "left_semi",
    )
    retry_points = tuple(SystemRandom().randrange(2, modulus) for modulus in MODULI)
    resolved = _find_verified_duplicates(
        write_scratch_table(colliding_texts, "colliding"), chunk_bytes, retry_points
    )
    return candidates.join(collision_groups, "leader", "left_anti").unionByName(
        resolved
    )


def _find_collision_groups(candidates: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the `leader` key of each group whose texts differ in at least one chunk."""
    chunks = _explode_chunks(
        candidates.select("leader", normalize_text("text").alias("text")),
        "leader",
        chunk_bytes,
    )
    compared = chunks.groupBy("leader", "offset").agg(
        (F.min("chunk") != F.max("chunk")).alias("differs")
    )
    return compared.where("differs").select("leader").distinct()


def _compute_fingerprints(
    texts: DataFrame, chunk_bytes: int, points: tuple[int, int]
) -> DataFrame:
    hash_udf = make_text_udf(
        lambda chunks, offsets: _shifted_chunk_hashes(chunks, offsets, points),
        "high long, low long",
    )
    chunk = F.col("chunk")
    is_single_chunk = F.col("n_bytes") <= chunk_bytes

    # Hash single-chunk texts before the shuffle and longer texts after it. An empty chunk hashes to zero.
    pre_shuffle_cols = {
        "early": hash_udf(F.when(is_single_chunk, chunk), "offset"),
        "chunk": F.when(~is_single_chunk, chunk),
    }
    chunked = _explode_chunks(texts, "document", chunk_bytes).withColumns(
        pre_shuffle_cols
    )
    shuffled = (
        chunked.groupBy(chunked.columns)
        .count()
        .withColumn("late", hash_udf(chunk, "offset"))
    )
    high, low = (
        F.sum(F.col("early")[field] + F.col("late")[field]) % modulus
        for field, modulus in zip(_HASH_FIELDS, MODULI)
    )
    fingerprint = (F.shiftleft(high, 32) + low).alias("fingerprint")
    return shuffled.groupBy("document", "n_bytes").agg(
        fingerprint, F.min("count").alias("copies")
    )


def _explode_chunks(texts: DataFrame, key: str, chunk_bytes: int) -> DataFrame:
    """Split each text's UTF-8 bytes into (key, n_bytes, offset, chunk) rows. An empty text yields one row."""
    n_bytes = F.octet_length("data")
    offsets = F.explode(
        F.sequence(F.lit(0), F.greatest(n_bytes - 1, F.lit(0)), F.lit(chunk_bytes))
    )
    exploded = texts.select(key, F.col("text").cast("binary").alias("data")).withColumn(
        "offset", offsets
    )
    chunk = F.substring("data", F.col("offset") + 1, chunk_bytes)
    return exploded.select(
        key, n_bytes.cast("long").alias("n_bytes"), "offset", chunk.alias("chunk")
    )


def _shifted_chunk_hashes(
    chunks: pa.Array, offsets: pa.Array, points: tuple[int, int]
) -> pa.StructArray:
    """Compute `x^offset * H(chunk)` modulo each prime per normalized chunk, combining its blocks by the same rule."""
    lengths = pc.binary_length(chunks).to_numpy()
    block_counts = -(-lengths // _BLOCK_BYTES)
    padding = pc.binary_repeat(
        b"\0", block_counts.astype(np.int64) * _BLOCK_BYTES - lengths
    )
    data = b"".join(
        pc.binary_join_element_wise(chunks.cast(pa.binary()), padding, b"").to_pylist()
    ).lower()
    blocks = np.frombuffer(data, np.uint8).reshape(-1, _BLOCK_BYTES).astype(np.float64)
    block_indices = expand_ranges(np.zeros_like(block_counts), block_counts)
    chunk_bounds = lengths_to_offsets(block_counts)

    hashes = {}
    for field, point, modulus in zip(_HASH_FIELDS, points, MODULI):
        block_hashes = (
            blocks @ _modular_powers(point, np.arange(_BLOCK_BYTES), modulus)
        ).astype(np.int64) % modulus
        shifts = _modular_powers(
            point, np.arange(block_counts.max()) * _BLOCK_BYTES, modulus
        )
        chunk_hashes = (
            np.diff(
                lengths_to_offsets(block_hashes * shifts[block_indices] % modulus)[
                    chunk_bounds
                ]
            )
            % modulus
        )
        hashes[field] = (
            chunk_hashes * _modular_powers(point, offsets.to_numpy(), modulus) % modulus
        )
    return struct_array(**hashes)


def _modular_powers(base: int, exponents: np.ndarray, modulus: int) -> np.ndarray:
    powers = np.ones(len(exponents), np.int64)
    for bit in range(int(exponents.max(initial=0)).bit_length()):
        powers = np.where(exponents >> bit & 1, powers * base % modulus, powers)
        base = base * base % modulus
    return powers
