from __future__ import annotations

import re
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from sparkbars.llm import queries, simhash
from tests.llm.samples import (
    make_documents_df,
    sort_rows,
    edge_case_documents,
    prose,
    read_table_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(
    rows: list[tuple[int | None, int]], radius: int = 3
) -> list[tuple]:
    unvisited, component_ids = {fp for _, fp in rows}, {}
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            group += (
                neighbors := {
                    other
                    for other in unvisited
                    if (member ^ other).bit_count() <= radius
                }
            )
            unvisited -= neighbors
        min_doc_id = min(
            (doc_id for doc_id, fp in rows if fp in group and doc_id is not None),
            default=None,
        )
        component_ids |= dict.fromkeys(group, min_doc_id)
    return sort_rows((doc_id, fp, component_ids[fp]) for doc_id, fp in rows)


def collect_unsigned_rows(groups_df) -> list[tuple]:
    return sort_rows(
        (doc_id, fp % 2**64, component) for doc_id, fp, component in groups_df.collect()
    )


def make_fingerprints_df(spark, fingerprints: list[int]):
    signed_rows = [
        (doc_id, fp - (fp >> 63 << 64)) for doc_id, fp in enumerate(fingerprints)
    ]
    return spark.createDataFrame(signed_rows, "doc_id long, fingerprint long")


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, f"{fp:016x}", component)
        for doc_id, fp, component in reference_components(rows)
    ]
    assert sort_rows(
        queries.near_duplicate_groups(spark, data_dir).collect()
    ) == sort_rows(expected)


def test_groups_match_reference_on_edge_cases(spark):
    expected = reference_components(
        [
            (doc_id, reference_fingerprint(text))
            for doc_id, text in edge_case_documents()
        ]
    )
    assert (
        collect_unsigned_rows(
            simhash.near_duplicate_groups(
                make_documents_df(spark, edge_case_documents())
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("count", "tile_size", "radius"), [(900, 2, 3), (900, 40, 5), (3000, 1, 3)]
)
def test_clustering_preserves_edges_across_tiles_and_lanes(
    spark, count, tile_size, radius
):
    rng, fingerprints = Random(1), [0, 2**64 - 1]
    for _ in range(count):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
        )
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(fingerprints) ^ flip_mask
        )
    groups_df = simhash.cluster_fingerprints(
        make_fingerprints_df(spark, fingerprints), radius, tile_size
    )
    assert collect_unsigned_rows(groups_df) == reference_components(
        list(enumerate(fingerprints)), radius
    )


def test_popcounts_prune_most_tile_pairs(spark):
    df = spark.range(20_000).select(F.xxhash64("id").alias("fingerprint"))
    comparisons = (
        simhash.candidate_tile_pairs(df, tile_size=12)
        .agg(F.sum(F.size("left") * F.size("right")))
        .first()[0]
    )
    assert comparisons < 0.06 * 20_000**2 / 2


def test_comparisons_scale_near_linearly_with_row_count(spark):
    def count_comparisons(n_rows):
        pairs_df = simhash.candidate_tile_pairs(
            spark.range(n_rows).select(F.xxhash64("id").alias("fingerprint")),
            tile_size=4,
        )
        return pairs_df.agg(F.sum(F.size("left") * F.size("right"))).first()[0]

    assert count_comparisons(40_000) < 5 * count_comparisons(10_000)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = prose(Random(2), 4000)
    docs_df = make_documents_df(
        spark,
        [
            *edge_case_documents(),
            (21, long_text),
            (20, long_text.upper() + " more"),
            (None, long_text),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [1, 4, 5, 6, 7, 8, 9, 10, 10, None, -(2**63), 2**63 - 1, 20]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip(expected)
    )
