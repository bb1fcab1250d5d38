"""Tests that keyed state processing bounds Python memory use regardless of batch size and key cardinality."""

from __future__ import annotations

import numpy as np

from sparkbars.streaming.feeds import run_available_now
from sparkbars.streaming.keyed_state import apply_with_state
from sparkbars.streaming.sinks import append_to_file_sink


def test_reduces_hot_key_in_chunks_and_preserves_rare_keys(spark, tmp_path):
    def select_min_max_records(records):
        assert len(records) <= 50_000
        return records[np.unique([records["id"].argmin(), records["id"].argmax()])]

    def update_state(records, state):
        return (1,), {"id": records["id"]}

    owner_expr = (
        "CASE WHEN id < 30 THEN string(id DIV 3) WHEN id > 200 THEN 'hot' END AS owner"
    )
    df = spark.range(120_000, numPartitions=1).selectExpr("id", owner_expr)
    df.write.parquet(f"{tmp_path}/feed")
    feed = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/feed")
    job = append_to_file_sink(
        apply_with_state(
            feed, "owner", select_min_max_records, update_state, "seen int", "id bigint"
        ),
        f"{tmp_path}/out",
    )
    run_available_now(job.writer)

    rare_key_rows = [
        (str(row_id // 3), row_id) for row_id in range(30) if row_id % 3 != 1
    ]
    assert sorted(map(tuple, job.read().collect())) == [
        *rare_key_rows,
        ("hot", 201),
        ("hot", 119_999),
    ]
