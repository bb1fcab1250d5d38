"""Test that corpus queries with shuffles return the same rows after losing shuffle outputs, as on executor failure."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from sparkbars.llm import queries
from tests.comparing import assert_same_rows


@contextmanager
def losing_shuffle_outputs(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle outputs once during each job, and yield the IDs of the affected jobs."""
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    affected_job_ids, stop_event = set(), Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.01):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.token_round_trips,
        queries.archived_captures,
        queries.repeated_passages,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, query):
    baseline = query(spark, data_dir).toArrow()
    with losing_shuffle_outputs(spark) as affected_job_ids:
        recovered = query(spark, data_dir).toArrow()
    assert affected_job_ids
    assert_same_rows(recovered, baseline)
