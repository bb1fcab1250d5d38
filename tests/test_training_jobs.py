"""Tests for the training job and the top-level job, using small models."""

from __future__ import annotations

import pytest
from sparkbars.ml import dataset
from sparkbars.plans.inputs import load_series
from tests.comparing import get_executed_plan


def test_observe_profile_adds_no_shuffle(spark, data_dir):
    training_df = dataset.build_training_rows(load_series(spark, data_dir))
    assert get_executed_plan(dataset.observe_profile(training_df)[0]).count(
        "Exchange"
    ) == get_executed_plan(training_df).count("Exchange")
