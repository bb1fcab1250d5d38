"""Daily forecast accuracy, computed from a stream of model scores and a stream of bars that provides the outcomes.

A score can be updated arbitrarily late, which a watermarked join would miss. Instead, scores and outcomes are appended
to a date-partitioned table, and each micro-batch recomputes only the affected dates. The only streaming state is each
symbol's last accepted bar, which is compared with the next bar to derive an outcome.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.numeric import nan_as_null
from sparkbars.ml.evaluation import prediction
from sparkbars.operators.bars import BAR_KEY
from sparkbars.sources.stored_table import IdempotencyKey, StoredTable
from sparkbars.streaming.bars import advancing_bars, select_candidate_bars
from sparkbars.streaming.keyed_state import Records, StateUpdate, apply_with_state
from sparkbars.streaming.sinks import LiveTable, for_each_batch

_LAST_BAR_FIELDS = "day int, close double"
_ACCURACY_FIELDS = (
    "model_name string, bar_date date, settled bigint, correct bigint, accuracy double"
)


def live_accuracy(score_feed: DataFrame, bar_feed: DataFrame, folder: str) -> LiveTable:
    """Maintain `<folder>/accuracy` with the number of settled and correct scores per model and date.

    A score is settled once its symbol has an accepted bar on its date and a later one. Either stream may lag the other.
    """
    spark = score_feed.sparkSession
    month = F.trunc("bar_date", "month")
    events_table, accuracy_table = (
        StoredTable(spark, f"{folder}/{name}", month) for name in ("events", "accuracy")
    )

    scores_df = score_feed.withColumn("p_up", nan_as_null("p_up"))
    scores_df = scores_df.select(
        *BAR_KEY, "model_name", "score_id", prediction().alias("call")
    )
    bars = select_candidate_bars(bar_feed).select(
        "symbol", "fetched", "day", "bar_id", "close"
    )
    outcomes_df = apply_with_state(
        bars,
        "symbol",
        advancing_bars,
        _compute_outcomes,
        _LAST_BAR_FIELDS,
        "day int, target int",
    )
    outcomes_df = outcomes_df.select(
        "symbol", F.date_from_unix_date("day").alias("bar_date"), "target"
    )

    def write_batch(events_df: DataFrame, batch_id: int) -> None:
        idempotency_key = IdempotencyKey("score_feed", batch_id)
        events_table.append(events_df, idempotency_key)
        is_affected_date = F.col("bar_date").isin(
            [day for (day,) in events_df.select("bar_date").distinct().collect()]
        )
        accuracy_df = _aggregate_accuracy(
            events_table.read_beside(events_df).where(is_affected_date)
        )
        # A date whose last settled score was retracted has no aggregate row, but its stored row must still be deleted.
        affected_dates_df = accuracy_df.limit(0).unionByName(
            events_df.select("bar_date"), allowMissingColumns=True
        )
        accuracy_table.merge(
            affected_dates_df,
            lambda existing_df, _: existing_df.where(~is_affected_date).unionByName(
                accuracy_df
            ),
            idempotency_key,
        )

    writer = for_each_batch(
        outcomes_df.unionByName(scores_df, allowMissingColumns=True),
        folder,
        write_batch,
    )
    return LiveTable(writer, lambda: accuracy_table.read(_ACCURACY_FIELDS))


def _compute_outcomes(bars: Records, last_bar: tuple | None) -> StateUpdate:
    """Label each accepted bar with whether the next close is higher, once the next bar has arrived."""
    days, closes = bars["day"], bars["close"]
    if last_bar:
        is_accepted = days > last_bar[0]
        days = np.append(last_bar[0], days[is_accepted])
        closes = np.append(last_bar[1], closes[is_accepted])
    return (int(days[-1]), float(closes[-1])), {
        "day": days[:-1],
        "target": (closes[1:] > closes[:-1]).astype(int),
    }


def _aggregate_accuracy(events_df: DataFrame) -> DataFrame:
    scores_df = events_df.dropna(subset="score_id")
    latest_predictions_df = scores_df.groupBy(*BAR_KEY, "model_name").agg(
        F.max_by("call", "score_id").alias("call")
    )
    outcomes_df = events_df.dropna(subset="target").select(*BAR_KEY, "target")
    settled_count = F.count("*")
    correct_count = F.count_if(F.col("call") == F.col("target"))
    return (
        latest_predictions_df.dropna(subset="call")
        .join(outcomes_df, list(BAR_KEY))
        .groupBy("model_name", "bar_date")
        .agg(
            settled_count.alias("settled"),
            correct_count.alias("correct"),
            (correct_count / settled_count).alias("accuracy"),
        )
    )
