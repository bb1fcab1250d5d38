"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.session import get_shuffle_partitions
from sparkbars.sources.scratch import checkpoint_reliably

MAX_BROADCAST_ROWS = 500_000


def lookup_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint the narrow, one-row-per-key side of a join and broadcast it if it has at most `max_rows` rows.

    A larger lookup is reshuffled, which lets adaptive query execution (AQE) split the other side's skewed partitions.
    AQE cannot do so while this side is an aggregate or a window that is already partitioned by the join key.
    """
    df = checkpoint_reliably(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    rows_per_salt: int | None = None,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join `fact_df` to `dim_df` (one row per key), salting hot keys into buckets of about `rows_per_salt` rows.

    AQE detects skew from shuffle bytes, so it misses rows that fan out after the join. Here each key's salt count is
    proportional to its row count, and only the hot keys' rows in `dim_df` are replicated. `rows_per_salt` defaults to
    half the average number of `fact_df` rows per shuffle partition.
    """
    on = list(on)
    num_partitions = get_shuffle_partitions(fact_df.sparkSession)
    rows_per_salt = rows_per_salt or fact_df.count() // (2 * num_partitions) + 1
    salt_counts_df = fact_df.groupBy(*on).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys_df = lookup_side(salt_counts_df.where("_salts > 1"))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = fact_df.join(hot_keys_df, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_by), num_salts)
    )
    replicated_df = dim_df.join(hot_keys_df, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )

    # A fixed partition count stops AQE from coalescing the small inputs into a few overloaded tasks.
    left, right = (
        df.drop("_salts").repartition(num_partitions, *on, "_salt")
        for df in (salted_df, replicated_df)
    )
    return left.join(right.hint("merge"), [*on, "_salt"], how).drop("_salt")
