"""Value at risk (VaR) for each account's current holdings, computed by historical simulation."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.operators import indicators, positions
from sparkbars.operators.joins import salted_join
from sparkbars.operators.series import DAILY
from sparkbars.settings import BARS_PER_YEAR
from sparkbars.sources.scratch import checkpoint_reliably
from sparkbars.sources.stored_table import overwrite_table

CONFIDENCE = 0.95


def report_holdings_risk(
    accounts: DataFrame,
    holdings: DataFrame,
    bars: DataFrame,
    output_dir: str,
    lookback: int = BARS_PER_YEAR,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Write per-account risk to `<output_dir>/risk` and position limit breaches to `<output_dir>/over_limit`.

    Each of the last `lookback` trading dates is a scenario, with missing returns treated as 0. The tail is the worst
    `1 - confidence` fraction of scenarios, rounded up. At the default confidence, `var_95` is the account's highest P&L
    in the tail and `cvar_95` is the tail mean; shorts offset longs and losses are negative. `undiversified_var` is the
    sum of each holding's standalone VaR. All three are 0 for accounts without priced holdings, and `over_limit` is null
    when the account's cash is null.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie strictly between 0 and 1")
    daily_returns = indicators.add_indicators(bars, DAILY, indicators.returns(1))
    daily_returns = checkpoint_reliably(
        daily_returns.select("symbol", "bar_date", "close", "return_1d")
    )
    marked_holdings = checkpoint_reliably(
        positions.mark_holdings(holdings, positions.get_latest_closes(daily_returns))
    )
    account_values = checkpoint_reliably(
        positions.value_accounts(accounts, marked_holdings)
    )
    exposures = marked_holdings.select(
        "account_id", "symbol", F.col("market_value").alias("worth")
    ).where("worth <> 0")

    limits = account_values.select(
        "account_id",
        (F.col("max_position_size") * F.col("account_value")).alias("limit"),
    )
    over_limit = salted_join(exposures, limits, ["account_id"], ["symbol"]).where(
        F.abs("worth") > F.col("limit")
    )
    breach_counts = (
        overwrite_table(over_limit, f"{output_dir}/over_limit")
        .groupBy("account_id")
        .count()
    )

    risk_metrics = _compute_value_at_risk(
        exposures, daily_returns, lookback, confidence
    )
    metric_cols = [
        F.coalesce(name, F.lit(0.0)).alias(name) for name in risk_metrics.columns[1:]
    ]
    over_limit_col = F.when(
        F.isnotnull("account_value"), F.coalesce("count", F.lit(0))
    ).alias("over_limit")
    report = account_values.join(risk_metrics, "account_id", "left").join(
        breach_counts, "account_id", "left"
    )
    return overwrite_table(
        report.select("account_id", "account_value", *metric_cols, over_limit_col),
        f"{output_dir}/risk",
    )


def _compute_value_at_risk(
    exposures: DataFrame, daily_returns: DataFrame, lookback: int, confidence: float
) -> DataFrame:
    """Compute gross exposure and VaR metrics per account.

    Each symbol's scenario returns are shuffled as one array and exploded only just before the per-account aggregation.
    """
    dates = [
        day
        for (day,) in daily_returns.select("bar_date")
        .distinct()
        .orderBy(F.desc("bar_date"))
        .take(lookback)
    ]
    tail_size = max(1, math.ceil(len(dates) * (1 - Fraction(str(confidence)))))
    returns_by_date = F.map_from_entries(
        F.collect_list(F.struct("bar_date", "return_1d"))
    ).alias("known")
    recent_returns = (
        daily_returns.where(F.col("bar_date") >= F.lit(min(dates, default=None)))
        .groupBy("symbol")
        .agg(returns_by_date)
    )
    returns = F.transform(
        F.lit(dates).cast("array<date>"),
        lambda day: F.coalesce(F.col("known")[day], F.lit(0.0)),
    )
    scenarios = recent_returns.select("symbol", returns.alias("returns")).withColumns(
        {
            side: F.get(F.sort_array("returns", side == "fall"), tail_size - 1)
            for side in ("fall", "rise")
        }
    )

    market_value = F.col("worth")
    position_scenarios = salted_join(
        exposures,
        checkpoint_reliably(scenarios),
        ["symbol"],
        ["account_id"],
        how="left",
    )
    totals = position_scenarios.groupBy("account_id").agg(
        F.sum(F.abs(market_value)).alias("gross_exposure"),
        F.sum(
            market_value
            * F.when(market_value > 0, F.col("fall")).otherwise(F.col("rise"))
        ).alias("undiversified_var"),
    )
    tail_pnl = (
        position_scenarios.select(
            "account_id", market_value, F.posexplode("returns").alias("scenario", "ret")
        )
        .groupBy("account_id", "scenario")
        .agg(F.sum(market_value * F.col("ret")).alias("profit"))
        .groupBy("account_id")
        .agg(
            F.slice(F.sort_array(F.collect_list("profit")), 1, tail_size).alias("worst")
        )
    )
    confidence_suffix = f"{confidence * 100:g}".replace(".", "_")
    return totals.join(tail_pnl, "account_id", "left").select(
        "account_id",
        "gross_exposure",
        F.array_max("worst").alias(f"var_{confidence_suffix}"),
        (
            F.aggregate("worst", F.lit(0.0), lambda acc, pnl: acc + pnl) / tail_size
        ).alias(f"cvar_{confidence_suffix}"),
        "undiversified_var",
    )
