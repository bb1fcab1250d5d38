"""Command-line interface. Run `python -m sparkbars <command> --help`, or pass the same arguments to spark-submit."""

from __future__ import annotations

import argparse
import dataclasses
import warnings
from collections.abc import Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from sparkbars.functions.clock import parse_duration
from sparkbars.jobs import (
    daily_run,
    file_backtests,
    full_run,
    ingest,
    live_alerts,
    risk_report,
    series_backtest,
    timestamped_backtests,
    trade_logging,
    training,
    valuation,
)
from sparkbars.operators import sessions, tick_ledger
from sparkbars.plans.catalog import QUERIES
from sparkbars.plans.inputs import load_series
from sparkbars.session import build_session
from sparkbars.settings import (
    BARS_PER_YEAR,
    BASIC_RULES,
    DEFAULT_THRESHOLDS,
    RISK_RULES,
)
from sparkbars.sources.stored_table import (
    StoredTable,
    overwrite_table,
    read_versioned_table,
)
from sparkbars.sources.tables import load_table
from sparkbars.streaming.feeds import run_available_now
from sparkbars.streaming.sessions import live_session_closes

Settings = TypeVar("Settings")

_REQUIRED_OPTIONS = {
    "name": "the query to run",
    "data_dir": "folder of the input tables",
    "bar_folder": "folder of per-ticker CSV files",
    "log_folder": "folder of the trade log and its summaries",
    "model_folder": "folder of the trained models",
    "output": "folder to write the results to",
    "run_id": "names the run; repeat it to finish a stopped one",
    "table": "path of a stored table",
    "rule": "<file>:<name> of a SeriesRule, or of a function from a series to its signals",
    "landing": "folder in which the feed's new rows arrive as Parquet files",
}

_OPTIONS_WITHOUT_DEFAULT = {
    "tickers": "comma-separated; default: the watchlist",
    "moments": "Parquet table of account_id and valued_at; default: every entry and every trading hour's end",
    "log_folder": "folder of the stored trade log; default: the trade_log table",
}


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query and store its result."""
    return overwrite_table(QUERIES[args.name](spark, args.data_dir), args.output)


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print the first rows of a stored table."""
    return read_versioned_table(spark, args.table)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write one CSV file per ticker from the raw daily bars, or from ticks for an intraday interval."""
    raw_df = load_table(
        spark,
        args.data_dir,
        "ticks" if args.interval in ingest.INTRADAY_INTERVALS else "daily_bars",
    )
    return ingest.ingest_bars(
        raw_df,
        _resolve_tickers(spark, args),
        args.bar_folder,
        args.period,
        args.interval,
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit every line of the CSV files and quarantine the invalid ones."""
    return overwrite_table(
        ingest.audit_folder(spark, args.bar_folder, args.output), f"{args.output}/audit"
    )


def _basic_backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backtest the basic strategy on the CSV files."""
    thresholds = _settings_from_args(DEFAULT_THRESHOLDS, args)
    rules = _settings_from_args(BASIC_RULES, args)
    pnl_df = file_backtests.run_basic_backtest(
        spark, args.bar_folder, args.output, thresholds, rules
    )
    _warn_if_no_daily_bars(pnl_df.where("bars > 0"), args.bar_folder)
    return pnl_df


def _backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backtest the multi-factor strategy on the CSV files and write the portfolio report."""
    thresholds = _settings_from_args(DEFAULT_THRESHOLDS, args)
    rules = _settings_from_args(RISK_RULES, args)
    backtest = file_backtests.run_multifactor_backtest(
        spark, args.bar_folder, args.output, thresholds, rules
    )
    _warn_if_no_daily_bars(backtest.metrics, args.bar_folder)
    return file_backtests.report_portfolio(backtest, args.output)


def _timestamped_backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backtest CSV files with times of day or quoted fields. A strategy is basic, multifactor or a <file>:<rule>."""
    strategies = args.strategies.split(",")
    thresholds = _settings_from_args(DEFAULT_THRESHOLDS, args)
    custom_rules = {
        name: series_backtest.load_rule(name) for name in strategies if ":" in name
    }
    run_backtest = partial(
        timestamped_backtests.run_timestamped_backtest,
        spark,
        args.bar_folder,
        args.output,
    )
    return run_backtest(strategies, thresholds, own_rules=custom_rules).results


def _series_backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backtest a custom rule on each symbol's full daily series, applying the risk exit rules."""
    bars = load_series(spark, args.data_dir)
    rule = series_backtest.load_rule(args.rule)
    thresholds = _settings_from_args(DEFAULT_THRESHOLDS, args)
    rules = _settings_from_args(RISK_RULES, args)
    return series_backtest.run_series_backtest(
        bars, rule, args.output, thresholds, rules
    )


def _tick_backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backtest the basic strategy on tick data, with optional stop loss, take profit and transaction costs."""
    thresholds = _settings_from_args(DEFAULT_THRESHOLDS, args)
    rules = _settings_from_args(BASIC_RULES, args)
    trades = tick_ledger.backtest_ticks(
        load_table(spark, args.data_dir, "ticks"), thresholds, rules
    )
    return overwrite_table(trades, f"{args.output}/ledger")


def _session_bars(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Sessionize each symbol's ticks and build bars aligned to the session open."""
    ticks = load_table(spark, args.data_dir, "ticks")
    return overwrite_table(
        sessions.session_bars(
            ticks, parse_duration(args.gap), args.intervals.split(",")
        ),
        args.output,
    )


def _value_trades(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Mark each account's open trades to market as of the given timestamps."""
    trades, ticks = (
        load_table(spark, args.data_dir, name) for name in ("trades", "ticks")
    )
    bars = load_series(spark, args.data_dir)
    as_of_times = spark.read.parquet(args.moments) if args.moments else None
    return valuation.value_accounts_as_of(trades, ticks, bars, args.output, as_of_times)


def _statements(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild each account's cash, profit and value at the end of every day, week, month, quarter or year."""
    tables = (
        load_table(spark, args.data_dir, name)
        for name in ("accounts", "trades", "ticks")
    )
    return valuation.write_statements(
        *tables, load_series(spark, args.data_dir), args.output, args.period
    )


def _live_alerts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Emit buy alerts for bars that arrived since the last run. The first run stores the history."""
    history_path = f"{args.output}/history"
    if not StoredTable(spark, history_path).exists():
        live_alerts.store_history(
            load_table(spark, args.data_dir, "daily_bars"), history_path
        )
    thresholds = _settings_from_args(DEFAULT_THRESHOLDS, args)
    alerts = live_alerts.start_alert_stream(
        spark, history_path, args.landing, args.output, thresholds
    )
    run_available_now(alerts.writer)
    return alerts.read()


def _live_sessions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process ticks that arrived since the last run and publish bars for the sessions that have closed."""
    durations = map(parse_duration, (args.gap, args.allowed_delay, args.landing_delay))
    session_closes = live_session_closes(spark, args.landing, args.output, *durations)
    run_available_now(session_closes.writer)
    return session_closes.read()


def _repair_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a deduplicated copy of the trade log and its summaries, quarantining invalid rows."""
    stored_log = args.log_folder and trade_logging.TradeLog(spark, args.log_folder)
    log_df = (
        stored_log.read()
        if stored_log
        else load_table(spark, args.data_dir, "trade_log")
    )
    return trade_logging.repair_log(log_df, args.output).groupBy("status").count()


def _log_trades(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Log the basic strategy's trades on the CSV files and rebuild the summaries."""
    trade_log = trade_logging.TradeLog(spark, args.log_folder)
    return trade_logging.log_folder_trades(
        spark, args.bar_folder, trade_log, args.run_id
    )


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest bars, run the basic strategy, log the trades and emit alerts."""
    raw_bars = load_table(spark, args.data_dir, "daily_bars")
    trade_log = trade_logging.TradeLog(spark, args.log_folder)
    tickers = _resolve_tickers(spark, args)
    return daily_run.run_daily(
        raw_bars,
        tickers,
        args.bar_folder,
        trade_log,
        args.output,
        args.run_id,
        args.period,
    )


def _training_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the training dataset and its data profile."""
    return training.store_training_rows(load_series(spark, args.data_dir), args.output)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the direction models on the CSV files and save the best."""
    training_config = _settings_from_args(training.DEFAULT_CURRICULUM, args)
    return training.train_models(
        spark, args.bar_folder, args.model_folder, training_config
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain the logistic model walk-forward, forecasting each calendar period from the data available before it."""
    bars = load_series(spark, args.data_dir)
    return training.retrain_periodically(
        bars, args.model_folder, args.period, args.feature_count
    )


def _risk_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report each account's value at risk and its positions over the size limit."""
    accounts, holdings = (
        load_table(spark, args.data_dir, name) for name in ("accounts", "holdings")
    )
    bars = load_series(spark, args.data_dir)
    return risk_report.report_holdings_risk(
        accounts, holdings, bars, args.output, args.lookback, args.confidence
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast every symbol's next move with the saved best model."""
    return training.forecast_next_moves(
        load_series(spark, args.data_dir), f"{args.model_folder}/best", args.output
    )


def _full_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the CSV files, backtest them, write the portfolio report and train the models."""
    fetch_bars = partial(load_table, spark, args.data_dir, "daily_bars")
    settings = (
        _settings_from_args(defaults, args)
        for defaults in (training.DEFAULT_CURRICULUM, DEFAULT_THRESHOLDS, RISK_RULES)
    )
    tickers = _resolve_tickers(spark, args)
    return full_run.run_everything(
        spark, fetch_bars, tickers, args.bar_folder, args.output, args.period, *settings
    )


def _warn_if_no_daily_bars(results_df: DataFrame, bar_folder: str) -> None:
    if results_df.isEmpty():
        warnings.warn(
            f"{bar_folder} holds no daily bars; times of day and quoted fields need timestamped-backtest"
        )


def _resolve_tickers(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | list[str]:
    return (
        args.tickers.split(",")
        if args.tickers
        else load_table(spark, args.data_dir, "watchlist")
    )


def _settings_from_args(defaults: Settings, args: argparse.Namespace) -> Settings:
    """Return a copy of `defaults` with fields overridden by CLI options of the same name."""
    return dataclasses.replace(
        defaults,
        **{name: getattr(args, name) for name in vars(defaults) if name in args},
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Option names, types and defaults follow the library settings."""
    parser = argparse.ArgumentParser(
        prog="sparkbars", description="Market time-series analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    multifactor_opts = {
        name: value
        for name, value in vars(DEFAULT_THRESHOLDS).items()
        if name != "adx_threshold"
    }
    basic_opts = {
        name: value for name, value in multifactor_opts.items() if name != "band_length"
    }
    trading_opts = multifactor_opts | vars(RISK_RULES)
    training_opts = {
        name: getattr(training.DEFAULT_CURRICULUM, name)
        for name in ("folds", "feature_count", "seed")
    }
    for handler, required, optional in (
        (_query, "name data_dir output", {}),
        (_show, "table", {}),
        (
            _ingest,
            "data_dir bar_folder",
            {"tickers": "", "period": "6mo", "interval": ingest.DAILY_INTERVAL},
        ),
        (_audit, "bar_folder output", {}),
        (
            _basic_backtest,
            "bar_folder output",
            basic_opts | {"capital": BASIC_RULES.capital},
        ),
        (_backtest, "bar_folder output", trading_opts),
        (
            _timestamped_backtest,
            "bar_folder output",
            {"strategies": "basic,multifactor"} | vars(DEFAULT_THRESHOLDS),
        ),
        (
            _series_backtest,
            "data_dir rule output",
            vars(DEFAULT_THRESHOLDS) | trading_opts,
        ),
        (_tick_backtest, "data_dir output", basic_opts | vars(BASIC_RULES)),
        (
            _session_bars,
            "data_dir output",
            {"gap": "8h", "intervals": ",".join(sessions.SESSION_INTERVALS)},
        ),
        (_value_trades, "data_dir output", {"moments": ""}),
        (_statements, "data_dir output", {"period": "month"}),
        (_live_alerts, "data_dir landing output", basic_opts),
        (
            _live_sessions,
            "landing output",
            {"gap": "8h", "allowed_delay": "10m", "landing_delay": "1h"},
        ),
        (_repair_log, "data_dir output", {"log_folder": ""}),
        (_log_trades, "bar_folder log_folder run_id", {}),
        (
            _daily,
            "data_dir bar_folder log_folder output run_id",
            {"tickers": "", "period": "6mo"},
        ),
        (
            _risk_report,
            "data_dir output",
            {"lookback": BARS_PER_YEAR, "confidence": risk_report.CONFIDENCE},
        ),
        (_training_table, "data_dir output", {}),
        (_train, "bar_folder model_folder", training_opts),
        (
            _retrain,
            "data_dir model_folder",
            {"period": "quarter", "feature_count": training_opts["feature_count"]},
        ),
        (_forecast, "data_dir model_folder output", {}),
        (
            _full_run,
            "data_dir bar_folder output",
            {"tickers": "", "period": "1y"} | training_opts | trading_opts,
        ),
    ):
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            choices = {"choices": sorted(QUERIES)} if option == "name" else {}
            subparser.add_argument(
                _to_cli_flag(option),
                required=True,
                help=_REQUIRED_OPTIONS[option],
                **choices,
            )
        for option, default in optional.items():
            help_text = _OPTIONS_WITHOUT_DEFAULT.get(option, f"default: {default}")
            arg_type = float if default is None else type(default)
            subparser.add_argument(
                _to_cli_flag(option), type=arg_type, default=default, help=help_text
            )
    return parser


def _to_cli_flag(option: str) -> str:
    return "--" + option.replace("_", "-")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    args.run(build_session(), args).show(truncate=False)
