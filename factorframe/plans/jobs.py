"""Runnable jobs over a folder of landed and stored tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``:

* ``asset_feed``, ``bar_feed``, ``month_bar_feed``: landed vendor records;
* ``core_bars``: the stored daily bar table;
* ``price_history``, ``wide_prices``: raw vendor prices, long and wide;
* ``custom_weights``: a user's long/short book.

Jobs return a lazy DataFrame. Jobs that write (ingest, cached cleans, the
table API) do so in a fresh table store under the session's checkpoint
folder; the given tables are only ever read. An existing stored table such as
``core_bars`` is adopted in place, so ingesting never copies history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.operators import backtest as bt
from factorframe.operators import deciles as dc
from factorframe.operators import forecasts, minimum_variance
from factorframe.operators import panel as pn
from factorframe.operators import peers
from factorframe.operators import rebalancing as rb
from factorframe.operators import signals as sg
from factorframe.operators import windows as wn
from factorframe.plans import prices, recent, strategies, studies, user_functions
from factorframe.schemas import BAR_SCHEMA, BOOK_SCHEMA
from factorframe.session import job_store
from factorframe.sources import ingest as ing
from factorframe.sources import landed as ld
from factorframe.sources import redownload as rd
from factorframe.sources import screening as sc
from factorframe.sources.store import TableStore
from factorframe.streaming import bars as bars_stream

# The span the strategies of the original research scripts were run over.
STRATEGY_START = dt.date(2020, 1, 1)
STRATEGY_END = dt.date(2024, 12, 31)
# The P&L year of the daily reversal backtest.
REVERSAL_PNL_START = dt.date(2024, 1, 1)
REVERSAL_PNL_END = dt.date(2024, 12, 31)
# Trailing window length of the window-by-window examples (daily reversal).
EXAMPLE_WINDOW = 23
# The decile extracted by ``select_bin``: the momentum long leg.
EXAMPLE_BIN = 9


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in the folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# -- inputs ---------------------------------------------------------------
def core_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily bar table, read with its declared schema."""
    return ld.read_bars(spark, table_path(data_dir, "core_bars"))


def bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed daily bars as the vendor delivered them."""
    return ld.read_landed_bars(spark, table_path(data_dir, "bar_feed"))


def month_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed monthly bars as the vendor delivered them."""
    return ld.read_landed_bars(spark, table_path(data_dir, "month_bar_feed"))


def asset_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed asset records of the broker's asset list."""
    return ld.read_landed_assets(spark, table_path(data_dir, "asset_feed"))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw long vendor prices, names capitalised as landed."""
    return ld.read_raw_prices(spark, table_path(data_dir, "price_history"))


def wide_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw wide vendor prices, one <Field>_<Ticker> column per pair."""
    return spark.read.parquet(table_path(data_dir, "wide_prices"))


def custom_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user's book of signed weights."""
    return spark.read.schema(BOOK_SCHEMA).parquet(table_path(data_dir, "custom_weights"))


def daily_panel(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Stored daily bars with simple returns."""
    return pn.load_returns(core_bars(spark, data_dir), start, end)


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed monthly bars in stored form, as the monthly bar table."""
    return ld.normalize_bars(month_bar_feed(spark, data_dir))


def monthly_panel(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Monthly bars with simple returns."""
    return pn.load_returns(monthly_bars(spark, data_dir), start, end)


def store_with_core(spark: SparkSession, data_dir: str, job: str) -> TableStore:
    """A fresh store whose stored daily table adopts ``core_bars`` in place."""
    store = job_store(spark, job)
    store.adopt(ing.core_table("daily"), [table_path(data_dir, "core_bars")], BAR_SCHEMA)
    return store


def refreshed_daily_bars(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The stored daily table after ingesting the landed daily bars."""
    store = store_with_core(spark, data_dir, job)
    universe = ing.load_universe(store, asset_feed(spark, data_dir))
    ing.ingest_bars(store, bar_feed(spark, data_dir), universe, "daily")
    return store.read_table(ing.core_table("daily"), BAR_SCHEMA)


# -- scans, sources and sinks ----------------------------------------------
def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily bar table, read by name with its declared schema."""
    store = store_with_core(spark, data_dir, "read_table")
    return store.read_table(ing.core_table("daily"), BAR_SCHEMA)


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a named table from the stored daily bars, then read it back."""
    store = job_store(spark, "write_table")
    store.write_table("daily_bars_copy", core_bars(spark, data_dir))
    return store.read_table("daily_bars_copy", BAR_SCHEMA)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed daily bars, in stored form, to the stored daily table."""
    store = store_with_core(spark, data_dir, "append_rows")
    store.append_rows(ing.core_table("daily"), ld.normalize_bars(bar_feed(spark, data_dir)))
    return store.read_table(ing.core_table("daily"), BAR_SCHEMA)


def flatten_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active US-equity records flattened to the sixteen stored columns."""
    return ld.flatten_assets(asset_feed(spark, data_dir))


def stage_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed daily bars of the universe over the feed's whole span."""
    store = job_store(spark, "stage_bars")
    universe = ing.load_universe(store, asset_feed(spark, data_dir))
    return ing.stage_bars(store, bar_feed(spark, data_dir), universe, "daily")


def unpivot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide vendor prices as one row per (date, ticker), all-null rows kept."""
    return ld.unpivot_prices(wide_prices(spark, data_dir))


# -- projections and filters ------------------------------------------------
def filter_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset records that are active, tradable, fractionable and shortable."""
    return ld.filter_universe(asset_feed(spark, data_dir))


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed daily bars in the stored column names, dated in UTC."""
    return ld.normalize_bars(bar_feed(spark, data_dir))


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw long vendor prices with lower-cased column names."""
    return ld.lowercase_columns(price_history(spark, data_dir))


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily bars inside the strategies' span."""
    return pn.filter_date_range(core_bars(spark, data_dir), STRATEGY_START, STRATEGY_END)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily bars without a null in any column (NaN kept)."""
    return pn.drop_null_rows(core_bars(spark, data_dir))


def select_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top decile portfolio of daily momentum."""
    return dc.select_bin(decile_portfolios(spark, data_dir), EXAMPLE_BIN, "mom")


# -- joins --------------------------------------------------------------
def new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed daily bars whose (date, ticker) is not stored yet."""
    batch = ld.normalize_bars(bar_feed(spark, data_dir))
    return ing.new_bars(batch, core_bars(spark, data_dir))


def position_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reversal positions with their returns on the panel they came from."""
    positions = strategies.strategy_positions(daily_panel(spark, data_dir), "reversal", "daily")
    return bt.weighted_positions(positions)


def trailing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every 23-date trailing window of the daily panel, tagged with its end."""
    return wn.trailing_windows(daily_panel(spark, data_dir), EXAMPLE_WINDOW,
                               ("date", "ticker", "ret"))


# -- aggregations -------------------------------------------------------
def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily table's trading dates, numbered in order."""
    return pn.trading_calendar(daily_panel(spark, data_dir))


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's last observed date and close of every month."""
    return pn.resample_monthly(daily_panel(spark, data_dir))


def _momentum_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategies.strategy_signals(daily_panel(spark, data_dir), "momentum", "daily")


def decile_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank decile breakpoints of daily momentum per date."""
    return dc.decile_breakpoints(_momentum_signals(spark, data_dir), "mom")


def approx_decile_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile breakpoints of daily momentum per date from a quantile sketch."""
    return dc.approx_decile_breakpoints(_momentum_signals(spark, data_dir), "mom")


def breadth_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily momentum signals on dates with at least eleven of them."""
    return dc.breadth_gate(_momentum_signals(spark, data_dir), "mom").select("date", "ticker", "mom")


def _reversal_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.portfolio_returns(position_returns(spark, data_dir))


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date sum of weighted position returns of the daily reversal book."""
    return _reversal_per_date(spark, data_dir)


# -- window functions -----------------------------------------------------
def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple return of every stored daily bar against the ticker's previous one."""
    return daily_panel(spark, data_dir).select("ticker", "date", "close", "ret")


def momentum_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """230-day lagged log-return sum per row, without the no-gap rule."""
    return sg.momentum_signal(daily_panel(spark, data_dir), "daily")


def reversal_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """22-day lagged log-return sum per row, without the no-gap rule."""
    return sg.reversal_signal(daily_panel(spark, data_dir), "daily")


def signal_panel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both strategy signals per row under the no-gap rule."""
    return sg.signal_panel(daily_panel(spark, data_dir), "daily")


def _reversal_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    signals = strategies.strategy_signals(daily_panel(spark, data_dir), "reversal", "daily")
    return dc.assign_deciles(signals, "rev", min_count=dc.MIN_BREADTH)


def assign_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile of each daily reversal signal per date, ties sharing the lowest bin."""
    return _reversal_deciles(spark, data_dir).select("date", "ticker", "rev", "bin")


def equal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal weight within each daily reversal decile per date."""
    deciles = strategies.strategy_deciles(daily_panel(spark, data_dir), "reversal", "daily")
    return deciles.select("date", "ticker", "bin", "weight")


def compound_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded return of the daily reversal portfolio through each date."""
    per_date = _reversal_per_date(spark, data_dir).withColumn("portfolio_ret", F.col("weighted_ret_mean"))
    return bt.compound_returns(per_date).select("date", "portfolio_ret", "cumprod")


def cumulative_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log return and its running sum of the daily reversal portfolio."""
    per_date = _reversal_per_date(spark, data_dir).withColumn("portfolio_ret", F.col("weighted_ret_mean"))
    return bt.cumulative_log_returns(per_date).select("date", "portfolio_ret", "portfolio_logret", "cumsum")


# -- sorts and set operations -------------------------------------------
def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily panel in (ticker, date) order."""
    return pn.sort_panel(daily_panel(spark, data_dir).select("ticker", "date", "close", "ret"))


def long_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily reversal book from its deciles: long the bottom, short the top."""
    weighted = strategies.strategy_deciles(daily_panel(spark, data_dir), "reversal", "daily")
    return dc.long_short(weighted, *dc.STRATEGY_LEGS["reversal"])


def concat_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily momentum and daily reversal books stacked, repeats kept.

    Both books come out of one pass: shared running sums per ticker, then
    one cross-section over (strategy, date) groups.
    """
    books = strategies.stacked_books(daily_panel(spark, data_dir), ("momentum", "reversal"), "daily")
    return books.select("date", "ticker", "weight")


def latest_momentum_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings of the monthly momentum book on its last date."""
    return recent.latest_book(monthly_bars(spark, data_dir), "momentum", "monthly")


def latest_reversal_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings of the daily reversal book on its last date."""
    return recent.latest_book(core_bars(spark, data_dir), "reversal", "daily")


# -- user callables over trailing windows ---------------------------------
def apply_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user signal (lagged log-return sum, in pandas) applied per window, twice chained."""
    windows = wn.WindowedPanel(daily_panel(spark, data_dir), EXAMPLE_WINDOW)
    windows.apply_signal(user_functions.drop_missing_returns, user_functions.RETURNS_DDL, ticker_groups="auto")
    windows.apply_signal(user_functions.reversal_signal, user_functions.SIGNAL_DDL, ticker_groups="auto")
    return windows.rows


def apply_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile portfolios of a user generator (in pandas), collected over windows."""
    windows = wn.WindowedPanel(daily_panel(spark, data_dir), EXAMPLE_WINDOW)
    windows.apply_signal(user_functions.drop_missing_returns, user_functions.RETURNS_DDL, ticker_groups="auto")
    windows.apply_signal(user_functions.reversal_signal, user_functions.SIGNAL_DDL, ticker_groups="auto")
    windows.apply_signal(user_functions.rows_with_signal, user_functions.SIGNAL_DDL, ticker_groups="auto")
    windows.remove_windows()
    return windows.apply_portfolio(user_functions.decile_portfolio, user_functions.DECILES_DDL)


# -- strategies -----------------------------------------------------------
def momentum_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily momentum book: long the top decile, short the bottom."""
    return strategies.momentum_book(daily_panel(spark, data_dir), "daily")


def reversal_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily short-term reversal book: long the bottom decile, short the top."""
    return strategies.reversal_book(daily_panel(spark, data_dir), "daily")


def momentum_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly momentum book on the monthly bars."""
    return strategies.momentum_book(monthly_panel(spark, data_dir), "monthly")


def reversal_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reversal book on the monthly bars, two-date windows."""
    return strategies.reversal_book(monthly_panel(spark, data_dir), "monthly")


def windowed_momentum_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily momentum book re-derived window by window; equals the one-pass book."""
    return wn.windowed_book(daily_panel(spark, data_dir), "momentum", "daily")


def monthly_momentum_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly momentum book on month-end closes of the stored daily bars."""
    month_ends = pn.resample_monthly(daily_panel(spark, data_dir))
    return strategies.momentum_book(pn.with_returns(month_ends), "monthly")


def momentum_from_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly momentum book on month-end closes of the stored daily bars, dated by month.

    Tickers whose last trading days of a month differ still share the month.
    """
    months = pn.resample_monthly(daily_panel(spark, data_dir)).withColumn("date", F.trunc("date", "month"))
    return strategies.momentum_book(pn.with_returns(months), "monthly")


def decile_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten equal-weighted daily momentum decile portfolios per date."""
    return dc.decile_portfolios(_momentum_signals(spark, data_dir), "mom")


def decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and decile of daily momentum: holdings and equal-weighted return.

    Each held row is a panel row with a return, so it carries the return it
    earns through the plan instead of joining back to the panel.
    """
    panel = daily_panel(spark, data_dir)
    signals = strategies.strategy_signals(panel, "momentum", "daily", keep=("ret",))
    held = dc.decile_portfolios(signals, "mom")
    return held.groupBy("date", "bin").agg(
        F.count(F.lit(1)).alias("n_held"),
        F.coalesce(F.sum(F.col("weight") * F.col("ret")), F.lit(0.0)).alias("bin_ret"),
    )


# -- backtests ---------------------------------------------------------
def backtest_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly momentum over 2020 to 2024, book and returns both from that span."""
    return strategies.backtest(monthly_bars(spark, data_dir), "momentum", "monthly",
                               STRATEGY_START, STRATEGY_END)


def backtest_momentum_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """P&L of the daily momentum book over the whole stored daily table."""
    return strategies.backtest(core_bars(spark, data_dir), "momentum", "daily")


def backtest_reversal_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """P&L of the monthly reversal book over the whole monthly table."""
    return strategies.backtest(monthly_bars(spark, data_dir), "reversal", "monthly")


def backtest_reversal_monthly_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 P&L of monthly reversal, signals from 2020 to 2024."""
    return strategies.backtest(monthly_bars(spark, data_dir), "reversal", "monthly", REVERSAL_PNL_START,
                               REVERSAL_PNL_END, signal_start=STRATEGY_START, signal_end=STRATEGY_END)


def backtest_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """P&L of the user's book of signed weights against stored daily returns."""
    return strategies.backtest_book(custom_weights(spark, data_dir), core_bars(spark, data_dir))


# -- studies ------------------------------------------------------------
def signal_decay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well both daily signals rank the returns of the following month, by days ahead."""
    return studies.signal_decay(daily_panel(spark, data_dir))


def momentum_grid_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return of monthly momentum for every pair of 11 lookbacks and 4 holding periods."""
    return studies.momentum_grid(monthly_panel(spark, data_dir))


def walk_forward_momentum_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """P&L of monthly momentum whose lookback and holding period are chosen each month from past results."""
    return studies.walk_forward(studies.momentum_grid_returns(monthly_panel(spark, data_dir)))


def momentum_grid_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the 44 settings of monthly momentum beat chance, given that all were tried."""
    return studies.grid_significance(studies.momentum_grid_returns(monthly_panel(spark, data_dir)))


def closest_peers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's ten closest peers by correlation of daily returns."""
    return peers.closest_peers(daily_panel(spark, data_dir))


def forecast_book_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long/short book of next-day returns forecast from the last 22, learned from past dates only."""
    return forecasts.forecast_book(daily_panel(spark, data_dir))


def minimum_variance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's long-only book of least variance, on the stored daily table after ingesting the landed bars."""
    bars = refreshed_daily_bars(spark, data_dir, "minimum_variance_monthly")
    return minimum_variance.minimum_variance_books(pn.load_returns(bars))


def rebalance_trades_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades at each rebalance of the monthly momentum book, closing ones included."""
    return rb.rebalance_trades(momentum_monthly(spark, data_dir))


def backtest_after_costs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """P&L of both daily strategies after trading costs, with their turnover."""
    positions = strategies.stacked_books(daily_panel(spark, data_dir), ("momentum", "reversal"), "daily", keep=("ret",))
    return rb.returns_after_costs(positions.withColumn("strategy", F.concat("strategy", F.lit("_daily"))), ("strategy",))


def strategy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, risk and drawdown of the four built-in strategies after ingesting the landed bars."""
    store = store_with_core(spark, data_dir, "strategy_report")
    universe = ing.load_universe(store, asset_feed(spark, data_dir))
    returns = []
    for interval, landed in (("daily", bar_feed), ("monthly", month_bar_feed)):
        ing.ingest_bars(store, landed(spark, data_dir), universe, interval)
        panel = pn.load_returns(store.read_table(ing.core_table(interval), BAR_SCHEMA))
        positions = strategies.stacked_books(panel, ("momentum", "reversal"), interval, keep=("ret",))
        returns.append(positions.groupBy(F.concat("strategy", F.lit(f"_{interval}")).alias("strategy"), "date").agg(
            F.coalesce(F.sum(F.col("weight") * F.col("ret")), F.lit(0.0)).alias("portfolio_ret")))
    return bt.performance(returns[0].unionByName(returns[1]),
                          ("momentum_daily", "reversal_daily", "momentum_monthly", "reversal_monthly"))


# -- ingestion ----------------------------------------------------------
def bar_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, which landed bars of the universe are stored, missing or changed."""
    store = job_store(spark, "bar_coverage_daily")
    symbols = ing.universe_symbols(ing.load_universe(store, asset_feed(spark, data_dir)))
    landed = ld.normalize_bars(bar_feed(spark, data_dir).join(symbols, "symbol", "left_semi"))
    stored = core_bars(spark, data_dir).join(symbols.withColumnRenamed("symbol", "ticker"), "ticker", "left_semi")
    return ing.bar_coverage(landed, stored)


def load_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tradable universe, written once to a store and read back."""
    store = job_store(spark, "load_universe")
    return ing.load_universe(store, asset_feed(spark, data_dir))


def ingest_bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted by an insert-only ingest of the landed daily bars."""
    store = store_with_core(spark, data_dir, "ingest_bars_daily")
    universe = ing.load_universe(store, asset_feed(spark, data_dir))
    return ing.ingest_bars(store, bar_feed(spark, data_dir), universe, "daily").inserted


def ingest_bars_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted into a new, typed empty monthly bar table."""
    store = job_store(spark, "ingest_bars_monthly")
    store.create_empty(ing.core_table("monthly"), BAR_SCHEMA)
    universe = ing.load_universe(store, asset_feed(spark, data_dir))
    return ing.ingest_bars(store, month_bar_feed(spark, data_dir), universe, "monthly").inserted


def redownload_bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily table after replacing its bars by the vendor's final ones."""
    store = job_store(spark, "redownload_bars_daily")
    bars = f"{store.root}/daily_by_month"
    rd.create_monthly_table(bars, core_bars(spark, data_dir))
    rd.redownload_bars(store, bars, bar_feed(spark, data_dir), ing.load_universe(store, asset_feed(spark, data_dir)))
    return rd.read_monthly_table(spark, bars).drop("month")


def screen_bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed daily bar of the universe with its status, after storing the sound ones."""
    store = store_with_core(spark, data_dir, "screen_bars_daily")
    universe = ing.load_universe(store, asset_feed(spark, data_dir))
    return sc.store_screened_bars(store, bar_feed(spark, data_dir), universe).bars


def momentum_monthly_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly momentum book on the monthly table after ingesting."""
    store = job_store(spark, "momentum_monthly_ingested")
    store.create_empty(ing.core_table("monthly"), BAR_SCHEMA)
    universe = ing.load_universe(store, asset_feed(spark, data_dir))
    ing.ingest_bars(store, month_bar_feed(spark, data_dir), universe, "monthly")
    bars = store.read_table(ing.core_table("monthly"), BAR_SCHEMA)
    return strategies.momentum_book(pn.load_returns(bars), "monthly")


def backtest_momentum_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly momentum P&L over 2020 to 2024 on the stored monthly table
    after ingesting landed monthly bars of the universe."""
    store = job_store(spark, "backtest_momentum_ingested")
    store.create_empty(ing.core_table("monthly"), BAR_SCHEMA)
    universe = ing.load_universe(store, asset_feed(spark, data_dir))
    ing.ingest_bars(store, month_bar_feed(spark, data_dir), universe, "monthly")
    bars = store.read_table(ing.core_table("monthly"), BAR_SCHEMA)
    return strategies.backtest(bars, "momentum", "monthly", STRATEGY_START, STRATEGY_END)


def refresh_and_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed daily bars, then the latest daily reversal holdings."""
    bars = refreshed_daily_bars(spark, data_dir, "refresh_and_rebalance")
    return recent.latest_book(bars, "reversal", "daily")


def backtest_momentum_refreshed(spark: SparkSession, data_dir: str) -> DataFrame:
    """P&L of the daily momentum book after ingesting the landed bars."""
    bars = refreshed_daily_bars(spark, data_dir, "backtest_momentum_refreshed")
    return strategies.backtest(bars, "momentum", "daily")


def backtest_reversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 P&L of daily reversal, signals from 2020 to 2024, after ingesting."""
    bars = refreshed_daily_bars(spark, data_dir, "backtest_reversal")
    return strategies.backtest(bars, "reversal", "daily", REVERSAL_PNL_START, REVERSAL_PNL_END,
                               signal_start=STRATEGY_START, signal_end=STRATEGY_END)


# -- vendor price cleaning ----------------------------------------------------
def clean_prices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw long prices cleaned into a daily table with returns, kept for reuse."""
    store = job_store(spark, "clean_prices_daily")
    return prices.clean_prices(store, price_history(spark, data_dir), "daily")


def clean_prices_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw long prices cleaned into month-end closes with monthly returns."""
    store = job_store(spark, "clean_prices_monthly")
    return prices.clean_prices(store, price_history(spark, data_dir), "monthly")


def clean_wide_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide vendor prices unpivoted and cleaned into a daily table with returns."""
    return prices.clean_wide_daily(wide_prices(spark, data_dir))


def load_returns_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily bars with simple returns over the whole table."""
    return daily_panel(spark, data_dir)


def load_returns_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bars with simple returns over the whole table."""
    return monthly_panel(spark, data_dir)



# -- streams -----------------------------------------------------------
def ingest_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed daily bars into the stored daily table; the inserted rows."""
    store = store_with_core(spark, data_dir, "ingest_bars_stream")
    universe = ing.load_universe(store, asset_feed(spark, data_dir))
    return bars_stream.ingest_bar_stream(spark, store, table_path(data_dir, "bar_feed"), universe).inserted


def reversal_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily reversal book kept current while landed daily bars stream in."""
    store = store_with_core(spark, data_dir, "reversal_daily_stream")
    universe = ing.load_universe(store, asset_feed(spark, data_dir))
    return bars_stream.reversal_book_stream(spark, store, table_path(data_dir, "bar_feed"), universe)
