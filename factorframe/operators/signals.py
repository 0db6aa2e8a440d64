"""Lagged log-return signals over a returns panel.

A signal at (ticker, t) is the sum of ln(1 + ret) over the ticker's L rows
before t; the row's own return is left out. Rows with a null return are
dropped first, so "previous rows" are previous rows that have a return.

The sums are taken as differences of per-ticker running sums, which costs
O(rows) instead of O(rows * L) for a sliding frame that Spark re-aggregates
for every row (L is 230 for daily momentum). The running sums are kept in
DECIMAL(38, 18): decimal addition is exact, so two windows of equal returns
give exactly equal signals and ties rank together, as they would with a
direct sum.

The strategies add a no-gap rule: the L rows and the row itself must fall on
L + 1 consecutive dates of the trading calendar (the panel's distinct dates
before null returns are dropped). A ticker that skipped a day, or had an
undefined return on one, gets no signal until it has a full clean run again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorframe.functions.columns import log_return
from factorframe.operators.panel import trading_calendar

# Look-back lengths, in rows of the panel, of the two built-in signals.
LOOKBACK = {
    "momentum": {"daily": 230, "monthly": 11},
    "reversal": {"daily": 22, "monthly": 1},
}
SIGNAL_COLUMN = {"momentum": "mom", "reversal": "rev"}

EXACT_SUM = "decimal(38,18)"
_DIFF = "decimal(36,18)"


def lookback(kind: str, interval: str) -> int:
    """Look-back of a built-in signal; unknown names raise ValueError."""
    if kind not in LOOKBACK:
        raise ValueError(f"unknown signal {kind!r}; expected one of {sorted(LOOKBACK)}")
    if interval not in LOOKBACK[kind]:
        raise ValueError(f"unknown interval {interval!r}; expected 'daily' or 'monthly'")
    return LOOKBACK[kind][interval]


def lagged_signals(panel: DataFrame, lookbacks: Mapping[str, int],
                   consecutive_dates: bool = True,
                   calendar: DataFrame | None = None) -> DataFrame:
    """Add ``logret`` and one lagged log-return sum per entry of ``lookbacks``.

    ``panel`` has at least ticker, date and ret. Rows with a null ret are
    dropped; the result keeps the panel's other columns. A signal is null
    unless the ticker has L earlier remaining rows whose log returns are all
    defined, and, with ``consecutive_dates``, unless those rows and the row
    itself lie on L + 1 consecutive calendar dates. ``calendar`` (date,
    date_idx) defaults to the panel's own trading calendar.
    """
    for name, n in lookbacks.items():
        if int(n) < 1:
            raise ValueError(f"look-back of {name!r} must be at least 1, got {n}")
    rows = panel.where(F.col("ret").isNotNull()).withColumn("logret", log_return("ret"))
    if consecutive_dates:
        cal = trading_calendar(panel) if calendar is None else calendar
        rows = rows.join(cal, "date")

    wt = Window.partitionBy("ticker").orderBy("date")
    running = wt.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast(EXACT_SUM)
    # A non-finite log return (from an overflowing price ratio) has no exact
    # value: it counts as undefined, so its windows get no signal.
    exact = F.col("logret").try_cast(EXACT_SUM)
    rows = rows.withColumns({
        "_s": F.sum(F.coalesce(exact, zero)).over(running),
        "_n": F.count(exact).over(running),
        "_k": F.row_number().over(wt),
    })
    signals = {}
    for name, n in lookbacks.items():
        n = int(n)
        # Narrowed so that the difference keeps all 18 decimals.
        prev_sum = F.lag("_s", 1).over(wt).cast(_DIFF) - F.coalesce(
            F.lag("_s", n + 1).over(wt).cast(_DIFF), F.lit(0).cast(_DIFF))
        prev_defined = F.lag("_n", 1).over(wt) - F.coalesce(F.lag("_n", n + 1).over(wt), F.lit(0))
        ok = (F.col("_k") > n) & (prev_defined == n)
        if consecutive_dates:
            ok = ok & (F.col("date_idx") - F.lag("date_idx", n).over(wt) == n)
        signals[name] = F.when(ok, prev_sum.cast("double"))
    out = rows.withColumns(signals)
    drop = ["_s", "_n", "_k"] + (["date_idx"] if consecutive_dates else [])
    return out.drop(*drop)


def momentum_signal(panel: DataFrame, interval: str = "daily",
                    consecutive_dates: bool = False) -> DataFrame:
    """ticker, date, ret, logret, mom: the 230-day (11-month) lagged sum."""
    n = lookback("momentum", interval)
    out = lagged_signals(panel.select("ticker", "date", "ret"), {"mom": n}, consecutive_dates)
    return out.select("ticker", "date", "ret", "logret", "mom")


def reversal_signal(panel: DataFrame, interval: str = "daily",
                    consecutive_dates: bool = False) -> DataFrame:
    """ticker, date, ret, logret, rev: the 22-day (1-month) lagged sum, not negated."""
    n = lookback("reversal", interval)
    out = lagged_signals(panel.select("ticker", "date", "ret"), {"rev": n}, consecutive_dates)
    return out.select("ticker", "date", "ret", "logret", "rev")


def signal_panel(panel: DataFrame, interval: str = "daily") -> DataFrame:
    """Both strategy signals side by side under the no-gap rule.

    One per-ticker window pass computes both, sharing the running sums.
    """
    out = lagged_signals(
        panel.select("ticker", "date", "ret"),
        {"mom": lookback("momentum", interval), "rev": lookback("reversal", interval)},
        consecutive_dates=True,
    )
    return out.select("ticker", "date", "ret", "mom", "rev")
