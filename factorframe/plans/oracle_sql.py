"""Oracle SQL (DuckDB dialect) stating what each job returns.

These statements are the test oracle of the jobs in ``jobs.py``: they run on
DuckDB over the same Parquet tables, registered as views under their table
names (core_bars, bar_feed, month_bar_feed, asset_feed, price_history,
wide_prices, custom_weights). They are written the slow, literal way on
purpose: strategies are evaluated window by window with a range join and
explicit nearest-rank breakpoints, so they share none of the one-pass
shortcuts of the Spark plans they check.

Jobs that write tables are stated by their final contents, which do not
depend on the store.
"""

from __future__ import annotations

BAR_VALUES = "open, high, low, close, volume, trade_count, vwap"


def _utc_date(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"


def _normalized(src: str) -> str:
    """Landed bars in stored form."""
    return f"SELECT symbol AS ticker, {_utc_date('timestamp')} AS date, {BAR_VALUES} FROM {src}"


def _unique(src: str) -> str:
    """Null keys dropped, exact repeats once, conflicting keys dropped."""
    return (
        f"SELECT * FROM (SELECT DISTINCT * FROM ({src}) WHERE ticker IS NOT NULL AND date IS NOT NULL) "
        f"QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1"
    )


def _returns(src: str, nan_as_null: bool = True, where: str = "TRUE") -> str:
    """Rows of ``src`` (unique keys) in range with ret against the previous row."""
    close = "CASE WHEN isnan(close) THEN NULL ELSE close END" if nan_as_null else "close"
    return f"""
SELECT * EXCLUDE (_c, _p),
       CASE WHEN _p <> 0 THEN _c / _p - 1 END AS ret
FROM (
  SELECT *, lag(_c) OVER (PARTITION BY ticker ORDER BY date) AS _p
  FROM (
    SELECT * REPLACE ({close} AS close),
           last_value({close} IGNORE NULLS) OVER (
             PARTITION BY ticker ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _c
    FROM ({src}) WHERE {where}
  )
)"""


def _range(start: str | None, end: str | None) -> str:
    parts = ["date IS NOT NULL"]
    if start:
        parts.append(f"date >= DATE '{start}'")
    if end:
        parts.append(f"date <= DATE '{end}'")
    return " AND ".join(parts)


def daily_panel(start: str | None = None, end: str | None = None) -> str:
    core = f"SELECT ticker, date, {BAR_VALUES} FROM core_bars"
    return _returns(_unique(core), where=_range(start, end))


def monthly_panel(start: str | None = None, end: str | None = None) -> str:
    return _returns(_unique(_normalized("month_bar_feed")), where=_range(start, end))


def _lagged(panel: str, n: int, name: str) -> str:
    """Sum of the previous n log returns over remaining rows, gaps ignored."""
    return f"""
SELECT ticker, date, ret, logret,
       CASE WHEN count(logret) OVER w = {n} THEN sum(logret) OVER w END AS {name}
FROM (SELECT ticker, date, ret, CASE WHEN ret > -1 THEN ln(1 + ret) END AS logret
      FROM ({panel}) WHERE ret IS NOT NULL)
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"""


def _windowed_signal(panel: str, n: int, name: str) -> str:
    """Signal at the last date of every window of n + 1 calendar dates.

    A ticker qualifies when it has a row with a return on all n + 1 dates
    and its n log returns before the last date are defined.
    """
    return f"""
WITH p AS ({panel}),
cal AS (SELECT date, row_number() OVER (ORDER BY date) AS idx FROM (SELECT DISTINCT date FROM p)),
r AS (SELECT p.ticker, p.date, cal.idx, CASE WHEN p.ret > -1 THEN ln(1 + p.ret) END AS lr
      FROM p JOIN cal USING (date) WHERE p.ret IS NOT NULL)
SELECT e.date AS date, r.ticker AS ticker, sum(r.lr) FILTER (WHERE r.idx < e.idx) AS {name}
FROM cal e JOIN r ON r.idx BETWEEN e.idx - {n} AND e.idx
WHERE e.idx >= {n + 1}
GROUP BY e.date, r.ticker
HAVING count(*) = {n + 1} AND count(r.lr) FILTER (WHERE r.idx < e.idx) = {n}"""


def _deciles(signals: str, name: str, min_count: int) -> str:
    """date, ticker, signal, bin, weight by explicit nearest-rank breakpoints."""
    return f"""
WITH g AS (SELECT * FROM ({signals}) WHERE {name} IS NOT NULL AND ticker IS NOT NULL
           QUALIFY count(*) OVER (PARTITION BY date) >= {min_count}),
s AS (SELECT date, {name} AS v, row_number() OVER (PARTITION BY date ORDER BY {name}) - 1 AS pos,
             count(*) OVER (PARTITION BY date) AS n FROM g),
bp AS (SELECT s.date, k.k, s.v FROM s JOIN range(1, 11) k(k) ON s.pos = floor(((s.n - 1) * k.k + 5) / 10)),
b AS (SELECT g.date, g.ticker, g.{name}, CAST(min(bp.k) - 1 AS INTEGER) AS bin
      FROM g JOIN bp ON bp.date = g.date AND bp.v >= g.{name}
      GROUP BY g.date, g.ticker, g.{name})
SELECT date, ticker, {name}, bin, 1.0 / count(*) OVER (PARTITION BY date, bin) AS weight FROM b"""


def _book(deciles: str, long_bin: int, short_bin: int) -> str:
    return f"""
SELECT date, ticker, CASE WHEN bin = {long_bin} THEN weight ELSE -weight END AS weight
FROM ({deciles}) WHERE bin IN ({long_bin}, {short_bin})
QUALIFY max(CASE WHEN bin = {long_bin} THEN 1 ELSE 0 END) OVER (PARTITION BY date) = 1
    AND max(CASE WHEN bin = {short_bin} THEN 1 ELSE 0 END) OVER (PARTITION BY date) = 1"""


# Look-backs: momentum 230 days / 11 months, reversal 22 days / 1 month.
LOOKBACKS = {("momentum", "daily"): 230, ("momentum", "monthly"): 11,
             ("reversal", "daily"): 22, ("reversal", "monthly"): 1}
LEGS = {"momentum": (9, 0), "reversal": (0, 9)}
NAMES = {"momentum": "mom", "reversal": "rev"}


def strategy_deciles(panel: str, kind: str, interval: str, min_count: int = 11) -> str:
    name = NAMES[kind]
    return _deciles(_windowed_signal(panel, LOOKBACKS[(kind, interval)], name), name, min_count)


def strategy_book(panel: str, kind: str, interval: str) -> str:
    return _book(strategy_deciles(panel, kind, interval), *LEGS[kind])


def _pnl(book: str, returns: str) -> str:
    return f"""
WITH pos AS (SELECT r.date, r.ret * b.weight AS wr
             FROM ({returns}) r JOIN ({book}) b ON r.date = b.date AND r.ticker = b.ticker),
d AS (SELECT date, coalesce(sum(wr), 0.0) AS weighted_ret_mean FROM pos GROUP BY date),
l AS (SELECT date, weighted_ret_mean, weighted_ret_mean AS portfolio_ret,
             CASE WHEN weighted_ret_mean > -1 THEN ln(1 + weighted_ret_mean) END AS portfolio_logret
      FROM d)
SELECT date, weighted_ret_mean, portfolio_ret, portfolio_logret,
       product(1 + portfolio_ret) OVER w - 1 AS cumprod,
       CASE WHEN count(*) FILTER (WHERE portfolio_logret IS NULL) OVER w = 0
            THEN sum(portfolio_logret) OVER w END AS cumsum
FROM l WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def _latest(book: str) -> str:
    return f"SELECT * FROM ({book}) QUALIFY date = max(date) OVER ()"


def _resampled(panel: str) -> str:
    return f"""
SELECT date, ticker, close FROM ({panel})
QUALIFY row_number() OVER (PARTITION BY ticker, date_trunc('month', date) ORDER BY date DESC) = 1"""


# The universe: active US equities, tradable, fractionable and shortable.
UNIVERSE = """
SELECT DISTINCT id, asset_class, exchange, symbol AS ticker, name, status, tradable, marginable,
       shortable, easy_to_borrow, fractionable, min_order_size, min_trade_increment,
       price_increment, maintenance_margin_requirement,
       CASE WHEN len(attributes) > 0 THEN array_to_string(attributes, ', ') END AS attributes
FROM (SELECT DISTINCT * FROM asset_feed)
WHERE status = 'active' AND asset_class = 'us_equity'
  AND coalesce(tradable AND fractionable AND shortable, FALSE)"""

FLATTENED_ASSETS = """
SELECT id, asset_class, exchange, symbol AS ticker, name, status, tradable, marginable,
       shortable, easy_to_borrow, fractionable, min_order_size, min_trade_increment,
       price_increment, maintenance_margin_requirement,
       CASE WHEN len(attributes) > 0 THEN array_to_string(attributes, ', ') END AS attributes
FROM (SELECT DISTINCT * FROM asset_feed) WHERE status = 'active' AND asset_class = 'us_equity'"""

FILTERED_ASSETS = """
SELECT * FROM asset_feed
WHERE coalesce(status = 'active' AND tradable AND fractionable AND shortable, FALSE)"""

NORMALIZED_BARS = _normalized("bar_feed")

STORED_DAILY = f"SELECT ticker, date, {BAR_VALUES} FROM core_bars"

NEW_BARS = f"""
SELECT * FROM ({NORMALIZED_BARS}) b
WHERE NOT EXISTS (SELECT 1 FROM core_bars c WHERE c.date = b.date AND c.ticker = b.ticker)"""

STAGED_BARS = f"SELECT * FROM bar_feed WHERE symbol IN (SELECT ticker FROM ({UNIVERSE}))"

INSERTED_DAILY = f"""
SELECT * FROM ({_normalized(f"({STAGED_BARS})")}) b
WHERE NOT EXISTS (SELECT 1 FROM core_bars c WHERE c.date = b.date AND c.ticker = b.ticker)"""

REFRESHED_DAILY = f"SELECT * FROM ({STORED_DAILY}) UNION ALL SELECT * FROM ({INSERTED_DAILY})"

INSERTED_MONTHLY = _normalized(
    f"(SELECT * FROM month_bar_feed WHERE symbol IN (SELECT ticker FROM ({UNIVERSE})))"
)


def _refreshed_panel(start: str | None = None, end: str | None = None) -> str:
    return _returns(_unique(REFRESHED_DAILY), where=_range(start, end))


def _clean_daily(long_prices: str) -> str:
    dated = f"""SELECT CAST("Date" AS DATE) AS date, "Ticker" AS ticker, "Close" AS close,
                "High" AS high, "Low" AS low, "Open" AS open, "Volume" AS volume FROM ({long_prices})"""
    with_ret = _returns(_unique(dated), nan_as_null=False)
    return f"""
SELECT date, ticker, close, high, low, open, volume, ret FROM ({with_ret})
WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL
  AND low IS NOT NULL AND open IS NOT NULL AND volume IS NOT NULL AND ret IS NOT NULL"""


# Wide <Field>_<Ticker> columns unpivoted, then pivoted back by field.
UNPIVOTED_PRICES = """
WITH u AS (SELECT * FROM wide_prices
           UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE ("Date"))))),
s AS (SELECT "Date", split_part(col, '_', 1) AS field, substr(col, strpos(col, '_') + 1) AS ticker, val
      FROM u)
SELECT "Date", ticker AS "Ticker",
       max(val) FILTER (WHERE field = 'Close') AS "Close",
       max(val) FILTER (WHERE field = 'High') AS "High",
       max(val) FILTER (WHERE field = 'Low') AS "Low",
       max(val) FILTER (WHERE field = 'Open') AS "Open",
       CAST(max(val) FILTER (WHERE field = 'Volume') AS BIGINT) AS "Volume"
FROM s GROUP BY "Date", ticker"""

CLEAN_MONTHLY = f"""
SELECT date, ticker, close, ret FROM ({_returns(_resampled(_unique(
    'SELECT CAST("Date" AS DATE) AS date, "Ticker" AS ticker, "Close" AS close, "High" AS high, '
    '"Low" AS low, "Open" AS open, "Volume" AS volume FROM price_history')), nan_as_null=False)})
WHERE close IS NOT NULL AND ret IS NOT NULL"""

PANEL = daily_panel()
MONTHLY = monthly_panel()
MOM_SIGNALS = _windowed_signal(PANEL, 230, "mom")
REV_SIGNALS = _windowed_signal(PANEL, 22, "rev")
MOMENTUM_DAILY = strategy_book(PANEL, "momentum", "daily")
REVERSAL_DAILY = strategy_book(PANEL, "reversal", "daily")
MOMENTUM_MONTHLY = strategy_book(MONTHLY, "momentum", "monthly")
REVERSAL_MONTHLY = strategy_book(MONTHLY, "reversal", "monthly")
REVERSAL_DECILES = strategy_deciles(PANEL, "reversal", "daily")
MOMENTUM_DECILES_UNGATED = _deciles(MOM_SIGNALS, "mom", 1)
REVERSAL_PNL = _pnl(REVERSAL_DAILY, PANEL)

POSITION_RETURNS = f"""
SELECT r.date, r.ticker, r.ret, b.weight, b.weight * r.ret AS weighted_ret
FROM ({PANEL}) r JOIN ({REVERSAL_DAILY}) b ON r.date = b.date AND r.ticker = b.ticker"""

MONTH_ENDS_FROM_DAILY = _returns(_resampled(PANEL))


# Intermediate panels of the queries below.
MONTHLY_2020S = monthly_panel("2020-01-01", "2024-12-31")
REFRESHED = _refreshed_panel()


LOAD_RETURNS_DAILY_SQL = PANEL

LOAD_RETURNS_MONTHLY_SQL = MONTHLY

SIMPLE_RETURNS_SQL = f"SELECT ticker, date, close, ret FROM ({PANEL})"

SORT_PANEL_SQL = f"SELECT ticker, date, close, ret FROM ({PANEL}) ORDER BY ticker, date"

TRADING_CALENDAR_SQL = (f"SELECT date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS date_idx "
    f"FROM (SELECT DISTINCT date FROM ({PANEL}) WHERE date IS NOT NULL)")

RESAMPLE_MONTHLY_SQL = _resampled(PANEL)

MOMENTUM_SIGNAL_SQL = _lagged(PANEL, 230, "mom")

REVERSAL_SIGNAL_SQL = _lagged(PANEL, 22, "rev")

SIGNAL_PANEL_DAILY_SQL = f"""
SELECT p.ticker, p.date, p.ret, m.mom, r.rev
FROM (SELECT * FROM ({PANEL}) WHERE ret IS NOT NULL) p
LEFT JOIN ({MOM_SIGNALS}) m ON m.date = p.date AND m.ticker = p.ticker
LEFT JOIN ({REV_SIGNALS}) r ON r.date = p.date AND r.ticker = p.ticker"""

BREADTH_GATE_SQL = (f"SELECT date, ticker, mom FROM ({MOM_SIGNALS}) "
    f"QUALIFY count(*) OVER (PARTITION BY date) >= 11")

DECILE_BREAKPOINTS_SQL = f"""
SELECT date, CAST(k.k AS INTEGER) AS k, v AS breakpoint FROM (
  SELECT date, mom AS v, row_number() OVER (PARTITION BY date ORDER BY mom) - 1 AS pos,
         count(*) OVER (PARTITION BY date) AS n FROM ({MOM_SIGNALS})) s
JOIN range(1, 11) k(k) ON s.pos = floor(((s.n - 1) * k.k + 5) / 10)"""

ASSIGN_DECILES_SQL = f"SELECT date, ticker, rev, bin FROM ({REVERSAL_DECILES})"

EQUAL_WEIGHTS_SQL = f"SELECT date, ticker, bin, weight FROM ({REVERSAL_DECILES})"

LONG_SHORT_SQL = REVERSAL_DAILY

DECILE_PORTFOLIOS_SQL = MOMENTUM_DECILES_UNGATED

SELECT_BIN_SQL = f"SELECT date, ticker, mom, bin FROM ({MOMENTUM_DECILES_UNGATED}) WHERE bin = 9"

DECILE_RETURNS_SQL = f"""
SELECT d.date, d.bin, count(*) AS n_held, coalesce(sum(d.weight * p.ret), 0.0) AS bin_ret
FROM ({MOMENTUM_DECILES_UNGATED}) d JOIN ({PANEL}) p ON p.date = d.date AND p.ticker = d.ticker
GROUP BY d.date, d.bin"""

MOMENTUM_DAILY_SQL = MOMENTUM_DAILY

REVERSAL_DAILY_SQL = REVERSAL_DAILY

MOMENTUM_MONTHLY_SQL = MOMENTUM_MONTHLY

REVERSAL_MONTHLY_SQL = REVERSAL_MONTHLY

WINDOWED_MOMENTUM_DAILY_SQL = MOMENTUM_DAILY

MONTHLY_MOMENTUM_FROM_DAILY_SQL = strategy_book(MONTH_ENDS_FROM_DAILY, "momentum", "monthly")

MOMENTUM_FROM_MONTH_ENDS_SQL = strategy_book(_returns(
    f"SELECT CAST(date_trunc('month', date) AS DATE) AS date, ticker, close FROM ({_resampled(PANEL)})"),
    "momentum", "monthly")

BACKTEST_REVERSAL_MONTHLY_RANGE_SQL = _pnl(
    strategy_book(monthly_panel("2020-01-01", "2024-12-31"), "reversal", "monthly"),
    monthly_panel("2024-01-01", "2024-12-31"))

CONCAT_PORTFOLIOS_SQL = f"SELECT * FROM ({MOMENTUM_DAILY}) UNION ALL SELECT * FROM ({REVERSAL_DAILY})"

LATEST_MOMENTUM_PORTFOLIO_SQL = _latest(MOMENTUM_MONTHLY)

LATEST_REVERSAL_PORTFOLIO_SQL = _latest(REVERSAL_DAILY)

POSITION_RETURNS_SQL = POSITION_RETURNS

PORTFOLIO_RETURNS_SQL = f"SELECT date, weighted_ret_mean FROM ({REVERSAL_PNL})"

COMPOUND_RETURNS_SQL = f"SELECT date, portfolio_ret, cumprod FROM ({REVERSAL_PNL})"

CUMULATIVE_LOG_RETURNS_SQL = f"SELECT date, portfolio_ret, portfolio_logret, cumsum FROM ({REVERSAL_PNL})"

BACKTEST_MOMENTUM_SQL = _pnl(strategy_book(MONTHLY_2020S, "momentum", "monthly"), MONTHLY_2020S)

BACKTEST_MOMENTUM_DAILY_SQL = _pnl(MOMENTUM_DAILY, PANEL)

BACKTEST_REVERSAL_MONTHLY_SQL = _pnl(REVERSAL_MONTHLY, MONTHLY)

BACKTEST_CUSTOM_SQL = _pnl("SELECT date, ticker, weight FROM custom_weights", PANEL)

TRAILING_WINDOWS_SQL = f"""
WITH p AS ({PANEL}),
cal AS (SELECT date, row_number() OVER (ORDER BY date) AS idx FROM (SELECT DISTINCT date FROM p)),
r AS (SELECT p.date, p.ticker, p.ret, cal.idx FROM p JOIN cal USING (date))
SELECT e.date AS window_end, r.date, r.ticker, r.ret
FROM cal e JOIN r ON r.idx BETWEEN e.idx - 22 AND e.idx WHERE e.idx >= 23"""

NEW_BARS_SQL = NEW_BARS

NORMALIZE_BARS_SQL = NORMALIZED_BARS

FILTER_UNIVERSE_SQL = FILTERED_ASSETS

FLATTEN_ASSETS_SQL = FLATTENED_ASSETS

LOAD_UNIVERSE_SQL = UNIVERSE

LOWERCASE_COLUMNS_SQL = ('SELECT "Date" AS date, "Ticker" AS ticker, "Close" AS close, "High" AS high, '
    '"Low" AS low, "Open" AS open, "Volume" AS volume FROM price_history')

FILTER_DATE_RANGE_SQL = (f"SELECT * FROM ({STORED_DAILY}) "
    f"WHERE date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'")

DROP_NULL_ROWS_SQL = (f"SELECT * FROM ({STORED_DAILY}) WHERE ticker IS NOT NULL AND date IS NOT NULL "
    "AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL "
    "AND volume IS NOT NULL AND trade_count IS NOT NULL AND vwap IS NOT NULL")

READ_TABLE_SQL = STORED_DAILY

WRITE_TABLE_SQL = STORED_DAILY

APPEND_ROWS_SQL = f"SELECT * FROM ({STORED_DAILY}) UNION ALL SELECT * FROM ({NORMALIZED_BARS})"

STAGE_BARS_SQL = STAGED_BARS

INGEST_BARS_DAILY_SQL = INSERTED_DAILY

INGEST_BARS_RERUN_SQL = REFRESHED_DAILY

INGEST_BARS_STREAM_SQL = INSERTED_DAILY

INGEST_BARS_MONTHLY_SQL = INSERTED_MONTHLY

MOMENTUM_MONTHLY_INGESTED_SQL = strategy_book(
    _returns(_unique(INSERTED_MONTHLY)), "momentum", "monthly")

INGESTED_MONTHLY_2020S = _returns(_unique(INSERTED_MONTHLY), where=_range("2020-01-01", "2024-12-31"))

BACKTEST_MOMENTUM_INGESTED_SQL = _pnl(strategy_book(INGESTED_MONTHLY_2020S, "momentum", "monthly"),
                                      INGESTED_MONTHLY_2020S)

REFRESH_AND_REBALANCE_SQL = _latest(strategy_book(REFRESHED, "reversal", "daily"))

REVERSAL_DAILY_STREAM_SQL = strategy_book(REFRESHED, "reversal", "daily")

BACKTEST_MOMENTUM_REFRESHED_SQL = _pnl(strategy_book(REFRESHED, "momentum", "daily"), REFRESHED)

BACKTEST_REVERSAL_SQL = _pnl(
    strategy_book(_refreshed_panel("2020-01-01", "2024-12-31"), "reversal", "daily"),
    _refreshed_panel("2024-01-01", "2024-12-31"))

# Mean ranks, so that equal values don't depend on their order.
SIGNAL_DECAY_DAILY_SQL = f"""
WITH cal AS ({TRADING_CALENDAR_SQL}),
s AS (SELECT ticker, date_idx, ret, mom, rev FROM ({SIGNAL_PANEL_DAILY_SQL}) JOIN cal USING (date)),
v AS (SELECT ticker, date_idx, 'mom' AS signal, mom AS v FROM s WHERE mom IS NOT NULL
      UNION ALL SELECT ticker, date_idx, 'rev', rev FROM s WHERE rev IS NOT NULL),
p AS (SELECT v.signal, v.date_idx, s.date_idx - v.date_idx AS horizon, v.v, s.ret
      FROM v JOIN s ON s.ticker = v.ticker AND s.date_idx BETWEEN v.date_idx AND v.date_idx + 21),
r AS (SELECT signal, date_idx, horizon,
             rank() OVER (PARTITION BY signal, date_idx, horizon ORDER BY v)
             + (count(*) OVER (PARTITION BY signal, date_idx, horizon, v) - 1) / 2 AS x,
             rank() OVER (PARTITION BY signal, date_idx, horizon ORDER BY ret)
             + (count(*) OVER (PARTITION BY signal, date_idx, horizon, ret) - 1) / 2 AS y FROM p),
d AS (SELECT signal, horizon, corr(x, y) AS ic FROM r GROUP BY signal, horizon, date_idx
      HAVING count(*) >= 11 AND min(x) < max(x) AND min(y) < max(y))
SELECT n.signal, CAST(h.h AS INTEGER) AS horizon, count(ic) AS n_dates, avg(ic) AS mean_ic
FROM (VALUES ('mom'), ('rev')) n(signal) CROSS JOIN range(22) h(h)
LEFT JOIN d ON d.signal = n.signal AND d.horizon = h.h GROUP BY n.signal, h.h"""


def _momentum_grid_returns() -> str:
    """Every book is formed on its own and joined to the returns of the dates on which it is held."""
    books = " UNION ALL ".join(
        f"SELECT {n} AS lookback, * FROM ({_book(_deciles(_windowed_signal(MONTHLY, n, 'mom'), 'mom', 11), 9, 0)})"
        for n in range(1, 12))
    return f"""
WITH p AS ({MONTHLY}),
cal AS (SELECT date, row_number() OVER (ORDER BY date) AS idx FROM (SELECT DISTINCT date FROM p)),
b AS (SELECT lookback, idx AS formed, ticker, weight FROM ({books}) JOIN cal USING (date)),
held AS (SELECT b.lookback, b.formed, cal.idx, cal.date, sum(coalesce(b.weight * p.ret, 0)) AS earned
         FROM b JOIN cal ON cal.idx BETWEEN b.formed AND b.formed + 11
         LEFT JOIN p ON p.date = cal.date AND p.ticker = b.ticker GROUP BY ALL)
SELECT lookback, h.h AS holding, date, avg(earned) AS portfolio_ret
FROM held JOIN (VALUES (1), (3), (6), (12)) h(h) ON held.idx - held.formed < h.h GROUP BY ALL"""


MOMENTUM_GRID_RETURNS = _momentum_grid_returns()

MOMENTUM_GRID_MONTHLY_SQL = f"""
SELECT l.l::INTEGER AS lookback, h.h AS holding, count(g.date) AS n_dates, avg(portfolio_ret) AS mean_ret,
       CASE WHEN count(g.date) > 0 THEN product(1 + portfolio_ret) - 1 END AS total_ret
FROM range(1, 12) l(l) CROSS JOIN (VALUES (1), (3), (6), (12)) h(h)
LEFT JOIN ({MOMENTUM_GRID_RETURNS}) g ON g.lookback = l.l AND g.holding = h.h GROUP BY ALL"""

WALK_FORWARD_MOMENTUM_MONTHLY_SQL = f"""
WITH g AS MATERIALIZED ({MOMENTUM_GRID_RETURNS}),
c AS (SELECT a.lookback, a.holding, a.date, a.portfolio_ret, avg(b.portfolio_ret) AS past_mean
      FROM g a JOIN g b ON b.lookback = a.lookback AND b.holding = a.holding AND b.date < a.date
      GROUP BY ALL HAVING count(*) >= 12),
t AS (SELECT * FROM (SELECT *, max(past_mean) OVER (PARTITION BY date) AS best FROM c) WHERE past_mean > best - 1e-12
      QUALIFY row_number() OVER (PARTITION BY date ORDER BY lookback, holding) = 1)
SELECT date, lookback, holding, past_mean, portfolio_ret,
       product(1 + portfolio_ret) OVER (ORDER BY date) - 1 AS cumprod FROM t"""

REBALANCE_TRADES_MONTHLY_SQL = f"""
WITH b AS ({MOMENTUM_MONTHLY}),
d AS (SELECT date, lag(date) OVER (ORDER BY date) AS last FROM (SELECT DISTINCT date FROM b)),
t AS (SELECT d.date, b.ticker, 0.0 AS old_weight, b.weight AS new_weight FROM d JOIN b ON b.date = d.date
      UNION ALL SELECT d.date, b.ticker, b.weight, 0.0 FROM d JOIN b ON b.date = d.last)
SELECT date, ticker, sum(old_weight) AS old_weight, sum(new_weight) AS new_weight,
       sum(new_weight) - sum(old_weight) AS trade
FROM t GROUP BY date, ticker HAVING sum(new_weight) <> sum(old_weight)"""

BACKTEST_AFTER_COSTS_DAILY_SQL = f"""
WITH p AS ({PANEL}),
b AS (SELECT 'momentum_daily' AS strategy, * FROM ({MOMENTUM_DAILY})
      UNION ALL SELECT 'reversal_daily', * FROM ({REVERSAL_DAILY})),
q AS (SELECT b.*, p.ret, sum(b.weight * p.ret) OVER (PARTITION BY strategy, b.date) AS portfolio_ret
      FROM b JOIN p ON p.date = b.date AND p.ticker = b.ticker),
d AS (SELECT strategy, date, lag(date) OVER (PARTITION BY strategy ORDER BY date) AS last
      FROM (SELECT DISTINCT strategy, date FROM q)),
t AS (SELECT d.strategy, d.date, q.ticker, q.weight AS change FROM d JOIN q ON q.strategy = d.strategy AND q.date = d.date
      UNION ALL SELECT d.strategy, d.date, q.ticker,
                       CASE WHEN portfolio_ret > -1 THEN -q.weight * (1 + ret) / (1 + portfolio_ret) ELSE 0 END
      FROM d JOIN q ON q.strategy = d.strategy AND q.date = d.last),
n AS (SELECT strategy, date, sum(abs(change)) AS turnover
      FROM (SELECT strategy, date, ticker, sum(change) AS change FROM t GROUP BY ALL) GROUP BY ALL),
r AS (SELECT n.strategy, n.date, turnover, portfolio_ret, portfolio_ret - 0.001 * turnover AS net_ret
      FROM n JOIN (SELECT DISTINCT strategy, date, first(portfolio_ret) OVER (PARTITION BY strategy, date) AS portfolio_ret
                   FROM q) USING (strategy, date))
SELECT *, product(1 + net_ret) OVER (PARTITION BY strategy ORDER BY date) - 1 AS net_cumprod FROM r"""

BAR_COVERAGE_DAILY_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM ({_normalized(f"({STAGED_BARS})")})),
s AS (SELECT DISTINCT * FROM ({STORED_DAILY}) WHERE ticker IN (SELECT ticker FROM ({UNIVERSE}))),
same AS (SELECT DISTINCT ticker, date FROM (SELECT * FROM l INTERSECT SELECT * FROM s)),
k AS (SELECT coalesce(a.ticker, b.ticker) AS ticker, coalesce(a.date, b.date) AS date,
             a.date IS NOT NULL AS landed, b.date IS NOT NULL AS stored
      FROM (SELECT DISTINCT ticker, date FROM l) a
      FULL JOIN (SELECT DISTINCT ticker, date FROM s) b ON a.ticker = b.ticker AND a.date = b.date)
SELECT k.date, count(*) FILTER (WHERE landed) AS n_landed, count(*) FILTER (WHERE stored) AS n_stored,
       count(*) FILTER (WHERE landed AND NOT stored) AS n_missing,
       count(*) FILTER (WHERE landed AND stored AND same.date IS NULL) AS n_changed
FROM k LEFT JOIN same ON same.ticker = k.ticker AND same.date = k.date GROUP BY k.date"""


def _performance(name: str, book: str, panel: str) -> str:
    return f"""
SELECT '{name}' AS strategy, count(*) AS n_dates, last(w ORDER BY date) - 1 AS total_ret, avg(r) AS mean_ret,
       stddev_samp(r) AS sd_ret, CASE WHEN stddev_samp(r) <> 0 THEN avg(r) / stddev_samp(r) END AS sharpe,
       max(1 - w / greatest(1, peak)) AS max_drawdown
FROM (SELECT *, max(w) OVER (ORDER BY date) AS peak
      FROM (SELECT date, portfolio_ret AS r, 1 + cumprod AS w FROM ({_pnl(book, panel)})))"""


INGESTED_MONTHLY = _returns(_unique(INSERTED_MONTHLY))

STRATEGY_REPORT_SQL = " UNION ALL ".join(
    _performance(f"{kind}_{interval}", strategy_book(panel, kind, interval), panel)
    for interval, panel in (("daily", REFRESHED), ("monthly", INGESTED_MONTHLY)) for kind in ("momentum", "reversal"))

# A NaN sorts above all numbers in DuckDB, so it is told apart first.
_MOST_FINAL_FIRST = ", ".join(
    f"CASE WHEN {c} IS NULL THEN 0 WHEN isnan({c}) THEN 1 ELSE 2 END DESC, {c} DESC NULLS LAST"
    for c in ("volume", "trade_count", "vwap", "close", "high", "low", "open"))

FINAL_BARS = f"""
SELECT * FROM ({_normalized(f"({STAGED_BARS})")})
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {_MOST_FINAL_FIRST}) = 1"""

REDOWNLOAD_BARS_DAILY_SQL = f"""
SELECT * FROM ({FINAL_BARS}) UNION ALL
SELECT * FROM ({STORED_DAILY}) c
WHERE NOT EXISTS (SELECT 1 FROM ({FINAL_BARS}) b WHERE c.date = b.date AND c.ticker = b.ticker)"""

_SOUND = ("coalesce(least(open, high, low, close) > 0 AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close)) "
          "AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL "
          "AND open BETWEEN low AND high AND close BETWEEN low AND high, FALSE)")

SCREEN_BARS_DAILY_SQL = f"""
WITH b AS (SELECT *, count(*) AS n_copies, {_SOUND} AS sound FROM ({_normalized(f"({STAGED_BARS})")}) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, date, sound ORDER BY {_MOST_FINAL_FIRST}) AS place FROM b)
SELECT ticker, date, {BAR_VALUES}, n_copies,
       CASE WHEN NOT sound THEN 'broken'
            WHEN EXISTS (SELECT 1 FROM core_bars c WHERE c.date = r.date AND c.ticker = r.ticker) THEN 'known'
            WHEN place > 1 THEN 'superseded' ELSE 'stored' END AS status
FROM r"""

CLEAN_PRICES_DAILY_SQL = _clean_daily("price_history")

CLEAN_PRICES_MONTHLY_SQL = CLEAN_MONTHLY

UNPIVOT_PRICES_SQL = UNPIVOTED_PRICES

CLEAN_WIDE_PRICES_SQL = _clean_daily(UNPIVOTED_PRICES)


def queries() -> dict[str, str]:
    """Oracle SQL per job name."""
    return {
        "screen_bars_daily": SCREEN_BARS_DAILY_SQL,
        "load_returns_daily": LOAD_RETURNS_DAILY_SQL,
        "load_returns_monthly": LOAD_RETURNS_MONTHLY_SQL,
        "simple_returns": SIMPLE_RETURNS_SQL,
        "sort_panel": SORT_PANEL_SQL,
        "trading_calendar": TRADING_CALENDAR_SQL,
        "resample_monthly": RESAMPLE_MONTHLY_SQL,
        "momentum_signal": MOMENTUM_SIGNAL_SQL,
        "reversal_signal": REVERSAL_SIGNAL_SQL,
        "signal_panel_daily": SIGNAL_PANEL_DAILY_SQL,
        "breadth_gate": BREADTH_GATE_SQL,
        "decile_breakpoints": DECILE_BREAKPOINTS_SQL,
        "assign_deciles": ASSIGN_DECILES_SQL,
        "equal_weights": EQUAL_WEIGHTS_SQL,
        "long_short": LONG_SHORT_SQL,
        "decile_portfolios": DECILE_PORTFOLIOS_SQL,
        "select_bin": SELECT_BIN_SQL,
        "decile_returns": DECILE_RETURNS_SQL,
        "momentum_daily": MOMENTUM_DAILY_SQL,
        "reversal_daily": REVERSAL_DAILY_SQL,
        "momentum_monthly": MOMENTUM_MONTHLY_SQL,
        "reversal_monthly": REVERSAL_MONTHLY_SQL,
        "windowed_momentum_daily": WINDOWED_MOMENTUM_DAILY_SQL,
        "monthly_momentum_from_daily": MONTHLY_MOMENTUM_FROM_DAILY_SQL,
        "concat_portfolios": CONCAT_PORTFOLIOS_SQL,
        "latest_momentum_portfolio": LATEST_MOMENTUM_PORTFOLIO_SQL,
        "latest_reversal_portfolio": LATEST_REVERSAL_PORTFOLIO_SQL,
        "position_returns": POSITION_RETURNS_SQL,
        "portfolio_returns": PORTFOLIO_RETURNS_SQL,
        "compound_returns": COMPOUND_RETURNS_SQL,
        "cumulative_log_returns": CUMULATIVE_LOG_RETURNS_SQL,
        "backtest_momentum": BACKTEST_MOMENTUM_SQL,
        "backtest_momentum_daily": BACKTEST_MOMENTUM_DAILY_SQL,
        "backtest_reversal_monthly": BACKTEST_REVERSAL_MONTHLY_SQL,
        "backtest_custom": BACKTEST_CUSTOM_SQL,
        "momentum_from_month_ends": MOMENTUM_FROM_MONTH_ENDS_SQL,
        "backtest_reversal_monthly_range": BACKTEST_REVERSAL_MONTHLY_RANGE_SQL,
        "trailing_windows": TRAILING_WINDOWS_SQL,
        "new_bars": NEW_BARS_SQL,
        "normalize_bars": NORMALIZE_BARS_SQL,
        "filter_universe": FILTER_UNIVERSE_SQL,
        "flatten_assets": FLATTEN_ASSETS_SQL,
        "load_universe": LOAD_UNIVERSE_SQL,
        "lowercase_columns": LOWERCASE_COLUMNS_SQL,
        "filter_date_range": FILTER_DATE_RANGE_SQL,
        "drop_null_rows": DROP_NULL_ROWS_SQL,
        "read_table": READ_TABLE_SQL,
        "write_table": WRITE_TABLE_SQL,
        "append_rows": APPEND_ROWS_SQL,
        "stage_bars": STAGE_BARS_SQL,
        "ingest_bars_daily": INGEST_BARS_DAILY_SQL,
        "signal_decay_daily": SIGNAL_DECAY_DAILY_SQL,
        "momentum_grid_monthly": MOMENTUM_GRID_MONTHLY_SQL,
        "walk_forward_momentum_monthly": WALK_FORWARD_MOMENTUM_MONTHLY_SQL,
        "rebalance_trades_monthly": REBALANCE_TRADES_MONTHLY_SQL,
        "backtest_after_costs_daily": BACKTEST_AFTER_COSTS_DAILY_SQL,
        "bar_coverage_daily": BAR_COVERAGE_DAILY_SQL,
        "strategy_report": STRATEGY_REPORT_SQL,
        "redownload_bars_daily": REDOWNLOAD_BARS_DAILY_SQL,
        "ingest_bars_rerun": INGEST_BARS_RERUN_SQL,
        "ingest_bars_stream": INGEST_BARS_STREAM_SQL,
        "ingest_bars_monthly": INGEST_BARS_MONTHLY_SQL,
        "momentum_monthly_ingested": MOMENTUM_MONTHLY_INGESTED_SQL,
        "backtest_momentum_ingested": BACKTEST_MOMENTUM_INGESTED_SQL,
        "refresh_and_rebalance": REFRESH_AND_REBALANCE_SQL,
        "reversal_daily_stream": REVERSAL_DAILY_STREAM_SQL,
        "backtest_momentum_refreshed": BACKTEST_MOMENTUM_REFRESHED_SQL,
        "backtest_reversal": BACKTEST_REVERSAL_SQL,
        "clean_prices_daily": CLEAN_PRICES_DAILY_SQL,
        "clean_prices_monthly": CLEAN_PRICES_MONTHLY_SQL,
        "unpivot_prices": UNPIVOT_PRICES_SQL,
        "clean_wide_prices": CLEAN_WIDE_PRICES_SQL,
    }
