"""Property tests of key cleaning and returns against brute-force Python."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from factorframe.operators import panel as pn
from factorframe.schemas import BAR_SCHEMA

DAY0 = dt.date(2024, 1, 1)
# Closes drawn from a few values, with NaN and null, so repeats and
# conflicting copies of a key are common.
CLOSES = st.sampled_from([None, float("nan"), 0.0, 10.0, 11.0, 12.5])
ROWS = st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(1, 5), CLOSES),
                min_size=0, max_size=25)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def _expected_unique(rows):
    keys = {}
    for t, d, c in rows:
        if t is None:
            continue
        keys.setdefault((t, d), []).append(c)
    out = {}
    for k, cs in keys.items():
        if all(_same(c, cs[0]) for c in cs):
            out[k] = cs[0]
    return out


def _expected_returns(unique):
    out = {}
    for t in {k[0] for k in unique}:
        carried, prev = None, None
        for d in sorted(d for tt, d in unique if tt == t):
            c = unique[(t, d)]
            if c is not None and not math.isnan(c):
                carried = c
            out[(t, d)] = None if carried is None or prev is None or prev == 0 else carried / prev - 1
            prev = carried
    return out


@settings(max_examples=25, deadline=None)
@given(ROWS)
def test_unique_bars_and_returns_match_brute_force(spark, rows):
    full = [(t, DAY0 + dt.timedelta(days=d), 1.0, 1.0, 1.0, c, 1.0, 1.0, 1.0) for t, d, c in rows]
    bars = spark.createDataFrame(full, BAR_SCHEMA)
    expected = _expected_unique([(t, DAY0 + dt.timedelta(days=d), c) for t, d, c in rows])
    got = {(r["ticker"], r["date"]): r["close"] for r in pn.unique_bars(bars).collect()}
    assert set(got) == set(expected)
    assert all(_same(got[k], expected[k]) for k in got)
    rets = {(r["ticker"], r["date"]): r["ret"] for r in pn.load_returns(bars).collect()}
    want = _expected_returns(expected)
    assert set(rets) == set(want)
    for k, v in want.items():
        assert (v is None and rets[k] is None) or math.isclose(rets[k], v, rel_tol=1e-12)


# Returns with missing values and total losses; rows may skip dates.
RETS = st.sampled_from([None, -1.0, -0.5, 0.0, 0.01, 0.02, 0.1])
PANELS = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(1, 12), RETS),
                  min_size=1, max_size=30).map(lambda rows: list({(t, d): (t, d, r) for t, d, r in rows}.values()))


def _expected_signal(rows, n, consecutive):
    calendar = sorted({d for _, d, _ in rows})
    idx = {d: i for i, d in enumerate(calendar)}
    out = {}
    for t in {r[0] for r in rows}:
        kept = sorted((d, r) for tt, d, r in rows if tt == t and r is not None)
        for i, (d, _) in enumerate(kept):
            value = None
            if i >= n:
                window = kept[i - n:i]
                logs = [math.log1p(r) if r > -1 else None for _, r in window]
                ok = all(v is not None for v in logs)
                if consecutive:
                    ok = ok and idx[d] - idx[window[0][0]] == n
                value = math.fsum(logs) if ok else None
            out[(t, d)] = value
    return out


@settings(max_examples=25, deadline=None)
@given(PANELS, st.integers(1, 3), st.booleans())
def test_lagged_signals_match_brute_force(spark, rows, n, consecutive):
    from factorframe.operators.signals import lagged_signals

    df = spark.createDataFrame([(t, DAY0 + dt.timedelta(days=d), r) for t, d, r in rows],
                               "ticker string, date date, ret double")
    got = {(r["ticker"], (r["date"] - DAY0).days): r["sig"]
           for r in lagged_signals(df, {"sig": n}, consecutive_dates=consecutive).collect()}
    want = _expected_signal(rows, n, consecutive)
    assert set(got) == set(want)
    for k, v in want.items():
        assert (v is None and got[k] is None) or math.isclose(got[k], v, rel_tol=1e-12, abs_tol=1e-15)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=40))
def test_deciles_match_the_threshold_rule(spark, values):
    from factorframe.operators.deciles import assign_deciles

    df = spark.createDataFrame([(1, f"T{i}", float(v)) for i, v in enumerate(values)],
                               "date int, ticker string, mom double")
    got = {r["ticker"]: r["bin"] for r in assign_deciles(df, "mom").collect()}
    s = sorted(values)
    n = len(s)
    breaks = [s[((n - 1) * k + 5) // 10] for k in range(1, 11)]
    for i, v in enumerate(values):
        assert got[f"T{i}"] == next(k for k, b in enumerate(breaks) if b >= v)
