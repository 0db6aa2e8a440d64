"""Cross-sectional operators: breadth gate, deciles, weights and books.

Each works per group of rows sharing a date (or any grouping column passed as
``by``). A group is one cross-section, a row per ticker, and grows with the
universe, so no step gathers one in a task: rows are dealt out by date and by
the size of the signal, into buckets whose order is that of the signals. Ranks
within buckets and counts of the buckets below give the exact decile
breakpoints. These are ten rows per date; joined back to the rows, they tell
each one's bin, and how many share it, without another sort or shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorframe.functions.columns import breakpoint_position

# A cross-section needs more than this many signals to be ranked into deciles.
MIN_BREADTH = 11
N_BINS = 10

# Deciles each built-in strategy buys and sells: (long bin, short bin).
STRATEGY_LEGS = {
    "momentum": (N_BINS - 1, 0),
    "reversal": (0, N_BINS - 1),
}


# Buckets per doubling of a signal's size, and the smallest and largest power of two told apart.
_STEPS, _SMALLEST, _LARGEST = 8, -24, 12


def signal_bucket(signal: str) -> Column:
    """A whole number that never falls as the signal grows, the same for equal signals.

    It depends on the value alone, so no pass over the data has to find
    ranges first. Signals of usual spread fill dozens of buckets evenly.
    """
    v = F.col(signal).cast("double")
    power = F.coalesce(F.log2(F.abs(v)), F.lit(_SMALLEST))
    size = F.floor((F.greatest(F.lit(_SMALLEST), F.least(power, F.lit(_LARGEST))) - _SMALLEST) * _STEPS)
    bucket = F.when(F.isnan(v), F.lit((_LARGEST - _SMALLEST) * _STEPS + 1)).otherwise(F.signum(v) * size)
    return F.coalesce(bucket.cast("int"), F.lit(0))


def _dealt_out(signals: DataFrame, signal: str, by: str) -> DataFrame:
    """Rows with a signal, partitioned by group and ``_bucket``."""
    rows = signals.where(F.col(signal).isNotNull() & F.col(by).isNotNull())
    return rows.withColumn("_bucket", signal_bucket(signal)).repartition(by, "_bucket")


def _one(rows: DataFrame) -> Column:
    """1 for every row, read from all columns.

    A branch that counts rows would otherwise need fewer columns than the one
    it is joined to, and Spark would compute and shuffle the rows again
    instead of reading the same shuffle.
    """
    return F.lit(1) + F.hash(*rows.columns).bitwiseAND(F.lit(0))


def cross_sections(rows: DataFrame, signal: str, by: str) -> DataFrame:
    """Per group: its size ``_n``, and by decile ``_points`` (exact breakpoints) and ``_sizes`` (rows).

    ``rows`` come from ``_dealt_out``. Breakpoint k (1-10) of n sorted values
    is the one at position floor(((n - 1) k + 5) / 10).
    """
    buckets = rows.groupBy(by, "_bucket").agg(F.sum(_one(rows)).alias("_in"))
    up_to = Window.partitionBy(by).orderBy("_bucket")
    whole = up_to.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    points = buckets.withColumns({"_below": F.sum("_in").over(up_to) - F.col("_in"), "_n": F.sum("_in").over(whole)})
    points = points.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(N_BINS)))).withColumn(
        "_place", breakpoint_position("_k", "_n") - F.col("_below")).where(
        (F.col("_place") >= 0) & (F.col("_place") < F.col("_in")))

    in_bucket = Window.partitionBy(by, "_bucket").orderBy(signal)
    placed = rows.withColumns({"_place": (F.row_number().over(in_bucket) - _one(rows)).cast("long"),
                               "_through": F.count(F.lit(1)).over(in_bucket)})
    # Ten rows per group, of which there are as many as dates.
    found = placed.join(F.broadcast(points), [by, "_bucket", "_place"]).select(
        by, "_n", F.struct("_k", F.col(signal).alias("value"), (F.col("_below") + F.col("_through")).alias("through")).alias("_point"))
    deciles = found.groupBy(by).agg(F.first("_n").alias("_n"), F.array_sort(F.collect_list("_point")).alias("_deciles"))
    through = [F.col("_deciles")[k]["through"] for k in range(N_BINS)]
    return deciles.select(
        by, "_n", F.col("_deciles")["value"].alias("_points"),
        F.array(through[0], *(b - a for a, b in zip(through, through[1:]))).alias("_sizes"))


def _with_deciles(signals: DataFrame, signal: str, by: str, min_count: int) -> DataFrame:
    """Rows with their ``bin`` and their group's ``_sizes``; groups of fewer than ``min_count`` are left out."""
    rows = _dealt_out(signals, signal, by)
    sections = cross_sections(rows, signal, by).where(F.col("_n") >= min_count)
    # The first breakpoint at or above the value: as many are below it as its bin's number.
    below = [(F.col("_points")[k] < F.col(signal)).cast("int") for k in range(N_BINS - 1)]
    joined = rows.join(F.broadcast(sections), by)
    return joined.withColumn("bin", reduce(Column.__add__, below)).select(*signals.columns, "bin", "_sizes")


def _group_counts(rows: DataFrame, keys: list[str], **counted: Column) -> DataFrame:
    """Sums of ``counted`` conditions by key: a few rows per date."""
    return F.broadcast(rows.groupBy(*keys).agg(*[
        F.sum(F.when(condition, _one(rows)).otherwise(0)).alias(name) for name, condition in counted.items()]))


def breadth_gate(signals: DataFrame, signal: str, by: str = "date",
                 min_count: int = MIN_BREADTH) -> DataFrame:
    """Rows with a signal, on groups with at least ``min_count`` of them."""
    rows = _dealt_out(signals, signal, by)
    broad = _group_counts(rows, [by], _n=F.lit(True)).where(F.col("_n") >= min_count)
    return rows.join(broad, by).select(*signals.columns)


def assign_deciles(signals: DataFrame, signal: str, by: str = "date",
                   min_count: int = 1) -> DataFrame:
    """Add ``bin`` (0-9): the first of the group's ten nearest-rank breakpoints at or above the signal.

    Equal signals share the lowest bin, and a bin may be empty. Rows with a
    null ``by`` or signal are dropped. ``min_count`` > 1 applies the breadth
    gate in the same pass.
    """
    return _with_deciles(signals, signal, by, min_count).drop("_sizes")


def equal_weights(binned: DataFrame, by: str = "date") -> DataFrame:
    """Add ``weight`` = 1 / (rows with the same ``by`` and bin)."""
    sizes = _group_counts(binned, [by, "bin"], _n=F.lit(True))
    return binned.join(sizes, [by, "bin"]).select(*binned.columns, (F.lit(1.0) / F.col("_n")).alias("weight"))


def _bin(number) -> Column:
    return number if isinstance(number, Column) else F.lit(int(number))


def long_short(weighted: DataFrame, long_bin, short_bin, by: str = "date",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Signed book: long ``long_bin`` at +weight, short ``short_bin`` at -weight.

    The bins are integers or columns (so stacked strategies can each have
    their own legs). A group lacking either leg has no rows. Output: ``by``,
    ticker, weight, then the ``keep`` columns.
    """
    is_long, is_short = F.col("bin") == _bin(long_bin), F.col("bin") == _bin(short_bin)
    both = _group_counts(weighted, [by], _long=is_long, _short=is_short).where("_long > 0 and _short > 0")
    sign = F.when(is_long, F.lit(1.0)).otherwise(F.lit(-1.0))
    return weighted.where(is_long | is_short).join(both, by).select(
        by, "ticker", (sign * F.col("weight")).alias("weight"), *keep)


def long_short_deciles(signals: DataFrame, signal: str, long_bin, short_bin, by: str = "date",
                       min_count: int = MIN_BREADTH, keep: tuple[str, ...] = ()) -> DataFrame:
    """The book of ``long_short`` straight from signals: gate, deciles, weights and legs in one pass."""
    rows = _with_deciles(signals, signal, by, min_count)
    is_long, is_short = F.col("bin") == _bin(long_bin), F.col("bin") == _bin(short_bin)
    both = (F.get("_sizes", _bin(long_bin)) > 0) & (F.get("_sizes", _bin(short_bin)) > 0)
    weight = F.when(is_long, F.lit(1.0)).otherwise(F.lit(-1.0)) / F.get("_sizes", F.col("bin"))
    return rows.where((is_long | is_short) & both).select(by, "ticker", weight.alias("weight"), *keep)


# Weighting schemes of decile portfolios.
WEIGHTINGS = ("equal",)


def decile_portfolios(signals: DataFrame, signal: str, by: str = "date",
                      min_count: int = 1, weighting: str = "equal") -> DataFrame:
    """All ten decile portfolios: the rows with their bin and weight.

    Only equal weighting exists; any other name raises ValueError.
    """
    if weighting not in WEIGHTINGS:
        raise ValueError(f"unknown weighting {weighting!r}; expected one of {WEIGHTINGS}")
    rows = _with_deciles(signals.where(F.col("ticker").isNotNull()), signal, by, min_count)
    return rows.withColumn("weight", F.lit(1.0) / F.get("_sizes", F.col("bin"))).drop("_sizes")


def select_bin(portfolios: DataFrame, i: int, signal: str, by: str = "date") -> DataFrame:
    """One decile portfolio, projected to by, ticker, signal, bin."""
    if not 0 <= int(i) < N_BINS:
        raise ValueError(f"bin must lie in 0..{N_BINS - 1}, got {i}")
    return portfolios.where(F.col("bin") == int(i)).select(by, "ticker", signal, "bin")


def decile_breakpoints(signals: DataFrame, signal: str, by: str = "date") -> DataFrame:
    """Ten exact nearest-rank breakpoints per group: by, k, breakpoint.

    Breakpoint k (1-10) of a group of n values sorted into s[0..n-1] is
    s[floor(((n - 1) * k + 5) / 10)].
    """
    sections = cross_sections(_dealt_out(signals, signal, by), signal, by)
    points = sections.select(by, F.posexplode("_points").alias("k", "breakpoint"))
    return points.select(by, (F.col("k") + 1).alias("k"), F.col("breakpoint").cast("double").alias("breakpoint"))


# Quantile grid of the approximate breakpoints: percentages 1/GRID ... 1.
APPROX_GRID = 1000
# Relative rank error of the quantile sketch (1 / accuracy).
APPROX_ACCURACY = 10_000


def approx_decile_breakpoints(signals: DataFrame, signal: str, by: str = "date") -> DataFrame:
    """Approximate nearest-rank breakpoints from a mergeable quantile sketch.

    One ``percentile_approx`` sketch per group is built with partial
    aggregation, so the group's values are never sorted or gathered in one
    place. The sketch is read at a grid of 1000 percentages; breakpoint k
    takes the grid point whose sketch rank covers the exact position
    floor(((n - 1) * k + 5) / 10). For groups of up to 1000 values the result
    is exact; above that the position error is at most 0.001 n from the grid
    plus 0.0001 n from the sketch plus one, within 0.01 n for every n.
    Breakpoints never decrease in k.
    """
    rows = signals.where(F.col(signal).isNotNull() & F.col(by).isNotNull())
    grid = [i / APPROX_GRID for i in range(1, APPROX_GRID + 1)]
    sketch = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(F.col(signal).cast("double"), grid, APPROX_ACCURACY).alias("_q"),
    )
    ks = sketch.select(by, "_n", "_q", F.explode(F.sequence(F.lit(1), F.lit(N_BINS))).alias("k"))
    pos = breakpoint_position("k", "_n")
    # Largest grid index g with g / GRID <= (pos + 1) / n; Spark's sketch
    # returns sorted position ceil(g * n / GRID) - 1 for percentage g / GRID.
    g = F.floor((pos + 1) * F.lit(APPROX_GRID) / F.col("_n")).cast("int")
    g = F.least(F.greatest(g, F.lit(1)), F.lit(APPROX_GRID))
    return ks.select(by, F.col("k").cast("int").alias("k"),
                     F.element_at("_q", g).alias("breakpoint"))


def latest_portfolio(book: DataFrame, by: str = "date") -> DataFrame:
    """Rows of the book on its latest date; empty when the book is empty.

    The latest date is one scalar from a partial aggregate; the semi join
    against that single row is a broadcast of one row.
    """
    # The aggregate reads every column of the book, as the rows branch does,
    # so both branches share one upstream plan and Spark reuses its exchange
    # instead of computing the book twice.
    ordered = F.struct(by, *[c for c in book.columns if c != by])
    last = book.agg(F.max(ordered).alias("_last")).select(F.col("_last")[by].alias(by))
    return book.join(F.broadcast(last), by, "left_semi")


def concat_portfolios(*books: DataFrame) -> DataFrame:
    """UNION ALL of books matched by column name; every row kept."""
    if not books:
        raise ValueError("concat_portfolios needs at least one book")
    return reduce(lambda a, b: a.unionByName(b), books)
