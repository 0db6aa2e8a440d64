"""factorframe: equity factor research on Spark.

Load landed asset lists and price bars into stored Parquet tables, compute
returns and lagged momentum and reversal signals, rank each date's tickers
into deciles, form equal-weighted long/short books and turn them into
per-period and cumulative returns. Every step is a DataFrame transform that
Spark plans and runs distributed.
"""

__version__ = "0.1.0"
