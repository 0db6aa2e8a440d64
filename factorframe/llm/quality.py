"""Quality rules judged by document and by host, in SQL functions only.

Each document is measured on its whole text. BASE_RULES reject a document by
themselves. SOFT_RULES are weaker signs, which a document of a trusted host is
allowed to show. A host is trusted if far fewer of its documents fail any rule
than is usual, and none of its documents is kept if far fewer pass. Its failure
rate is shrunk towards the mean of all hosts by a beta prior fitted to them, so
a host of few documents is not judged by one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.llm.scratch import written

MIN_WORDS = 50

# Rules on the measures n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.
BASE_RULES = {
    "few_words": f"n_words < {MIN_WORDS}",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
SOFT_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "repeated_phrases": "3 * n_repeat_words > n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
}

# Soft rules that a document of a trusted host may fail.
TOLERATED = 1

# A host is trusted if its failure rate is below this share of the mean of all
# hosts, and rejected if its pass rate is below this share of theirs.
FAR_FEWER = 0.5

_SPACE = " \t\n\x0b\f\r"
_SPACES = r"[\x20\x09-\x0D]+"


def _sorted_windows(words: Column) -> tuple[Column, Column]:
    """Three-word windows by hash, and one more than the largest position.

    The lowest bits hold each window's position in their place, so equal
    windows are neighbours that can then be compared word by word.
    """
    count = F.size(words)
    width = F.pow(F.lit(2.0), F.length(F.bin(count.cast("long")))).cast("long")

    def packed(_: Column, k: Column) -> Column:
        return F.xxhash64(F.get(words, k), F.get(words, k + 1), F.get(words, k + 2)).bitwiseAND(-width).bitwiseOR(
            k.cast("long"))

    windows = F.sort_array(F.transform(F.slice(words, 1, F.greatest(count - 2, F.lit(0))), packed))
    return windows, width


def measured(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a struct column ``measures`` of counts over each whole text.

    n_words and word_chars (words and the characters in them), n_symbols,
    n_lines and n_dup_lines (lines with a word, and those equal to an earlier
    one), n_repeat_words (words in three-word windows that the text has twice
    or more). Null and empty texts count zero throughout.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    trimmed = F.trim(text, F.lit(_SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(_SPACE)) != "")
    own = documents.columns
    split = documents.select(
        *own, F.when(trimmed != "", F.split(trimmed, _SPACES)).otherwise(F.array().cast("array<string>")).alias("_words"),
        lines.alias("_lines"), F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("_symbols"))
    words = F.col("_words")
    windows, width = _sorted_windows(words)
    hashed = split.select(*own, "_words", "_lines", "_symbols", windows.alias("_windows"), width.alias("_width"))

    def place(window: Column) -> Column:
        return window.bitwiseAND(F.col("_width") - 1).cast("int")

    def same(window: Column, other: Column) -> Column:
        a, b = place(window), place(other)
        return F.coalesce((window.bitwiseAND(-F.col("_width")) == other.bitwiseAND(-F.col("_width"))) & (
            F.get(words, a) == F.get(words, b)) & (F.get(words, a + 1) == F.get(words, b + 1)) & (
            F.get(words, a + 2) == F.get(words, b + 2)), F.lit(False))

    all_windows = F.col("_windows")
    repeated = F.filter(all_windows, lambda window, k: same(window, F.get(all_windows, k - 1))
                        | same(window, F.get(all_windows, k + 1)))
    placed = hashed.select(*own, "_words", "_lines", "_symbols",
                           F.sort_array(F.transform(repeated, place)).alias("_places"))
    places = F.col("_places")
    covered = F.aggregate(
        F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3)))),
        F.lit(0), lambda total, own_words: total + own_words)
    # Exploding keeps the optimiser from repeating all this for every later use of a measure.
    return placed.select(*own, F.explode(F.array(F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words")))).alias("measures"))


def _failures(rules: dict[str, str]) -> Column:
    return sum((F.expr(rule).cast("int") for rule in rules.values()), F.lit(0))


def host_rates(judged: DataFrame) -> DataFrame:
    """Shrunk failure rate of each host from (host, failed) of its documents, and its verdict.

    ``allowed`` is how many soft rules its documents may fail, -1 if none is kept.

    The beta prior has the mean of all hosts' rates and a strength fitted to
    their variance by the method of moments. Documents without a host have
    no rate.
    """
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count("*").alias("documents"), F.sum(F.col("failed").cast("int")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    moments = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("variance"),
                        F.avg(1 / F.col("documents")).alias("noise"))
    # What varies beyond the chance of small hosts is real; the less, the stronger the prior.
    spread = F.greatest(F.col("variance") - F.col("mean") * (1 - F.col("mean")) * F.col("noise"), F.lit(1e-6))
    strength = F.greatest(F.col("mean") * (1 - F.col("mean")) / spread - 1, F.lit(1.0))
    prior = moments.select("mean", strength.alias("strength")).first()
    mean, strength = (prior["mean"] or 0.0, prior["strength"] or 1.0)
    shrunk = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    allowed = F.when(shrunk < FAR_FEWER * mean, TOLERATED).when(1 - shrunk < FAR_FEWER * (1 - mean), -1).otherwise(0)
    return hosts.select("host", "documents", "failures", shrunk.alias("rate"), allowed.alias("allowed"))


def _failing(rows: DataFrame, *columns: str) -> DataFrame:
    """The columns and measures of measured rows with what each row fails."""
    named = rows.select(*columns, "measures.*")
    return named.withColumn("base_failed", _failures(BASE_RULES) > 0).withColumn(
        "soft_failures", _failures(SOFT_RULES)).withColumn("failed", F.expr("base_failed or soft_failures > 0"))


def _kept() -> Column:
    return ~F.col("base_failed") & (F.col("soft_failures") <= F.coalesce("allowed", F.lit(0)))


def judge_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    host_column: str = "source") -> DataFrame:
    """Verdict on each document, one row per input row.

    Returns id_column, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, soft_failures, host_rate (null without a
    host) and kept. Repeated rows are judged, and count for their host, one
    by one; a null or empty text fails. Other columns are ignored.
    """
    texts = documents.select(F.col(id_column), F.col(host_column).alias("host"), F.col(text_column).alias("text"))
    judged = written(_failing(measured(texts), id_column, "host"), "quality")
    rates = host_rates(judged).select("host", F.col("rate").alias("host_rate"), "allowed")
    return judged.join(rates, "host", "left").select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "soft_failures", "host_rate", _kept().alias("kept"))


def keep_good_documents(documents: DataFrame, text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The rows of ``documents`` that judge_documents keeps, with all their columns.

    Texts are measured once. Until the rates of hosts are known, only rows
    that some host could vouch for are stored whole.
    """
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col(host_column).alias("host"),
                            F.col(text_column).alias("text"))
    hopeful = ~F.col("base_failed") & (F.col("soft_failures") <= TOLERATED)
    judged = written(_failing(measured(rows), "row", "host").withColumn("row", F.when(hopeful, F.col("row"))), "quality")
    rates = host_rates(judged.select("host", "failed")).select("host", "allowed")
    return judged.join(rates, "host", "left").where(_kept()).select("row.*")
