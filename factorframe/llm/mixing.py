"""Mix sources by temperature, in DataFrame functions only.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are) and normalised to a weight. The exponent
is bisected for the flattest mix that repeats no source more often than
``max_epochs``, or for the mix with a given entropy.

Weights are realised as epochs. One epoch of a source is a permutation of
its documents: they are dealt into BLOCKS blocks by hash, and stand in the
order of their hash within a block. The last epoch stops where the source's
budget ends; only the block where that happens is summed document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorframe.llm.scratch import written

BLOCKS = 4096
MAX_EPOCHS = 2.0

# Tokens are estimated from the UTF-8 bytes of texts, which holds for scripts with and without spaces:
# a token is about four Latin letters or one to two Chinese characters.
BYTES_PER_TOKEN = 4

# Each pass over the source totals halves the range of exponents this many times.
HALVINGS = 5
PASSES = 5

_PLACES = 2**40


def _place(id_column: str) -> Column:
    """Where a document stands in its source's permutation, from 0 to _PLACES."""
    return F.pmod(F.xxhash64(F.col(id_column), F.lit("mix")), F.lit(_PLACES))


def mixing_exponent(shares: DataFrame, *, max_epochs: float = MAX_EPOCHS, entropy: float | None = None,
                    budget_tokens: float | None = None) -> float:
    """Bisect the exponent for shares (share, tokens) of non-empty sources.

    With ``entropy`` (in nats), the mix whose weights have it; otherwise the
    flattest mix in which no source is read more than ``max_epochs`` times. A
    target out of reach gives the nearest end, 0 or 1.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * k / 2**HALVINGS for k in range(2**HALVINGS + 1)]
        sums = []
        for exponent in tried:
            weight = F.pow("share", F.lit(exponent))
            repeats = F.pow("share", F.lit(exponent - 1.0))
            if entropy is not None:
                sums.append(F.log(F.sum(weight)) - F.sum(weight * F.log(weight)) / F.sum(weight) <= entropy)
            elif budget_tokens is not None:
                sums.append(budget_tokens * F.max(repeats) / (F.sum(weight) * F.sum("tokens")) <= max_epochs)
            else:
                sums.append(F.max(repeats) / F.min(repeats) <= max_epochs)
        met = shares.agg(*(test.alias(f"t{k}") for k, test in enumerate(sums))).first()
        first = next((k for k, ok in enumerate(met) if ok), len(tried) - 1)
        low, high = tried[max(first - 1, 0)], tried[first]
    return high


def source_plan(sized: DataFrame, *, max_epochs: float = MAX_EPOCHS, entropy: float | None = None,
                budget_tokens: float | None = None) -> DataFrame:
    """Weight, epochs and end of the last epoch of each source.

    ``sized`` has one row per document: source, place, tokens. Returns source,
    tokens, weight, epochs (whole and part) and last_place, the place up to
    which documents are in the last, partial epoch. Sources without any text
    get weight 0 and one epoch.
    """
    block = F.floor(F.col("place") / (_PLACES // BLOCKS))
    blocks = written(sized.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("tokens")), "blocks")
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    everything = totals.agg(F.sum("tokens"), F.max("tokens")).first()
    total, largest = float(everything[0] or 1), float(everything[1] or 1)
    shares = totals.where("tokens > 0").withColumn("share", F.col("tokens") / total)
    exponent = mixing_exponent(shares, max_epochs=max_epochs, entropy=entropy, budget_tokens=budget_tokens)
    weights = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    budget = budget_tokens or weights * total * (largest / total) ** (1 - exponent)
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / total, F.lit(exponent)) / weights).otherwise(0.0)
    epochs = F.when(F.col("tokens") > 0, F.round(F.col("weight") * budget / F.col("tokens"), 9)).otherwise(1.0)
    plan = totals.withColumn("weight", weight).withColumn("epochs", epochs)

    running = Window.partitionBy("source").orderBy("block")
    wanted = (F.col("epochs") - F.floor("epochs")) * F.col("total")
    cut = blocks.withColumn("through", F.sum("tokens").over(running)).join(
        plan.select(F.col("source").alias("of"), "epochs", F.col("tokens").alias("total")),
        F.col("source").eqNullSafe(F.col("of"))).withColumn("room", wanted - (F.col("through") - F.col("tokens"))).where(
        (F.col("room") > 0) & (F.col("room") <= F.col("tokens"))).select("of", F.col("block").alias("cut_block"), "room")
    inside = sized.join(cut, F.col("source").eqNullSafe(F.col("of")) & (block == F.col("cut_block"))).withColumn(
        "so_far", F.sum("tokens").over(Window.partitionBy("source").orderBy("place")))
    # The last document is the one with which the budget is met.
    ends = inside.where(F.col("so_far") - F.col("tokens") < F.col("room")).groupBy("of").agg(
        F.max("place").alias("last_place"))
    return plan.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "tokens", "weight", "epochs", F.coalesce("last_place", F.lit(-1)).alias("last_place"))


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", *, max_epochs: float = MAX_EPOCHS, entropy: float | None = None,
                budget_tokens: float | None = None) -> DataFrame:
    """Repeat (or leave out) documents so that sources stand in the wanted proportion.

    Without ``budget_tokens`` every document is in the mix at least once. Adds
    the columns mix_epoch (from 1) and mix_position; sorted by the latter,
    the sources are evenly interleaved; columns of these names that a mix
    already has are replaced, so it can be mixed again. A null source is a source of its own,
    null and empty texts have no tokens, and repeated rows count one by one.
    """
    tokens = F.ceil(F.octet_length(F.coalesce(F.col(text_column), F.lit(""))) / BYTES_PER_TOKEN)
    sized = written(documents.select(F.col(source_column).alias("source"), _place(id_column).alias("place"),
                                     tokens.cast("long").alias("tokens")), "sizes")
    plan = written(source_plan(sized, max_epochs=max_epochs, entropy=entropy, budget_tokens=budget_tokens), "plan")
    plan = plan.select(F.col("source").alias("_source"), F.col("epochs").alias("_epochs"),
                       F.col("last_place").alias("_last_place"))
    place = _place(id_column)
    copies = (F.floor("_epochs") + (place <= F.col("_last_place")).cast("long")).cast("int")
    epochs = F.when(copies > 0, F.sequence(F.lit(1), copies))
    position = (F.col("mix_epoch") - 1 + place / _PLACES) / F.greatest(F.col("_epochs"), F.lit(1e-9))
    documents = documents.drop("mix_epoch", "mix_position")
    return documents.join(plan, F.col(source_column).eqNullSafe(F.col("_source"))).select(
        *documents.columns, "_epochs", F.explode(epochs).alias("mix_epoch")).withColumn(
        "mix_position", position).drop("_epochs")
