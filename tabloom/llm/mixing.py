"""Mix sources to target weights by Poisson replication.

Every document gets a number of copies drawn from a Poisson distribution whose
mean is its source's target repetition rate. The draw inverts the distribution
at a hash of the document, so it needs no shared state, gives the same result
whenever and wherever a task runs, and each source's volume meets its target in
expectation. The copies are then shuffled over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest mean that one draw inverts; larger rates are sums of several draws.
STEP = 8.0
#: Terms of the distribution kept: the rest has a probability below 2^-53 at a mean of STEP.
TERMS = 48


def smoothed_rates(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Repetition rate of each source when its target share is its size to the power ``exponent``.

    Size is the number of characters, and the mixture keeps the corpus's total.
    1 keeps the natural shares, 0 gives every source the same share. A null
    source is a source of its own. Returns ``source`` and ``rate``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("size"))
    sizes = sizes.withColumn("weight", F.when(F.col("size") > 0, F.pow("size", F.lit(float(exponent)))).otherwise(0.0))
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")
    return sizes.join(F.broadcast(total)).select("source", F.when(F.col("size") > 0, rate).otherwise(1.0).alias("rate"))


def unit_hash(*columns: Column) -> Column:
    """A hash of the columns as a number from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") * F.lit(2.0**-53)


def cumulative(mean: Column) -> Column:
    """The Poisson distribution's cumulative probabilities from 0 on, as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("all"))

    def step(done: Column, k: Column) -> Column:
        p = done["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(done["all"], F.array(F.element_at(done["all"], -1) + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, step, lambda done: done["all"])


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Every document as often as its source's rate asks, in random order.

    ``rates`` has ``source`` and ``rate``. A source that it lacks, or a rate
    that is null, negative or not a number, raises no error and leaves the
    source out. Returns the columns of ``docs`` and ``copy``, from 1; a column
    of that name is replaced. Rows equal in doc_id and text get equal numbers
    of copies.
    """
    columns = [F.col(c) for c in docs.columns if c != "copy"]
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / STEP)).cast("int")
    usable = rates.filter("rate > 0 and not isnan(rate)").select(
        F.col("source").alias("_source"), parts.alias("_parts"), cumulative(F.col("rate") / parts).alias("_upto")
    )
    key = F.xxhash64("doc_id", "text")

    def draw(total: Column, part: Column) -> Column:
        at = unit_hash(F.col("_key"), F.lit(seed), part)
        return total + F.size(F.filter(F.col("_upto"), lambda p: p <= at))

    # Whole rows travel as one column, so their names can't clash with those used here.
    rows = docs.select(F.struct(*columns).alias("_row"), F.col("source").alias("_of"), key.alias("_key"))
    joined = rows.join(usable, F.col("_of").eqNullSafe(F.col("_source")))
    count = F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0), draw)
    copies = joined.withColumn("_n", count).filter("_n > 0")
    copies = copies.select("_row", "_key", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("copy"))
    order = F.xxhash64("_key", F.lit(seed + 1), "copy")
    return copies.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").select("_row.*", "copy")
