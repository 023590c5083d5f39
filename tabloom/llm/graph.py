"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has two id columns, in any order and with repeats. Returns ``id``
    and ``component_id``; ids without a link to another id are not listed.

    In each round every id points its larger neighbours, and then its smaller
    ones, to the smallest id it knows, which turns every component into a star
    in a logarithmic number of rounds. Each round is written and read again, so
    a lost executor never repeats earlier rounds.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    arcs = stored(links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while True:
        state = arcs.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            return arcs.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
                arcs.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
            )
        before = state
        both = arcs.unionByName(arcs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        arcs = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = arcs.groupBy("u").agg(F.min("v").alias("low"))
        joined = arcs.join(low, "u")
        down = joined.filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        arcs = stored(down.unionByName(low.withColumnRenamed("low", "v")).distinct(), "links")
