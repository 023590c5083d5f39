"""Data-quality and pre-training checks, each a single aggregation pass.

Every profile is computed with one global aggregate over the table (partial
aggregation per task, one tiny row per task shuffled), then turned from one
wide row into one row per column. Approximate statistics use mergeable
sketches (HyperLogLog++ and quantile summaries), so their cost does not grow
with the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.casts import is_infinite, lenient_boolean, lenient_double


def _rows(df: DataFrame, structs: list[Column]) -> DataFrame:
    """One aggregate row of structs -> one output row per struct."""
    names = [f"s{i}" for i in range(len(structs))]
    wide = df.agg(*[s.alias(n) for s, n in zip(structs, names)])
    return wide.select(F.inline(F.array(*[F.col(n) for n in names])))


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def column_profile(
    df: DataFrame,
    numeric: Sequence[str] = (),
    boolean: Sequence[str] = (),
    categorical: Sequence[str] = (),
    untouched: Sequence[str] = (),
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Missing, unparsable, NaN and replaced cells per raw text column.

    numeric columns: NULL, non-NULL cells the lenient double cast rejects, NaN
    after the cast, and cells cleaning replaces (NULL, unparsable or NaN).
    boolean columns: NULL, text the lenient boolean cast rejects, and every
    cell that is not a true form (cleaning writes 0.0 for all of them).
    categorical columns: NULL cells, all replaced by ``'unknown'``.
    untouched columns (labels): NULL cells only; nothing is replaced.
    Columns: column_name, null_rows, unparsable_rows, nan_rows, replaced_rows.
    """
    def entry(name: str, null: Column, unparsable: Column, nan: Column, replaced: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            null.alias("null_rows"),
            unparsable.alias("unparsable_rows"),
            nan.alias("nan_rows"),
            replaced.alias("replaced_rows"),
        )

    structs: dict[str, Column] = {}
    for c in numeric:
        raw, cast = F.col(c), lenient_double(c)
        structs[c] = entry(
            c,
            F.count_if(raw.isNull()),
            F.count_if(raw.isNotNull() & cast.isNull()),
            F.count_if(F.isnan(cast)),
            F.count_if(cast.isNull() | F.isnan(cast)),
        )
    for c in boolean:
        raw, cast = F.col(c), lenient_boolean(c)
        structs[c] = entry(
            c,
            F.count_if(raw.isNull()),
            F.count_if(raw.isNotNull() & cast.isNull()),
            _zero(),
            F.count_if(~F.coalesce(cast, F.lit(False))),
        )
    for c in categorical:
        null = F.count_if(F.col(c).isNull())
        structs[c] = entry(c, null, _zero(), _zero(), F.count_if(F.col(c).isNull()))
    for c in untouched:
        structs[c] = entry(c, F.count_if(F.col(c).isNull()), _zero(), _zero(), _zero())
    names = list(order) if order is not None else list(structs)
    return _rows(df, [structs[c] for c in names])


def infinite_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Infinite cells and value range per numeric column.

    Columns: column_name, infinite_rows, min_value, max_value (infinities included).
    """
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(is_infinite(c)).alias("infinite_rows"),
            F.min(c).alias("min_value"),
            F.max(c).alias("max_value"),
        )
        for c in cols
    ]
    return _rows(df, structs)


def approx_distinct(df: DataFrame, cols: Sequence[str], lg_k: int = 12) -> DataFrame:
    """HyperLogLog sketch estimate of distinct non-NULL values per column.

    Columns: column_name, approx_distinct (double). Sketches
    have ``2 ** lg_k`` buckets; with 12 the standard error is about 1.6%, and small
    counts are exact.
    """
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("double").alias("approx_distinct"),
        )
        for c in cols
    ]
    return _rows(df, structs)


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per numeric column from mergeable summaries.

    The rank of each returned value is within ``rows / accuracy`` of the exact
    rank. Columns: column_name, q, value.
    """
    probs = [float(p) for p in probabilities]
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.percentile_approx(c, probs, accuracy).alias("values"),
        )
        for c in cols
    ]
    qs = F.array(*[F.lit(p) for p in probs])
    return _rows(df, structs).select(
        "column_name",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))),
    )


def boolean_audit(df: DataFrame, col: str) -> DataFrame:
    """How each distinct raw text of a flag is read and encoded.

    Columns: raw_value, as_boolean, is_active_num-style indicator ``num``, rows.
    """
    counts = df.groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    as_bool = lenient_boolean("raw_value")
    return counts.select(
        "raw_value",
        as_bool.alias("as_boolean"),
        F.when(as_bool, F.lit(1.0)).otherwise(F.lit(0.0)).alias("num"),
        "rows",
    )


def spelling_variants(df: DataFrame, col: str) -> DataFrame:
    """Values of a text column grouped by their case- and space-insensitive form.

    One row per distinct raw value (NULL as one row): raw_value, normalized
    (lower-cased, trimmed), canonical_value (the most frequent raw spelling of
    that normalized form, ties by ascending value), rows, is_canonical.
    Counting is one partial aggregation; the ranking runs on the counts only.
    """
    counts = df.groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    normalized = F.lower(F.trim(F.col("raw_value")))
    ranked = Window.partitionBy("normalized").orderBy(F.desc("rows"), F.asc("raw_value"))
    out = counts.withColumn("normalized", normalized).withColumn(
        "canonical_value", F.first("raw_value").over(ranked)
    )
    return out.select(
        "raw_value",
        "normalized",
        "canonical_value",
        "rows",
        F.coalesce(F.col("raw_value") == F.col("canonical_value"), F.lit(True)).alias("is_canonical"),
    )
