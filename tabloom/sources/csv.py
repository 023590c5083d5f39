"""CSV input: files with a header, headerless files named by position, and
exported CSV files delivered as a table of lines.

Every field is read as text (no schema inference): casting is the cleaning
step's job. An empty field, quoted or not, reads as NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.operators.distribution import settle


def read_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files as text columns.

    Without ``names`` the first line of each file is the header. With ``names``
    the files have no header and columns are named by position; a record with
    another number of fields is an error. Files without records give no rows.
    A quote inside a quoted field is written twice; a backslash is plain text.
    """
    opts = {"escape": '"', **(options or {})}
    if names is None:
        return spark.read.options(**opts).csv(path, header=True)
    df = spark.read.options(**opts).csv(path, header=False)
    if df.columns and len(df.columns) != len(names):
        raise ValueError(
            f"{len(names)} column names given but the files at {path} have "
            f"{len(df.columns)} fields per line"
        )
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    return spark.read.options(**opts, mode="FAILFAST").schema(schema).csv(path, header=False)


def write_csv(
    df: DataFrame, path: str, header: bool = False, options: Mapping[str, str] | None = None
) -> None:
    """Write a table as CSV files; NULL becomes an empty field.

    Values holding the separator or a quote are quoted, so reading the files
    back with :func:`read_csv` gives the same text.
    """
    df.write.options(**{"escape": '"', **(options or {})}).csv(path, header=header, mode="errorifexists")


# A comma with an even number of quotes after it.
OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _text_schema(width: int) -> str:
    return ", ".join(f"f{i} string" for i in range(width))


def read_csv_lines(
    lines: DataFrame,
    columns: Sequence[str],
    file_col: str = "file_id",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """Parse CSV files stored as a table of lines, each file by its own header.

    Line 1 of every file is its header. Every later line that is not blank is
    a record: fields split at commas outside double quotes, quotes removed,
    empty or ``""`` fields NULL, other text kept exactly. Fields are matched to
    header names by position (short records padded with NULL, extra fields
    ignored). Returns file id, line number and ``columns`` as text, NULL where
    a file's header lacks the name.

    Headers are reduced to one small row per file (the position of each wanted
    name) and joined to the records by file id; the join strategy is left to
    adaptive execution, which broadcasts the header side only when its
    measured size is small and splits a file that holds a large share of lines.
    """
    header_fields = F.split(F.col(line_col), OUTSIDE_QUOTES)
    # One small row per file, written once: the width and the positions below
    # both read it without scanning the lines again.
    headers = settle(
        lines.where(F.col(line_no_col) == 1).select(F.col(file_col), header_fields.alias("names"))
    )
    width_row = headers.agg(F.max(F.size("names")).alias("w")).first()
    width = int(width_row["w"] or 0)
    if width == 0:
        schema = T.StructType(
            [T.StructField(file_col, lines.schema[file_col].dataType),
             T.StructField(line_no_col, lines.schema[line_no_col].dataType)]
            + [T.StructField(c, T.StringType()) for c in columns]
        )
        return lines.sparkSession.createDataFrame([], schema)

    names = F.transform("names", lambda n: F.regexp_replace(n, r'^"(.*)"$', "$1"))
    positions = headers.select(
        F.col(file_col),
        *[F.array_position(names, c).cast("int").alias(f"pos_{i}") for i, c in enumerate(columns)],
    )
    records = lines.where(
        (F.col(line_no_col) > 1) & ~F.col(line_col).rlike(r"^\s*$")
    ).select(
        F.col(file_col),
        F.col(line_no_col),
        F.from_csv(F.col(line_col), _text_schema(width), {"escape": '"'}).alias("rec"),
    )
    fields = F.array(*[F.col("rec").getField(f"f{i}") for i in range(width)])
    joined = records.join(positions, on=file_col, how="inner")
    return joined.select(
        F.col(file_col),
        F.col(line_no_col),
        *[
            F.when(F.col(f"pos_{i}") > 0, F.element_at(fields, F.col(f"pos_{i}"))).alias(c)
            for i, c in enumerate(columns)
        ],
    )


def check_csv_lines(
    lines: DataFrame,
    columns: Sequence[str],
    file_col: str = "file_id",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """Where :func:`read_csv_lines` would pad or cut records, or miss one of ``columns``.

    Returns one row per file with a header: the file id, header_fields, records,
    blank_lines, short_records and long_records (fewer and more fields than the
    header) and missing_columns (those of ``columns``, in their order, that the
    header lacks).

    Lines are first counted per file and number of fields, so a file of any size
    reaches the comparison with its header as a few rows.
    """
    line = F.col(line_col)
    header = F.col(line_no_col) == 1
    blank = ~header & line.rlike(r"^\s*$")
    fields = F.regexp_count(F.regexp_replace(line, '"[^"]*"', ""), F.lit(",")) + 1
    counts = lines.groupBy(file_col, F.when(~blank, fields).alias("fields")).agg(
        F.max(F.when(header, line)).alias("header"), F.count_if(~header).alias("lines")
    )
    file = Window.partitionBy(file_col)
    compared = counts.withColumn("width", F.max(F.when(F.col("header").isNotNull(), F.col("fields"))).over(file))
    names = F.transform(F.split("header", OUTSIDE_QUOTES, -1), lambda n: F.regexp_replace(n, r'^"(.*)"$', "$1"))
    lines_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0))
    files = compared.filter("width is not null").groupBy(file_col).agg(
        F.max("width").alias("header_fields"),
        lines_if(F.col("fields").isNotNull()).alias("records"),
        lines_if(F.col("fields").isNull()).alias("blank_lines"),
        lines_if(F.col("fields") < F.col("width")).alias("short_records"),
        lines_if(F.col("fields") > F.col("width")).alias("long_records"),
        F.max("header").alias("header"),
    )
    return files.withColumn("missing_columns", F.array_except(F.array(*map(F.lit, columns)), names)).drop("header")
