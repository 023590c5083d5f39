"""Builders of DuckDB SQL text that state what the cleaning rules compute.

The SQL constants beside the jobs are independent statements of the same
results in another engine; tests run them with DuckDB over the same Parquet
tables and compare. These helpers spell out the lenient casts in DuckDB terms.
"""

from __future__ import annotations

from collections.abc import Sequence

# White space removed around text before a lenient cast.
_SPACE = "' \t\n\r\x0b\x0c'"

# A decimal number with optional sign, exponent and trailing d/f type suffix.
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?"


def lenient_double(col: str) -> str:
    """Text to DOUBLE, NULL for text that is not a number."""
    t = f"trim({col}, {_SPACE})"
    return (
        "(CASE"
        f" WHEN regexp_full_match({t}, '{_NUMBER}')"
        f" THEN TRY_CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE)"
        f" WHEN lower({t}) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)"
        f" WHEN lower({t}) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)"
        f" WHEN lower({t}) = 'nan' OR {t} IN ('+NaN', '-NaN') THEN CAST('nan' AS DOUBLE)"
        " END)"
    )


def lenient_boolean(col: str) -> str:
    """Text to BOOLEAN by the trimmed, case-insensitive true and false forms."""
    t = f"lower(trim({col}, {_SPACE}))"
    return (
        f"(CASE WHEN {t} IN ('t', 'true', 'y', 'yes', '1') THEN true"
        f" WHEN {t} IN ('f', 'false', 'n', 'no', '0') THEN false END)"
    )


def impute_double(expr: str) -> str:
    """NULL and NaN become 0.0."""
    return f"(CASE WHEN {expr} IS NULL OR isnan({expr}) THEN 0.0 ELSE {expr} END)"


def cleaned_select(
    key: str | None,
    label: str,
    categorical: Sequence[str],
    numeric: Sequence[str],
    boolean: Sequence[str],
    label_first: bool,
    source: str,
) -> str:
    """SELECT that cleans ``source``: numerics cast and imputed, booleans as 0/1,
    categories with 'unknown' for NULL, label copied."""
    cats = [f"coalesce({c}, 'unknown') AS {c}" for c in categorical]
    nums = [f"{impute_double(lenient_double(c))} AS {c}" for c in numeric]
    flags = [
        f"(CASE WHEN {lenient_boolean(c)} THEN 1.0 ELSE 0.0 END)::DOUBLE AS {c}_num" for c in boolean
    ]
    body = [label] + cats + nums + flags if label_first else cats + nums + flags + [label]
    cols = ([key] if key else []) + body
    return "SELECT " + ", ".join(cols) + f" FROM {source}"


def stacked(columns: Sequence[str], source: str, value_cast: str = "") -> str:
    """One (column_name, value) row per cell of ``columns``."""
    parts = [
        f"SELECT '{c}' AS column_name, {c}{value_cast} AS value FROM {source}" for c in columns
    ]
    return " UNION ALL ".join(parts)


def vocabulary(columns: Sequence[str], source: str) -> str:
    """Rows and frequency-ordered index of every value per column."""
    return (
        f"WITH s AS ({stacked(columns, source)}), "
        "c AS (SELECT column_name, value, count(*) AS rows FROM s "
        "WHERE value IS NOT NULL GROUP BY column_name, value) "
        "SELECT column_name, value, rows, CAST(row_number() OVER "
        "(PARTITION BY column_name ORDER BY rows DESC, value ASC) - 1 AS INTEGER) AS idx FROM c"
    )


def label_index(label: str, source: str) -> str:
    """Counts, shares and indices of a label column, NULL as index k."""
    return (
        f"WITH c AS (SELECT {label} AS label_value, count(*) AS rows FROM {source} GROUP BY 1) "
        "SELECT label_value, rows, CAST(rows AS DOUBLE) / sum(rows) OVER () AS share, "
        "CAST(CASE WHEN label_value IS NULL THEN count(label_value) OVER () "
        "ELSE row_number() OVER (PARTITION BY label_value IS NULL "
        "ORDER BY rows DESC, label_value ASC) - 1 END AS INTEGER) AS idx FROM c"
    )


def feature_vectors(
    key: str,
    label: str,
    categorical: Sequence[str],
    numeric_features: Sequence[str],
    cleaned: str,
) -> str:
    """Feature array (category indices then numerics) and label index per row."""
    joins = []
    slots = []
    for i, c in enumerate(categorical):
        joins.append(
            f"LEFT JOIN v AS v{i} ON v{i}.column_name = '{c}' AND v{i}.value = x.{c}"
        )
        slots.append(
            f"CAST(coalesce(v{i}.idx, (SELECT count(*) FROM v WHERE column_name = '{c}')) AS DOUBLE)"
        )
    slots += [f"x.{c}" for c in numeric_features]
    return (
        f"WITH x AS ({cleaned}), v AS ({vocabulary(categorical, 'x')}), "
        f"l AS ({label_index(label, 'x')}) "
        f"SELECT x.{key}, CAST(coalesce(l.idx, (SELECT count(*) FROM l WHERE label_value IS NOT NULL)) "
        "AS DOUBLE) AS label_idx, "
        f"[{', '.join(slots)}]::DOUBLE[] AS features FROM x "
        + " ".join(joins)
        + f" LEFT JOIN l ON l.label_value = x.{label}"
    )


def column_profile(
    numeric: Sequence[str],
    boolean: Sequence[str],
    categorical: Sequence[str],
    untouched: Sequence[str],
    order: Sequence[str],
    source: str,
) -> str:
    """Missing, unparsable, NaN and replaced cells per raw column."""
    parts = {}
    for c in numeric:
        d = lenient_double(c)
        parts[c] = (
            f"SELECT '{c}' AS column_name, count(*) FILTER ({c} IS NULL) AS null_rows, "
            f"count(*) FILTER ({c} IS NOT NULL AND {d} IS NULL) AS unparsable_rows, "
            f"count(*) FILTER (isnan({d})) AS nan_rows, "
            f"count(*) FILTER ({d} IS NULL OR isnan({d})) AS replaced_rows FROM {source}"
        )
    for c in boolean:
        b = lenient_boolean(c)
        parts[c] = (
            f"SELECT '{c}' AS column_name, count(*) FILTER ({c} IS NULL) AS null_rows, "
            f"count(*) FILTER ({c} IS NOT NULL AND {b} IS NULL) AS unparsable_rows, "
            "CAST(0 AS BIGINT) AS nan_rows, "
            f"count(*) FILTER (NOT coalesce({b}, false)) AS replaced_rows FROM {source}"
        )
    for c in categorical:
        parts[c] = (
            f"SELECT '{c}' AS column_name, count(*) FILTER ({c} IS NULL) AS null_rows, "
            "CAST(0 AS BIGINT) AS unparsable_rows, CAST(0 AS BIGINT) AS nan_rows, "
            f"count(*) FILTER ({c} IS NULL) AS replaced_rows FROM {source}"
        )
    for c in untouched:
        parts[c] = (
            f"SELECT '{c}' AS column_name, count(*) FILTER ({c} IS NULL) AS null_rows, "
            "CAST(0 AS BIGINT) AS unparsable_rows, CAST(0 AS BIGINT) AS nan_rows, "
            f"CAST(0 AS BIGINT) AS replaced_rows FROM {source}"
        )
    return " UNION ALL ".join(parts[c] for c in order)


def csv_fields(line: str) -> str:
    """List of the raw fields of a CSV line (commas inside double quotes kept)."""
    return f"regexp_extract_all({line} || ',', '(\"[^\"]*\"|[^,\"]*),', 1)"


def csv_value(fields: str, pos: str) -> str:
    """Field ``pos`` (1-based) unquoted, NULL when empty, absent or pos is 0/NULL."""
    raw = f"{fields}[{pos}]"
    unq = f"regexp_replace({raw}, '^\"(.*)\"$', '\\1')"
    return (
        f"(CASE WHEN coalesce({pos}, 0) > 0 AND {pos} <= len({fields}) "
        f"THEN nullif({unq}, '') END)"
    )
