"""Data-quality audits of raw and parsed access logs.

Each audit is a single aggregation pass (or a filter) over its input, so the
regular expressions run once per line however many counters are reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglex.functions.logfields import LENIENT_FIELDS, has_status
from loglex.operators.parse import CLEAN_FIELDS, parse_lenient

CLEANING_STAGES = ("parsed", "status_dropped", "size_filled")


def _rows(structs: list[Column]) -> Column:
    """Turn a list of same-shaped structs into rows (one-row input expected)."""
    return F.inline(F.array(*structs))


def null_line_count(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """One row ``null_lines``: raw rows whose line is null (blank lines are not)."""
    return lines.agg(F.count_if(F.col(line_col).isNull()).alias("null_lines"))


def incomplete_rows(parsed: DataFrame, fields: Sequence[str] = LENIENT_FIELDS, empty_as_null: bool = False) -> DataFrame:
    """Parsed rows with a null in any of ``fields`` (``''`` too when ``empty_as_null``)."""
    def missing(c: str) -> Column:
        col = F.col(c)
        if empty_as_null and dict(parsed.dtypes)[c] == "string":
            return col.isNull() | (col == "")
        return col.isNull()

    cond = missing(fields[0])
    for c in fields[1:]:
        cond = cond | missing(c)
    return parsed.where(cond)


def rejected_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Non-null lines without a three-digit status token, with the fields that can be salvaged.

    The cheap token test runs before the field searches, so only rejected
    lines are parsed.
    """
    v = F.col(line_col)
    return parse_lenient(lines.where(v.isNotNull() & ~has_status(v)), line_col, keep_line=True)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Nulls per column in one pass: rows ``(column, nulls)``."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    return wide.select(
        _rows([F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(columns)])
    )


def cleaning_null_profile(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Nulls per field after parsing, after dropping rows without status and after filling sizes.

    Rows ``(stage, column, nulls)`` for the stages ``parsed``,
    ``status_dropped`` and ``size_filled`` and the seven lenient fields, all
    21 present. The three stages are counted in the same pass over the lines:
    a row survives the drop when its status is present, and after the fill
    only a surviving row's non-size fields can still be null.
    """
    parsed = parse_lenient(lines, line_col)
    kept = F.col("status").isNotNull()
    aggs, structs = [], []
    for i, c in enumerate(LENIENT_FIELDS):
        isnull = F.col(c).isNull()
        by_stage = {
            "parsed": F.count_if(isnull),
            "status_dropped": F.count_if(kept & isnull),
            "size_filled": F.lit(0).cast("bigint") if c == "content_size" else F.count_if(kept & isnull),
        }
        for j, stage in enumerate(CLEANING_STAGES):
            name = f"s{j}_{i}"
            aggs.append(by_stage[stage].alias(name))
            structs.append((j, i, F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column"), F.col(name).alias("nulls"))))
    structs.sort(key=lambda t: (t[0], t[1]))
    return parsed.agg(*aggs).select(_rows([s for _, _, s in structs]))


def blank_field_profile(parsed: DataFrame, fields: Sequence[str] = LENIENT_FIELDS) -> DataFrame:
    """Per field, rows where it is null or ``''``: rows ``(column, missing)``.

    Failed text extractions give ``''``, which a null count misses; white
    space alone is not empty.
    """
    types = dict(parsed.dtypes)

    def missing(c: str) -> Column:
        col = F.col(c)
        return col.isNull() | (col == "") if types[c] == "string" else col.isNull()

    wide = parsed.agg(*[F.count_if(missing(c)).alias(f"m{i}") for i, c in enumerate(fields)])
    return wide.select(
        _rows([F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(fields)])
    )


def cleaning_table_shape(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Row and column counts of the raw, parsed and clean log in one pass.

    Rows ``(stage, n_rows, n_columns)``: ``raw`` has the one line column,
    ``parsed`` the seven lenient fields, ``clean`` the seven clean fields and
    only the lines with a status. Identifier columns are not counted.
    """
    v = F.col(line_col)
    status_found = F.regexp_extract(v, r"\s(\d{3})\s", 1) != ""
    counts = lines.agg(F.count(F.lit(1)).alias("n"), F.count_if(status_found).alias("n_clean"))
    shape = [("raw", "n", 1), ("parsed", "n", len(LENIENT_FIELDS)), ("clean", "n_clean", len(CLEAN_FIELDS))]
    return counts.select(
        _rows([
            F.struct(F.lit(s).alias("stage"), F.col(n).alias("n_rows"), F.lit(k).cast("int").alias("n_columns"))
            for s, n, k in shape
        ])
    )


def table_shape(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """One row ``(n_rows, n_columns)`` of any table, ignoring ``exclude`` columns."""
    n_cols = len([c for c in df.columns if c not in set(exclude)])
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(n_cols).cast("int").alias("n_columns"))
