"""Projection, filtering and cleaning operators."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.functions.scalar import is_bad_number


def quote(name: str) -> str:
    """Backtick-quote a column name (names may hold dots, spaces, quotes)."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    return F.col(quote(name))


def project(df: DataFrame, keep: Sequence[str] | None = None,
            drop: Sequence[str] = ()) -> DataFrame:
    """Select (and reorder) the ``keep`` columns, then drop ``drop``."""
    out = df.select(*[qcol(c) for c in keep]) if keep is not None else df
    return out.drop(*drop) if drop else out


def select_matching(df: DataFrame, regex: str | None = None, dtype: type | None = None,
                    invert: bool = False) -> DataFrame:
    """Choose columns by name pattern and/or Spark type (schema-driven)."""
    pattern = re.compile(regex) if regex else None

    def hit(field: T.StructField) -> bool:
        ok = True
        if pattern is not None:
            ok = ok and bool(pattern.search(field.name))
        if dtype is not None:
            ok = ok and isinstance(field.dataType, dtype)
        return ok != invert

    return df.select(*[qcol(f.name) for f in df.schema.fields if hit(f)])


def sanitize_name(name: str) -> str:
    """Replace dots, spaces and other non-word characters with ``_``."""
    return re.sub(r"[^0-9A-Za-z_]", "_", name)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None,
                   sanitize: bool = False) -> DataFrame:
    """Rename by mapping, and optionally sanitise every name, in one select."""
    mapping = dict(mapping or {})
    exprs = []
    for name in df.columns:
        new = mapping.get(name, name)
        if sanitize:
            new = sanitize_name(new)
        exprs.append(qcol(name).alias(new))
    return df.select(*exprs)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Row filter; written as a Column so it can be pushed to the scan."""
    return df.filter(predicate)


def trim_outliers(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Keep rows strictly inside ``(lo, hi)`` for every bounded column."""
    cond = F.lit(True)
    for name, (lo, hi) in bounds.items():
        cond = cond & (qcol(name) > lo) & (qcol(name) < hi)
    return df.filter(cond)


def drop_null_rows(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None,
                   blanks_as_null: bool = False) -> DataFrame:
    """Drop rows with any (or all) of ``subset`` missing; optionally treat
    empty or blank strings as missing."""
    cols = list(subset or df.columns)
    types = dict(df.dtypes)

    def missing(c: str) -> Column:
        m = qcol(c).isNull()
        if blanks_as_null and types.get(c) == "string":
            m = m | (F.trim(qcol(c)) == "")
        return m

    flags = [missing(c) for c in cols]
    if how == "any":
        cond = ~F.greatest(*[f.cast("int") for f in flags]).cast("boolean") if len(flags) > 1 \
            else ~flags[0]
    else:
        cond = ~F.least(*[f.cast("int") for f in flags]).cast("boolean") if len(flags) > 1 \
            else ~flags[0]
    return df.filter(cond)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null in every row: one aggregate pass counts the
    non-null values of all columns, then a plain select."""
    counts = df.agg(*[F.count(qcol(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    keep = [c for i, c in enumerate(df.columns) if counts[f"c{i}"] > 0]
    return df.select(*[qcol(c) for c in keep])


def fill_nulls(df: DataFrame, value=0, subset: Sequence[str] | None = None) -> DataFrame:
    """Constant fill of missing values."""
    return df.na.fill(value, subset=list(subset) if subset else None)


def coerce_numeric(df: DataFrame, cols: Sequence[str], dtype: str = "double") -> DataFrame:
    """Text to number; unparseable values become null (``try_cast``)."""
    cols = set(cols)
    return df.select(*[(qcol(c).try_cast(dtype).alias(c) if c in cols else qcol(c))
                       for c in df.columns])


def clean_non_finite(df: DataFrame, cols: Sequence[str], action: str = "zero") -> DataFrame:
    """``zero``: null, NaN and +-inf cells become 0; ``drop``: keep only rows
    whose listed cells are all finite."""
    if action == "zero":
        bad = set(cols)
        return df.select(*[(F.when(is_bad_number(qcol(c)), F.lit(0.0)).otherwise(qcol(c)).alias(c)
                            if c in bad else qcol(c)) for c in df.columns])
    if action == "drop":
        cond = F.lit(True)
        for c in cols:
            cond = cond & ~is_bad_number(qcol(c))
        return df.filter(cond)
    raise ValueError(f"unknown action {action!r}")
