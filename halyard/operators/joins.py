"""Join operators.  Dimensions are broadcast only after their size is
checked; anything larger goes through a shuffle join, where adaptive execution
splits skewed keys (such as a hub airport)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast.  The dimensions this
# library broadcasts are fixed registries or aggregates over bounded keys.
BROADCAST_MAX_ROWS = 2_000_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else the
    frame unchanged (a shuffle join).  The count is one cheap pass over a
    small, usually already aggregated side."""
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def lookup_join(df: DataFrame, dim: DataFrame, left_key: str, right_key: str,
                how: str = "left", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join to a cleaned dimension (size-checked broadcast)."""
    d = checked_broadcast(dim, max_rows)
    out = df.join(d, df[left_key] == d[right_key], how)
    return out.drop(d[right_key]) if left_key != right_key else out


def role_join(df: DataFrame, dim: DataFrame, key: str,
              roles: Mapping[str, str], columns: Sequence[str],
              max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join one dimension once per role (e.g. origin and destination), with
    prefixed column names: ``roles`` maps a fact column to its prefix."""
    d = checked_broadcast(dim.select(key, *columns), max_rows)
    out = df
    for fact_col, prefix in roles.items():
        renamed = d.select(F.col(key).alias(f"_{prefix}_key"),
                           *[F.col(c).alias(f"{prefix}_{c}") for c in columns])
        out = out.join(renamed, out[fact_col] == renamed[f"_{prefix}_key"], "left") \
                 .drop(f"_{prefix}_key")
    return out


def composite_join(df: DataFrame, other: DataFrame, left_keys: Sequence[str],
                   right_keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on several, differently named keys."""
    cond: Column | None = None
    for lk, rk in zip(left_keys, right_keys):
        c = df[lk] == other[rk]
        cond = c if cond is None else cond & c
    return df.join(other, cond, how)


def semi_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (EXISTS)."""
    return df.join(keys.select(key).distinct(), key, "left_semi")


def key_report(left: DataFrame, key: str, right: DataFrame, right_key: str) -> DataFrame:
    """What a join on text keys would meet, as one row: ``rows`` of ``left``, those whose key
    is ``missing`` (null or empty), ``unmatched`` in ``right`` (and how many different
    ``unmatched_keys``) and ``ambiguous``, in several rows of ``right``.  Rows are counted per
    key on both sides before the join, so a frequent key is one row there."""
    counts = left.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    known = right.groupBy(F.col(right_key).alias("key")).agg(F.count(F.lit(1)).alias("found"))
    missing = F.coalesce("key", F.lit("")) == ""

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0).cast("long"))

    unmatched = ~missing & F.col("found").isNull()
    return counts.join(known, "key", "left").agg(
        total(F.lit(True)).alias("rows"), total(missing).alias("missing"), total(unmatched).alias("unmatched"),
        F.count_if(unmatched).alias("unmatched_keys"), total(~missing & (F.col("found") > 1)).alias("ambiguous"))
