"""Generic table profiles: shape, missing values and numeric summaries of
the raw input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.operators.joins import key_report
from halyard.operators.profile import describe, null_profile
from halyard.sources.tables import load_table

# Keys by which the studies join their tables.
RELATIONS = [("flights", "TailNum", "planes", "tailnum"), ("flights", "Origin", "airports", "iata"),
             ("flights", "Dest", "airports", "iata"), ("reviews", "business_id", "businesses", "business_id")]
NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)


def table_profile(spark: SparkSession, data_dir: str,
                  tables: tuple[str, ...] = ("flights", "fx_bars", "houses")) -> DataFrame:
    """Row and column counts and missing values per column (null, NaN in
    floating columns, '' in text columns) of each listed table."""
    out = None
    for name in tables:
        p = null_profile(load_table(spark, data_dir, name), name)
        out = p if out is None else out.unionByName(p)
    return out


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def column_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the numeric columns of flights and houses and the four bid
    prices of fx_bars."""
    fl = load_table(spark, data_dir, "flights")
    ho = load_table(spark, data_dir, "houses")
    fx = load_table(spark, data_dir, "fx_bars")
    return (describe(fl, numeric_columns(fl), "flights")
            .unionByName(describe(ho, numeric_columns(ho), "houses"))
            .unionByName(describe(fx, ["bid_open", "bid_high", "bid_low", "bid_close"], "fx_bars")))


def unmatched_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many flights and reviews would find no plane, airport or listing, or several."""
    reports = [key_report(load_table(spark, data_dir, left), key, load_table(spark, data_dir, right), right_key)
               .select(F.lit(f"{left}.{key}").alias("relation"), "*") for left, key, right, right_key in RELATIONS]
    return reduce(DataFrame.unionByName, reports)
