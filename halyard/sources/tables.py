"""Explicit schemas of the study tables.

Schemas are never inferred: digit-only ids and zip codes stay text, clock times
stay packed HHMM integers, and a renamed or retyped upstream column fails the
read instead of silently changing results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_I, _S, _D, _L, _B = T.IntegerType(), T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FLIGHTS = _struct(
    ("Year", _I), ("Month", _I), ("DayofMonth", _I), ("DayOfWeek", _I),
    ("DepTime", _I), ("CRSDepTime", _I), ("ArrTime", _I), ("CRSArrTime", _I),
    ("UniqueCarrier", _S), ("FlightNum", _I), ("TailNum", _S),
    ("ActualElapsedTime", _I), ("CRSElapsedTime", _I), ("AirTime", _I),
    ("ArrDelay", _I), ("DepDelay", _I), ("Origin", _S), ("Dest", _S),
    ("Distance", _I), ("TaxiIn", _I), ("TaxiOut", _I), ("Cancelled", _I),
    ("CancellationCode", _S), ("Diverted", _I), ("CarrierDelay", _I),
    ("WeatherDelay", _I), ("NASDelay", _I), ("SecurityDelay", _I),
    ("LateAircraftDelay", _I),
)

PLANES = _struct(
    ("tailnum", _S), ("type", _S), ("manufacturer", _S), ("issue_date", _S),
    ("model", _S), ("status", _S), ("aircraft_type", _S), ("engine_type", _S),
    ("year", _S),
)

AIRPORTS = _struct(
    ("iata", _S), ("airport", _S), ("city", _S), ("state", _S), ("country", _S),
    ("lat", _D), ("long", _D),
)

FX_BARS = _struct(
    ("symbol", _S), ("time_local", _S), ("bid_open", _D), ("bid_high", _D),
    ("bid_low", _D), ("bid_close", _D), ("tick_volume", _L),
)

MACRO_EVENTS = _struct(
    ("datetime_gmt", T.TimestampNTZType()), ("currency", _S), ("event", _S),
    ("volatility", _D), ("actual", _D), ("previous", _D), ("consensus", _D),
)

BUSINESSES = _struct(
    ("business_id", _S), ("name", _S), ("full_address", _S), ("city", _S),
    ("state", _S), ("categories", T.ArrayType(_S)), ("neighborhoods", T.ArrayType(_S)),
    ("longitude", _D), ("latitude", _D), ("stars", _D), ("review_count", _I),
    ("open", _B),
)

VOTES = _struct(("funny", _L), ("useful", _L), ("cool", _L))

REVIEWS = _struct(
    ("review_id", _S), ("business_id", _S), ("user_id", _S), ("stars", _I),
    ("date", _S), ("text", _S), ("votes", VOTES),
)

PRODUCT_REVIEWS = _struct(("name", _S), ("review", _S), ("rating", _D))

ARTICLES = _struct(("uri", _S), ("name", _S), ("text", _S))

LISTENS = _struct(("user_id", _S), ("song_id", _S), ("song", _S), ("listen_count", _I))

HOUSES = _struct(
    ("id", _S), ("date", _S), ("price", _D), ("bedrooms", _D), ("bathrooms", _D),
    ("sqft_living", _D), ("sqft_lot", _D), ("floors", _D), ("waterfront", _I),
    ("view", _I), ("condition", _I), ("grade", _I), ("sqft_above", _D),
    ("sqft_basement", _D), ("yr_built", _I), ("yr_renovated", _I), ("zipcode", _S),
    ("lat", _D), ("long", _D), ("sqft_living15", _D), ("sqft_lot15", _D),
)

SCHEMAS: dict[str, T.StructType] = {
    "flights": FLIGHTS,
    "planes": PLANES,
    "airports": AIRPORTS,
    "fx_bars": FX_BARS,
    "macro_events": MACRO_EVENTS,
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "product_reviews": PRODUCT_REVIEWS,
    "articles": ARTICLES,
    "listens": LISTENS,
    "houses": HOUSES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one study table from Parquet with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
