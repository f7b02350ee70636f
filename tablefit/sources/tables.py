"""Read stored tables and bind them to declared schemas.

Binding is by column name.  A column that is missing, or whose stored type
cannot hold the declared values without loss, fails the job before any data is
read, naming the column.  Casting then happens in the projection that feeds the
rest of the plan, so Parquet still sees only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.schema import (
    LISTING_SCHEMA,
    REQUEST_INPUT_SCHEMA,
    REQUEST_SCHEMA,
)
from tablefit.session import table_path

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it in a lossy type."""


def _fits(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StringType):
        return isinstance(stored, (T.StringType, T.CharType, T.VarcharType, *_INTEGRAL, T.LongType))
    if isinstance(declared, T.IntegerType):
        return isinstance(stored, _INTEGRAL)
    if isinstance(declared, T.LongType):
        return isinstance(stored, (*_INTEGRAL, T.LongType))
    if isinstance(declared, (T.DoubleType, T.FloatType)):
        return isinstance(stored, _NUMERIC)
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return stored == declared


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order and types.

    Other columns are dropped.  Raises :class:`SchemaMismatch` naming the first
    declared column that is missing or lossy.  Values are not otherwise
    changed: nulls, NaN, Infinity and repeated rows stay.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"column {field.name!r} is missing")
        if not _fits(stored[field.name], field.dataType):
            raise SchemaMismatch(
                f"column {field.name!r} is stored as {stored[field.name].simpleString()}, "
                f"which does not fit {field.dataType.simpleString()} without loss"
            )
    return df.select(
        *[
            F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The listings table of a data folder, bound to the declared schema."""
    return conform(spark.read.parquet(table_path(sf_dir, "listings")), LISTING_SCHEMA)


def read_export_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of the listing export files: ``file``, ``line_no``, ``line``."""
    return spark.read.parquet(table_path(sf_dir, "listing_csv")).select("file", "line_no", "line")


def read_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored delivery of a price request, bound to the request schema."""
    return conform(spark.read.parquet(table_path(sf_dir, "price_requests")), REQUEST_SCHEMA)


REQUEST_SOURCE_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType())]
    + list(REQUEST_INPUT_SCHEMA.fields)
)


def request_source(requests: DataFrame) -> DataFrame:
    """Requests under the explicit scoring schema, with id and arrival time.

    Inputs bind by name whatever their stored order; numbers become doubles.
    No label is read.
    """
    return conform(requests, REQUEST_SOURCE_SCHEMA)
