"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where the optimizer can push them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Profiling bounds: a plausible nightly price, inclusive at both ends.
MIN_PRICE = 50.0
MAX_PRICE = 750.0

# The keyed split: a row trains when the first 8 hex digits of
# md5('<seed>:' || key), read as an unsigned number, modulo 10,000 fall below
# the training share times 10,000.
SPLIT_SEED = 42
SPLIT_BUCKETS = 10_000
TRAIN_SHARE = 0.7


def plausible_listing(price: str = "price", bathrooms: str = "bathrooms") -> Column:
    """The profiling range filter: ``50 <= price <= 750 AND bathrooms > 0``.

    A null fails it; a NaN price fails the upper bound; a NaN bathrooms passes,
    since NaN sorts above every number.
    """
    p = F.col(price)
    return (p >= F.lit(MIN_PRICE)) & (p <= F.lit(MAX_PRICE)) & (F.col(bathrooms) > F.lit(0.0))


def has_rooms(bedrooms: str = "bedrooms", bathrooms: str = "bathrooms") -> Column:
    """Display filter for scored rows: some bedrooms and some bathrooms."""
    return (F.col(bedrooms) > F.lit(0.0)) & (F.col(bathrooms) > F.lit(0.0))


def all_present(columns: list[str]) -> Column:
    """True when none of the columns is null.  NaN is not null and passes."""
    return reduce(and_, [F.col(c).isNotNull() for c in columns])


def flag(column: str) -> Column:
    """A numeric flag as a boolean: 0 is false, any other number (NaN too) true."""
    c = F.col(column)
    return F.when(c.isNull(), F.lit(None).cast(T.BooleanType())).otherwise(c != F.lit(0))


def label_text(column: Column, data_type: T.DataType) -> Column:
    """A category value as the text a vocabulary holds.

    Strings stay exactly as stored; numbers become Spark's text for a double,
    such as ``0.0`` and ``1.0``, which is also what the string indexer sees.
    """
    if isinstance(data_type, T.StringType):
        return column
    return column.cast(T.DoubleType()).cast(T.StringType())


def split_bucket(key: str = "id", seed: int = SPLIT_SEED) -> Column:
    """The key's bucket, 0 to 9,999, from the first 32 bits of an md5 digest.

    It depends only on the key's text, so every copy of a key falls in the same
    bucket whatever the partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast(T.StringType())))
    prefix = F.substring(digest, 1, 8)
    return (F.conv(prefix, 16, 10).cast(T.LongType()) % F.lit(SPLIT_BUCKETS)).cast(T.IntegerType())


def is_training(key: str = "id", seed: int = SPLIT_SEED, share: float = TRAIN_SHARE) -> Column:
    """True for the rows whose key bucket lies below the training share."""
    return split_bucket(key, seed) < F.lit(int(round(share * SPLIT_BUCKETS)))


def finite(column: str) -> Column:
    """Neither null, NaN nor infinite."""
    c = F.col(column)
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def usable_number(column: str) -> Column:
    """Neither null nor NaN."""
    c = F.col(column)
    return c.isNotNull() & ~F.isnan(c)
