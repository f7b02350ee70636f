"""One current row per listing, kept up to date as exports are loaded in any order.

A listing's current row is the one with the greatest (file, line number), taken whole.
Taking the greatest of a set gives the same result in whatever order, grouping or
repetition the rows come, so the table follows from the exports that were ever loaded
and from nothing else.

The table is kept in layers.  A load writes only the rows that are newer than what the
table holds, as a layer of its own, and becomes visible with the record it writes last;
a load stopped before that leaves nothing a reader sees.  Readers take the newest row
of each listing over all layers.  Once there are ``fold_after`` layers, a load also
folds them into a single one, which its record puts in their place.  Two folds at the
same time give two equal layers, which does no harm.  Nothing is deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.schema import KEY
from tablefit.sources.csv_lines import parse_export_lines

FOLD_AFTER = 8
_RECORD = "layer STRING, replaces ARRAY<STRING>"


def _age(side: str = "") -> Column:
    return F.struct(F.col(f"{side}file").alias("file"), F.col(f"{side}line_no").alias("line_no"))


def newest_rows(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Of each key the row with the greatest file name, then line number; null keys left out.

    The maximum is combined in each task before the shuffle, so a listing that is in
    every export costs no more than any other.
    """
    others = [c for c in rows.columns if c not in (key, "file", "line_no")]
    newest = F.max(F.struct("file", "line_no", *others)).alias("newest")
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(newest).select(
        *[F.col(c) if c == key else F.col(f"newest.{c}").alias(c) for c in rows.columns]
    )


@dataclass(frozen=True)
class CurrentListings:
    """The stored table under ``folder``."""

    folder: str

    def layers(self, spark: SparkSession) -> list[str]:
        """Paths of the layers that no later record has replaced."""
        try:
            records = spark.read.schema(_RECORD).parquet(f"{self.folder}/records").collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        replaced = {layer for r in records for layer in r["replaces"]}
        return sorted(f"{self.folder}/layers/{r['layer']}" for r in records if r["layer"] not in replaced)

    def rows(self, spark: SparkSession) -> DataFrame | None:
        """The current row of every listing, or None before the first load."""
        layers = self.layers(spark)
        if len(layers) < 2:  # a single layer holds each listing once
            return spark.read.parquet(*layers) if layers else None
        return newest_rows(spark.read.parquet(*layers))

    def _add(self, spark: SparkSession, rows: DataFrame, replaces: list[str]) -> bool:
        """Write a layer, then the record that makes it part of the table; not for a load without news."""
        layer = uuid.uuid4().hex
        path = f"{self.folder}/layers/{layer}"
        rows.write.parquet(path)
        if spark.read.schema(rows.schema).parquet(path).isEmpty():
            return False
        record = spark.createDataFrame([(layer, [r.rsplit("/", 1)[1] for r in replaces])], _RECORD)
        record.coalesce(1).write.mode("append").parquet(f"{self.folder}/records")
        return True


def merge_exports(spark: SparkSession, lines: DataFrame, table: CurrentListings, fold_after: int = FOLD_AFTER) -> bool:
    """Bring the table up to date with the export files in ``lines``; return whether it changed.

    Lines that give no row change nothing.  The load reads the stored keys and ages only;
    whole rows of the table are read again when its layers are folded.
    """
    newest = newest_rows(parse_export_lines(lines).rows())
    layers = table.layers(spark)
    if layers:
        held = spark.read.parquet(*layers).select(F.col(KEY).alias("held_id"), F.col("file").alias("held_file"), F.col("line_no").alias("held_line_no"))
        newest = newest.join(held, (F.col(KEY) == F.col("held_id")) & (_age("held_") >= _age()), "left_anti")
    changed = table._add(spark, newest, [])
    layers = table.layers(spark)
    if len(layers) >= fold_after:
        table._add(spark, table.rows(spark), layers)
    return changed
