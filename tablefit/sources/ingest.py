"""Load export files into a typed listings table, exactly once per file.

Each load writes its good rows and its quarantined lines under a new load id,
then records the files it loaded in a manifest.  The manifest entry is written
last and is what makes a load visible: readers keep only rows whose (file,
load id) the manifest holds.  So

* loading a file already in the manifest adds nothing (it is skipped),
* a load stopped before its manifest entry leaves rows no reader sees, and a
  rerun loads those files again under a new id,
* loading files in any order or grouping gives the same table, also when two loads
  take the same file at the same time: only one of them counts for it.

Nothing is deleted: invisible leftovers of a stopped load stay where they are.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.sources.csv_lines import parse_export_lines

LOAD = "load_id"


@dataclass(frozen=True)
class ListingStore:
    """Paths of a listings table, its quarantine and its manifest."""

    table: str
    quarantine: str
    manifest: str

    def _read(self, spark: SparkSession, path: str) -> DataFrame | None:
        try:
            return spark.read.parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def loaded_files(self, spark: SparkSession) -> DataFrame | None:
        """(file, load_id) of every committed load, or None before the first."""
        return self._read(spark, self.manifest)

    def _committed(self, spark: SparkSession, path: str) -> DataFrame | None:
        data = self._read(spark, path)
        manifest = self.loaded_files(spark)
        if data is None or manifest is None:
            return None
        # Loads that overlap in time may both have taken a file; one of them counts.
        counted = manifest.groupBy("file").agg(F.min(LOAD).alias(LOAD))
        return data.join(counted, ["file", LOAD], "left_semi").drop(LOAD)

    def rows(self, spark: SparkSession) -> DataFrame | None:
        """The table's committed contents: file, line_no and the 17 columns."""
        return self._committed(spark, self.table)

    def rejects(self, spark: SparkSession) -> DataFrame | None:
        """Committed quarantined lines with reason and column."""
        return self._committed(spark, self.quarantine)


def ingest_exports(spark: SparkSession, lines: DataFrame, store: ListingStore) -> str | None:
    """Load the files of ``lines`` (a scan of export lines) not yet in the
    manifest; return the load id.

    Returns None when every file was already loaded.
    """
    manifest = store.loaded_files(spark)
    new_lines = lines if manifest is None else lines.join(manifest.select("file"), "file", "left_anti")
    new_files = new_lines.select("file").distinct()
    if new_files.isEmpty():
        return None
    load_id = uuid.uuid4().hex
    parsed = parse_export_lines(new_lines)
    tag = F.lit(load_id).alias(LOAD)
    # Both writes read the same parsed lines: parse once, spilling to disk.
    parsed.assessed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.rows().select("*", tag).write.mode("append").partitionBy(LOAD).parquet(store.table)
        parsed.rejects().select("*", tag).write.mode("append").partitionBy(LOAD).parquet(store.quarantine)
    finally:
        parsed.assessed.unpersist()
    # The commit point: only now do the rows above become part of the table.
    new_files.select("file", tag).write.mode("append").parquet(store.manifest)
    return load_id
