"""Readers for the landing zone, which holds raw exports from the factory's source systems."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plantkpi.sources.schemas import LANDED_SCHEMAS


@dataclass(frozen=True)
class LandingZone:
    """A directory containing one ``<table>.parquet`` file or subdirectory per source table."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read all rows of a source table using its declared schema."""
        return self.spark.read.schema(LANDED_SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def files(self, table: str) -> DataFrame:
        """List the ``path``, ``size`` and ``modified_at`` of a table's files without opening them."""
        files_df = self.spark.read.format("binaryFile").load(
            f"{self.folder}/{table}.parquet"
        )
        files_df = files_df.selectExpr(
            "path", "length AS size", "modificationTime AS modified_at"
        )
        return files_df.coalesce(self.spark.sparkContext.defaultParallelism)

    def read_files(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of a table's ``files`` using its declared schema."""
        escaped_paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
        return self.spark.read.schema(LANDED_SCHEMAS[table]).parquet(*escaped_paths)

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read a source table as a file stream using its declared schema."""
        # By default, Spark ignores new files with a modification time over a week older than the latest seen.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        reader = self.spark.readStream.schema(LANDED_SCHEMAS[table]).options(**options)
        # A non-glob streaming path must be a directory. The braces make it a glob, which can also match a file.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
