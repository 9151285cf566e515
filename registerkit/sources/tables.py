"""Reader for a folder of input tables, each a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registerkit.model import SCHEMAS
from registerkit.sources.files import HadoopFileSystem


class TableFolder:
    """Reads tables with their declared schemas to avoid a schema inference job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = HadoopFileSystem(spark, folder).root

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream in which each micro-batch processes all new files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")
