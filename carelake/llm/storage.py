"""Intermediate tables in the shared work folder.

A table written once and read back cuts the lineage (a lost executor costs a
re-read, not a re-run), lets several consumers share one pass over the texts,
and gives the optimizer exact sizes, so that only small tables are broadcast.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import carelake
from carelake.session import work_folder


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table that Python workers will go through.

    Unless the session says otherwise, workers import this library from the
    folder in which the driver process found it.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(carelake.__file__).resolve().parent.parent))
    return spark.read.parquet(path)


class Scratch:
    """Tables that one run writes under the folder of ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = work_folder(spark, purpose)
        self.made: dict[int, str] = {}
        self.count = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the written table."""
        path = f"{self.folder}/{self.count}"
        self.count += 1
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.made[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table that this object wrote and that no later result reads."""
        path = self.made.pop(id(table))
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
