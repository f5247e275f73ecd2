"""Stream sources over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.sources.tables import TABLE_SCHEMAS


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``base`` as a stream of its Parquet files.

    A table stored as a folder streams its files; a table stored as a single
    file streams its parent folder restricted to that file name. New files
    appearing later are picked up by later triggers.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
