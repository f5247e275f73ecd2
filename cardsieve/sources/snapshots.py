"""Stored tables that are replaced as a whole, and markers that say what is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.session import path_exists


def mark_complete(spark: SparkSession, folder: str, number: int) -> None:
    """Create the empty marker file ``folder/number``, in one step of the file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number}")
    place.getFileSystem(spark._jsc.hadoopConfiguration()).create(place, True).close()


def marked_complete(spark: SparkSession, folder: str) -> list[int]:
    """The numbers marked complete in ``folder``, none where it does not exist."""
    if not path_exists(spark, folder):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    names = [status.getPath().getName() for status in found]
    return sorted(int(name) for name in names if name.isdigit())


class SnapshotTable:
    """A Parquet table whose content is replaced at once.

    Each replacement is written to a folder of its own and becomes visible with its marker,
    so readers see the old rows or the new ones, also when a writer stops half-way. Earlier
    snapshots stay for readers that still use them. One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.markers = f"{self.root}/complete"

    def exists(self) -> bool:
        return bool(marked_complete(self.spark, self.markers))

    def read(self) -> DataFrame:
        newest = marked_complete(self.spark, self.markers)[-1]
        return self.spark.read.parquet(f"{self.root}/snapshots/{newest}")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Store ``rows``, which may be computed from the table itself, as its new content."""
        number = max(marked_complete(self.spark, self.markers), default=0) + 1
        rows.write.mode("overwrite").parquet(f"{self.root}/snapshots/{number}")
        mark_complete(self.spark, self.markers, number)
        return self.read()
