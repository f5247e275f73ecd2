"""Ingestion of a real landing folder of CSV files, from a verified copy in an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cardsieve.functions import bare_header_names, file_id_from_path
from cardsieve.schemas import SUBMISSION_ROWS
from cardsieve.session import in_memory, materialize, small_side
from cardsieve.sources import list_landing_zone
from cardsieve.sources.archive import copy_to_archive
from cardsieve.sources.landing import scan_files
from cardsieve.plans.ingest import complete_batches
from cardsieve.streaming.ingest import MAX_FILES, OUTCOME_COLUMNS, OrderedIngest

_HEADERS = StructType([StructField("place", LongType()), StructField("header", StringType())])


class LandingFolderIngest(OrderedIngest):
    """Copy landed files to an archive, then ingest the copies in landing order.

    :meth:`run` may be stopped and repeated at any point. A file version counts as known once
    its checked copy is in the log, and everything after that reads the copy. So the
    original may go as soon as :meth:`clearable` names it. The library itself removes no
    landed file: whoever owns the folder does, and a file that stays is not ingested again.
    """

    def __init__(self, spark: SparkSession, landing_root: str, merchant_info: DataFrame, root: str,
                 archive_root: str | None = None, max_files: int = MAX_FILES):
        super().__init__(spark, merchant_info, root, max_files, ["path", "landed_at"])
        self.landing_root = landing_root.rstrip("/")
        self.archive_root = (archive_root or f"{self.root}/archive").rstrip("/")

    def discover(self) -> None:
        new = materialize(self.log.unknown(list_landing_zone(self.spark, self.landing_root)), "landed")
        self.log.add(copy_to_archive(new, self.landing_root, self.archive_root))
        self.arrange()

    def contents(self, files: DataFrame) -> dict[str, DataFrame]:
        """The header and the lines of archived copies, all read in one scan: Spark takes some milliseconds to find each file."""
        folder = F.substring_index("archived", "/", 1)
        folders = [row[0] for row in files.where("size_bytes > 0").select(folder).distinct().collect()]  # no more than were listed
        headers, lines = scan_files(self.spark, self.archive_root, folders)
        known = small_side(files.select("archived", "path", "landed_at", "place"))

        def of_files(rows: DataFrame) -> DataFrame:
            return rows.withColumnRenamed("place", "archived").join(known, "archived")

        return {"first_lines": of_files(headers).select(*_HEADERS.names),
                "lines": of_files(lines).select(*SUBMISSION_ROWS.names, "place")}

    def read_lines(self, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        headers = self.arranged_rows("first_lines", files, _HEADERS)
        landed = files.join(headers, "place", "left").select("path", "size_bytes", "landed_at", bare_header_names(F.col("header")).alias("header"))
        return in_memory(landed), super().read_lines(files)[1]  # max_files at most

    def files(self) -> DataFrame:
        """Every ingested file version: its size, first line, archived copy and outcome."""
        headers = self.spark.read.schema(_HEADERS).parquet(f"{self.root}/first_lines").select(*_HEADERS.names)
        files = self.log.read().withColumn("file_id", file_id_from_path(F.col("path"))).join(headers, "place", "left")
        outcomes = complete_batches(self.spark, self.store, "outcomes").select(*OUTCOME_COLUMNS)
        return files.drop("place").join(outcomes, ["file_id", "landed_at"])

    def clearable(self) -> DataFrame:
        """Landed files (path, size_bytes, landed_at) that are archived, checked and ingested."""
        return self.files().select("path", "size_bytes", "landed_at")
