"""Access to the stored tables of one deployment folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas

TABLE_SCHEMAS = {
    "submission_rows": schemas.SUBMISSION_ROWS,
    "landed_files": schemas.LANDED_FILES,
    "job_info": schemas.JOB_INFO,
    "status_changes": schemas.STATUS_CHANGES,
    "merchant_info": schemas.MERCHANT_INFO,
    "mcc_codes": schemas.MCC_CODES,
}


class SourceTables:
    """Lazily opened tables under ``base``, read with their declared schemas.

    Reading with an explicit schema skips inference and lets Catalyst prune
    columns and push filters into the Parquet scan.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[name])
        return reader.parquet(self.path(name))

    @property
    def submission_rows(self) -> DataFrame:
        return self.table("submission_rows")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def job_info(self) -> DataFrame:
        return self.table("job_info")

    @property
    def status_changes(self) -> DataFrame:
        return self.table("status_changes")

    @property
    def merchant_info(self) -> DataFrame:
        return self.table("merchant_info")

    @property
    def mcc_codes(self) -> DataFrame:
        return self.table("mcc_codes")
