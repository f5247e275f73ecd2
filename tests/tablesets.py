"""Write small made-up table folders, one Parquet file per chunk, for stream tests."""

from __future__ import annotations

from cardsieve import schemas

SCHEMAS = {
    "submission_rows": schemas.SUBMISSION_ROWS, "landed_files": schemas.LANDED_FILES,
    "job_info": schemas.JOB_INFO, "status_changes": schemas.STATUS_CHANGES,
    "merchant_info": schemas.MERCHANT_INFO, "mcc_codes": schemas.MCC_CODES,
}


def write_table(spark, base: str, name: str, chunks: list[list[tuple]]) -> None:
    """Each chunk becomes its own file, so a stream can take one chunk per trigger."""
    for chunk in chunks:
        (spark.createDataFrame(chunk, SCHEMAS[name]).coalesce(1).write.mode("append")
         .parquet(f"{base}/{name}.parquet"))
