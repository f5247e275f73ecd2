"""The ledger as a stored table in which a merge rewrites only what changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators import ledger
from cardsieve.schemas import JOB_INFO
from cardsieve.session import materialize
from cardsieve.sources.snapshots import SnapshotTable

_CHANGE = ["changed_at", "change_id"]


class StoredLedger:
    """Jobs in buckets by a hash of their id, each job with the time of its latest change.

    Since that time is stored, a merge needs only the new changes: an older one that arrives
    late can't win, and applying changes again changes nothing. A merge reads and rewrites the
    buckets of the jobs that it changes. A small table names the current version of each
    bucket and is replaced at once, so readers see all of a merge or none of it. One writer at
    a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.current = SnapshotTable(spark, f"{self.root}/current")

    def _versions(self) -> dict[int, int]:
        """The current version of every bucket that has jobs."""
        return {r.bucket: r.version for r in self.current.read().collect()} if self.current.exists() else {}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("job_id"), F.lit(self.buckets)).cast("int")

    def _stored(self, buckets: set[int] | None = None) -> DataFrame:
        """Jobs with their latest change, of all buckets or of some; other folders aren't read."""
        wanted: dict[int, list[int]] = {}
        for bucket, version in self._versions().items():
            if buckets is None or bucket in buckets:
                wanted.setdefault(version, []).append(bucket)
        own = [(F.col("version") == version) & F.col("bucket").isin(found) for version, found in wanted.items()]
        return self.spark.read.parquet(f"{self.root}/jobs").where(reduce(Column.__or__, own, F.lit(False))).drop("version", "bucket")

    def _write(self, rows: DataFrame, kept: dict[int, int]) -> None:
        """Store rows as new versions of their buckets, beside those in ``kept``."""
        version = max(self._versions().values(), default=0) + 1
        path = f"{self.root}/jobs/version={version}"
        rows.withColumn("bucket", self._bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        new = {r.bucket: version for r in rows.select(self._bucket().alias("bucket")).distinct().collect()}
        self.current.replace(self.spark.createDataFrame(list((kept | new).items()), "bucket int, version int").coalesce(1))

    def exists(self) -> bool:
        return self.current.exists()

    def read(self) -> DataFrame:
        return self._stored().select(*JOB_INFO.names)

    def replace(self, job_info: DataFrame) -> DataFrame:
        """Store ``job_info``, which may be computed from the ledger itself, as its new content."""
        jobs = job_info.select(*JOB_INFO.names)
        if self.exists():
            jobs = jobs.join(self._stored().select("job_id", *_CHANGE), "job_id", "left")
        else:
            jobs = jobs.withColumns({"changed_at": F.lit(None).cast("timestamp_ntz"), "change_id": F.lit(None).cast("long")})
        self._write(materialize(jobs, "ledger"), {})
        return self.read()

    def merge(self, status_changes: DataFrame) -> DataFrame:
        """Give each job the status of its latest change, and return the changes that apply to a job.

        A change for a file name applies to the jobs that the ledger has for it now.
        """
        applying = materialize(ledger.applying_changes(self.read(), status_changes), "applying_changes")
        latest = applying.groupBy("job_id").agg(F.max(F.struct(*_CHANGE, "status")).alias("new"))
        touched = {r[0] for r in latest.select(self._bucket()).distinct().collect()}
        jobs = self._stored(touched).join(latest, "job_id", "left")
        newer = F.col("new").isNotNull() & (F.col("changed_at").isNull() | (F.struct(*(F.col(f"new.{c}").alias(c) for c in _CHANGE))
                                                                            > F.struct(*_CHANGE)))
        jobs = materialize(jobs.withColumn("newer", newer), "merged_jobs")
        changed = {r[0] for r in jobs.where("newer").select(self._bucket()).distinct().collect()}
        if changed:
            jobs = jobs.where(self._bucket().isin(changed)).select(
                "job_id", "time_updated", "file_id",
                *(F.when(F.col("newer"), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in ("status", *_CHANGE)))
            self._write(jobs, {b: v for b, v in self._versions().items() if b not in changed})
        return applying.drop("stored_status")
