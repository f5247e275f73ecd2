"""Session helpers: building a tuned session, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Largest number of rows a join side may have to be broadcast; above it the
# join is left to a shuffle join (with AQE skew handling).
BROADCAST_MAX_ROWS_KEY = "cardsieve.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
# Largest size of such a side, since few rows can hold much text.
BROADCAST_MAX_BYTES_KEY = "cardsieve.broadcast.maxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 100_000_000


def build_session(master: str = "local[*]", app_name: str = "cardsieve",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings this library is tuned for."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version", "2")
    )
    if master.startswith("local"):
        # local disk needs no checksum side files; other file systems are unaffected
        builder = builder.config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and it is
    used as is. Only when it is unset (a local session, as in tests) a private
    folder is created and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="cardsieve-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    else:
        # make sure Dataset.checkpoint() can be used as well
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """(path, file system) of a file or folder, as Spark itself finds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any storage that Spark can reach."""
    place, store = hadoop_path(spark, path)
    return store.exists(place)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cardsieve/{purpose}/{uuid.uuid4().hex}"


def _setting(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(key, None) or default)


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: 8 for a number, and the length of texts and nested values."""
    size = F.lit(0)
    for place, field in enumerate(df.schema.fields):
        column = df[place]
        if isinstance(field.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(column), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0))
        else:
            size = size + 8
    return size


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has few enough rows and bytes; rows beyond the bound aren't looked at."""
    spark = df.sparkSession
    limit = _setting(spark, BROADCAST_MAX_ROWS_KEY, DEFAULT_BROADCAST_MAX_ROWS) if max_rows is None else max_rows
    first = df.limit(limit + 1)
    size = first.agg(F.count("*"), F.coalesce(F.sum(_row_bytes(first)), F.lit(0))).first()
    return size[0] <= limit and size[1] <= _setting(spark, BROADCAST_MAX_BYTES_KEY, DEFAULT_BROADCAST_MAX_BYTES)


def small_side(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small, in rows and in bytes.

    Beyond the bound the frame is returned unchanged, so the join falls back to
    a shuffle join, where adaptive execution splits skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the frame only
    once (an eager checkpoint computes it for the count and again for the
    checkpoint files) and keeps a columnar copy that later scans can prune.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_memory(df: DataFrame) -> DataFrame:
    """``df`` as rows that the plan itself holds. Only for frames that are bounded to few rows."""
    return df.sparkSession.createDataFrame(df.toArrow(), schema=df.schema)


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """An empty frame of ``schema`` built in the JVM (no Python worker is started)."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])

