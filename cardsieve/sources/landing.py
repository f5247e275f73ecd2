"""Landing zones: the listing table and real folders of CSV files."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.constants import LANDING_PREFIX, RAW_FIELDS
from cardsieve.functions import file_id_from_path
from cardsieve.session import hadoop_path, materialize, small_side


def landed_versions(landed_files: DataFrame) -> DataFrame:
    """Non-marker entries of a landing-zone listing, keyed by (file_id, landed_at).

    Directory markers (paths ending in ``/``) are skipped; empty objects stay.
    """
    return (landed_files
            .where(~F.col("path").endswith("/"))
            .select(file_id_from_path(F.col("path")).alias("file_id"), "landed_at",
                    "size_bytes", "header"))


def list_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """Every file below a landing folder: ``path`` (``landing/`` and its place there),
    ``size_bytes`` and ``landed_at``, its modification time in UTC.

    The listing comes from the file system itself and so holds empty files too. It is fetched
    as a whole, since asking for each file by itself takes some milliseconds for each. Names that
    start with ``_`` or ``.`` belong to files still being written, and are left out.
    """
    place, store = hadoop_path(spark, root)
    files, base = fs.FileSystem.from_uri(store.makeQualified(place).toUri().toString())
    found = []
    for entry in files.get_file_info(fs.FileSelector(base, recursive=True)):
        name = entry.path[len(base.rstrip("/")) + 1:]
        if entry.type == fs.FileType.File and not any(part[0] in "_." for part in name.split("/")):
            found.append((LANDING_PREFIX + name, entry.size, entry.mtime_ns // 1_000_000))
    listing = spark.createDataFrame(found, "path string, size_bytes long, millis long")
    since = F.expr("timestamp_ntz'1970-01-01' + make_dt_interval(0, 0, 0, CAST(millis AS DECIMAL(18, 3)) / 1000)")
    return listing.select("path", "size_bytes", since.alias("landed_at"))


def _place_below(file_path: Column, root: str) -> Column:
    """The part of a scan's (URL-encoded) file path below the folder ``root``."""
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded, F.lit(len(root) + 2))


def _without_line_break(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


# Quotes are escaped by doubling them, and a backslash is an ordinary character.
_FIELDS = ", ".join(f"{name} string" for name in (*RAW_FIELDS, "beyond"))
_FIELD_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def scan_files(spark: SparkSession, root: str, paths: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(headers, lines) of the CSV files in a folder, or of the files and folders at ``paths`` below it.

    ``headers`` holds the ``place`` below ``root`` and the ``header`` of every file that isn't
    empty: its first line as it stands, without byte order mark and line break. ``lines``
    holds the place and the twelve fields of each further line that isn't blank. Fields are
    taken by position, so that an unusual header can't bind them to wrong names: missing ones
    are null, and any beyond the twelfth are dropped.

    The files are read once, as text, and stored line by line with their places in the scan.
    The first line of a file is the one with the smallest place in its first block. A large
    file is read by several tasks.
    """
    place, store = hadoop_path(spark, root)
    base = store.makeQualified(place).toString().rstrip("/")
    if paths is None:
        files = [root]
    else:  # a backslash keeps Spark from taking a name for a pattern
        files = ["".join("\\" + c if c in "\\[]{}*?" else c for c in f"{base}/{path}") for path in paths]
    if not files:
        raw = spark.range(0).select(*(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("place", "string"), ("first_block", "boolean"), ("position", "long"), ("line", "string"))))
    else:
        text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(files)
        raw = materialize(text.select(
            _place_below(F.col("_metadata.file_path"), base).alias("place"),
            (F.col("_metadata.file_block_start") == 0).alias("first_block"),
            F.monotonically_increasing_id().alias("position"), _without_line_break(F.col("value")).alias("line")), "scanned")
    firsts = materialize(raw.where("first_block").groupBy("place").agg(F.min(F.struct("position", "line")).alias("first")), "headers")
    headers = firsts.select("place", F.regexp_replace("first.line", "^\ufeff", "").alias("header"))
    of_file = small_side(firsts.select("place", F.col("first.position").alias("first")))
    fields = F.from_csv("line", F.lit(_FIELDS), _FIELD_OPTIONS)
    lines = (raw.join(of_file, "place").where((F.col("position") != F.col("first")) & ~F.col("line").rlike("^ *$"))
             .select("place", fields.alias("f")).select("place", *(F.col(f"f.{name}").alias(name) for name in RAW_FIELDS)))
    return headers, lines


def scan_landing_zone(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read a folder of CSV files as ``(landed_files, submission_rows)``.

    Every listed file is in the first table, empty ones with a null header. Files that land
    while the scan runs are left for the next one.
    """
    listing = materialize(list_landing_zone(spark, root), "listing")
    headers, lines = scan_files(spark, root)

    def path_of(rows: DataFrame) -> DataFrame:
        return rows.withColumn("path", F.concat(F.lit(LANDING_PREFIX), "place")).drop("place")

    landed = listing.join(path_of(headers), "path", "left").select("path", "size_bytes", "landed_at", "header")
    times = small_side(listing.select("path", "landed_at"))
    return landed, path_of(lines).join(times, "path").select("path", "landed_at", *RAW_FIELDS)
