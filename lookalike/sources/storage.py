"""Bronze CSV, silver, gold and serving storage.

CSV follows RFC 4180 in both directions: fields with quotes, separators or
line breaks are quoted and quotes are doubled. ``multiLine`` is needed for line
breaks inside fields; it makes each file one split, so parallelism comes from
the number of files.

The serving table is stored in versions. A publish writes a new version folder, checks
it if asked to, and only then puts the marker ``_SERVED`` into it. Readers take the newest
version with that marker, so neither a failed write nor a failed check ever changes what
is served, and no item of an earlier run is served afterwards. Older versions are left to
the store's own retention rules.
"""

from __future__ import annotations

import csv
import time
import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.config import scratch_path
from lookalike.schemas import FEED_COLUMNS, FEED_SEPARATORS, GOLD, SERVING, SILVER, text_schema

# Blanks around a value are part of it, in both directions.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Fields may hold line breaks, so one task has to read a whole CSV file of silver.
CSV_FILE_ROWS = 500_000

SERVED_MARKER = "_SERVED"


class MissingInputError(FileNotFoundError):
    """A layer that must exist has no data file."""


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps start from files that outlive a lost executor, however often they use them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def modification_times(spark: SparkSession, paths: list[str]) -> tuple[int, ...]:
    """When each file or folder last changed."""
    return tuple(fs.getFileStatus(jpath).getModificationTime() for fs, jpath in (_hadoop_fs(spark, path) for path in paths))


def data_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Names of the data files directly in ``folder`` ending with ``suffix``."""
    fs, jpath = _hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.getPath().getName().endswith(suffix)]


def _files_by_header(spark: SparkSession, path: str, separator: str) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by the column names of their first line; files without content are left out.

    Like the listing itself, this reads one small piece of every file.
    """
    fs, jpath = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    found = defaultdict(list)
    files = fs.listFiles(jpath, True) if fs.exists(jpath) else None
    while files is not None and files.hasNext():
        file = files.next().getPath()
        if file.getName().startswith(("_", ".")):
            continue
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(file), "UTF-8"))
        try:
            line = reader.readLine()
        finally:
            reader.close()
        if line:
            # A byte-order mark before the first name is not part of it.
            found[tuple(next(csv.reader([line.removeprefix("\ufeff")], delimiter=separator)))].append(file.toString())
    return found


def read_bronze(spark: SparkSession, path: str, feed: str, multi_line: bool = True) -> DataFrame:
    """Headed UTF-8 CSV of one feed as all-string columns, selected by header name.

    Every file is read by its own header, so files may order their columns differently or
    have more of them. A byte-order mark is dropped, empty fields are null and quoted line
    breaks stay. Partition folders such as ``delivery_id=<n>`` become columns. Fails if
    there is no file, or one without a column of the feed.
    """
    layouts = _files_by_header(spark, path, FEED_SEPARATORS[feed])
    if not layouts:
        raise MissingInputError(f"no {feed} file under {path}")
    parts = []
    for header, files in sorted(layouts.items()):
        missing = [c for c in FEED_COLUMNS[feed] if c not in header]
        if missing:
            raise ValueError(f"{feed} CSV lacks columns {missing}: {files[0]}")
        raw = (
            spark.read.options(**CSV_OPTIONS)
            .option("sep", FEED_SEPARATORS[feed])
            .option("multiLine", str(multi_line).lower())
            .option("basePath", path)
            .schema(text_schema(list(header)))
            .csv(files)
        )
        folders = [c for c in raw.columns if c not in header]
        parts.append(raw.select(*folders, *FEED_COLUMNS[feed]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def write_bronze(df: DataFrame, path: str, feed: str, partition_by: list[str] | None = None) -> None:
    """Headed CSV in the feed's fixed column order; null and '' are written as empty fields."""
    cols = (partition_by or []) + FEED_COLUMNS[feed]
    writer = (
        df.select(*cols).write.mode("overwrite").options(**CSV_OPTIONS)
        .option("sep", FEED_SEPARATORS[feed])
        .option("emptyValue", "")
        .option("nullValue", "")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_silver(silver: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the silver at ``path``, one partition folder per source."""
    writer = silver.select(*SILVER.fieldNames()).write.mode("overwrite").partitionBy("source")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path)
    else:
        writer.parquet(path)


def read_silver(spark: SparkSession, path: str, fmt: str = "parquet", sources: list[str] | None = None) -> DataFrame:
    """Silver from all part files; bad price -> null, missing or bad position -> 999.

    Fails when a source folder holds no data file.
    """
    suffix = ".csv" if fmt == "csv" else ".parquet"
    for source in sources or []:
        if not data_files(spark, f"{path}/source={source}", suffix):
            raise MissingInputError(f"no silver file for source {source} under {path}")
    if fmt == "csv":
        raw = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("inferSchema", "false").csv(path)
    else:
        raw = spark.read.parquet(path)
    return raw.select(
        F.col("product_id").cast("string"),
        F.col("source").cast("string"),
        F.col("brand").cast("string"),
        F.col("product_name").cast("string"),
        F.col("price_eur").try_cast("double").alias("price_eur"),
        F.col("url").cast("string"),
        F.col("ingredient").cast("string"),
        F.coalesce(F.col("position").try_cast("int"), F.lit(999)).alias("position"),
    )


def write_gold(gold: DataFrame, path: str, single_file: bool = False) -> None:
    """The gold pair table as headed CSV; one file only on request."""
    out = gold.select(*GOLD.fieldNames())
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Gold from CSV: rank as int, score and prices as double; unparseable text -> null."""
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("inferSchema", "false").csv(path)
    numeric = {"premium_price_eur": "double", "budget_price_eur": "double", "cosine_similarity": "double", "rank": "int"}
    return raw.select(
        *[
            F.col(f.name).try_cast(numeric[f.name]).alias(f.name) if f.name in numeric else F.col(f.name).cast("string")
            for f in GOLD.fields
        ]
    )


def _versions(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SERVED_MARKER)):
            out.append(name)
    return sorted(out)


def publish_serving(items: DataFrame, path: str, check: Callable[[DataFrame], None] | None = None) -> str:
    """Store ``items`` as a new version of the serving table and serve it; returns its folder.

    ``check`` gets the stored version before it is served. If it raises, the earlier
    version stays in service.
    """
    spark = items.sparkSession
    version = f"version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folder = f"{path.rstrip('/')}/{version}"
    items.select(*SERVING.fieldNames()).write.mode("errorifexists").parquet(folder)
    if check:
        check(spark.read.schema(SERVING).parquet(folder))
    fs, marker = _hadoop_fs(spark, f"{folder}/{SERVED_MARKER}")
    fs.create(marker).close()
    return folder


def read_serving(spark: SparkSession, path: str) -> DataFrame:
    """The newest served version of the serving table, all of its items."""
    versions = _versions(spark, path)
    if not versions:
        raise MissingInputError(f"no published serving table under {path}")
    return spark.read.schema(SERVING).parquet(f"{path.rstrip('/')}/{versions[-1]}")
