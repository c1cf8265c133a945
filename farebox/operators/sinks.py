"""File writers: named output formats, fixed file counts, per-file reports.

Writers take any Hadoop-compatible URI.  Output part files are renamed only
when a format promises a suffix Spark does not use itself, and only the files
the same call has just written.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

log = logging.getLogger("farebox")

# What the reader gives for a quoted empty cell, to tell it from a NULL.
_EMPTY_TEXT = "\u0001"

# Output formats by name: (file format, compression, file suffix).
FORMATS = {
    "csv": ("csv", "none", ".csv"),
    "csv_gzip": ("csv", "gzip", ".csv.gz"),
    "parquet": ("parquet", "none", ".parquet"),
    "parquet_snappy": ("parquet", "snappy", ".parquet.snappy"),
    "parquet_gzip": ("parquet", "gzip", ".parquet.gz"),
}
# Other accepted spellings of a format name.
FORMAT_ALIASES = {"parquet_gz": "parquet_gzip"}
DEFAULT_FORMAT = "csv_gzip"


def resolve_format(name: str) -> str:
    """Canonical format name; unknown names fall back to gzip CSV with a warning."""
    key = (name or "").strip().lower()
    key = FORMAT_ALIASES.get(key, key)
    if key not in FORMATS:
        log.warning("unknown output format %r; writing %s instead", name, DEFAULT_FORMAT)
        return DEFAULT_FORMAT
    return key


def csv_options() -> dict:
    """CSV options that round-trip text exactly: no trimming, quotes doubled, line breaks kept."""
    return {
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "escape": '"',
        "lineSep": "\n",
    }


def write_format(df: DataFrame, path: str, fmt: str, partition_by: list | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` under ``path`` in a named format; returns the canonical name."""
    key = resolve_format(fmt)
    file_format, compression, suffix = FORMATS[key]
    if file_format == "csv":
        # Times as text keep just the fraction they have.
        df = df.select([F.col(f"`{c}`").cast("string") if t.startswith("timestamp") else F.col(f"`{c}`") for c, t in df.dtypes])
    writer = df.write.mode(mode).format(file_format).option("compression", compression)
    if file_format == "csv":
        writer = writer.options(**csv_options())
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    rename_parts(df.sparkSession, path, suffix)
    return key


def read_format(spark: SparkSession, path: str, fmt: str, schema: str) -> DataFrame:
    """Read back files written by :func:`write_format` under a given schema."""
    key = resolve_format(fmt)
    file_format = FORMATS[key][0]
    if file_format != "csv":
        return spark.read.format(file_format).schema(schema).load(path)
    fields = StructType.fromDDL(schema).fields
    times = (TimestampType, TimestampNTZType)
    stored = StructType([StructField(f.name, StringType() if isinstance(f.dataType, times) else f.dataType) for f in fields])
    reader = spark.read.schema(stored).options(**csv_options(), multiLine="true", emptyValue=_EMPTY_TEXT)

    def restored(field: StructField) -> Column:
        cell = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            cell = F.when(cell == _EMPTY_TEXT, "").otherwise(cell)
        return cell.cast(field.dataType).alias(field.name)

    return reader.csv(path).select([restored(f) for f in fields])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def rename_parts(spark: SparkSession, path: str, suffix: str) -> None:
    """Give every part file under ``path`` the suffix ``suffix``."""
    fs, root, jvm = _fs(spark, path)
    files = fs.listFiles(root, True)
    renames = []
    while files.hasNext():
        status = files.next()
        p = status.getPath()
        name = p.getName()
        if not name.startswith("part-") or name.endswith(suffix):
            continue
        stem = name.split(".", 1)[0]
        renames.append((p, jvm.org.apache.hadoop.fs.Path(p.getParent(), stem + suffix)))
    for src, dst in renames:
        fs.rename(src, dst)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, root, _ = _fs(spark, path)
    return fs.exists(root)


def file_report(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """One row per data file under ``path``: its rows and size in bytes."""
    df = spark.read.format(file_format).load(path)
    return (
        df.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
        .groupBy("file")
        .agg(F.count("*").alias("file_rows"), F.first("size").alias("file_bytes"))
        .select("file_rows", "file_bytes")
    )


def write_even_files(df: DataFrame, path: str, files: int) -> None:
    """Write exactly ``files`` Parquet files of near-equal row counts.

    A round-robin repartition deals rows out evenly; the default ``error``
    mode refuses a target that already exists.
    """
    df.repartition(files).write.mode("errorifexists").parquet(path)
