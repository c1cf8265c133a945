"""Schema drift: lake files whose stored column types differ from a schema.

File footers are read on the executors: the file list is a DataFrame of
paths (the binary-file source without its content column), and each task
opens only the Parquet footers of its own paths with PyArrow.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark type names of the Arrow types Parquet files store.
ARROW_TO_SPARK = {
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float": "float",
    "double": "double",
    "string": "string",
    "large_string": "string",
    "bool": "boolean",
    "date32[day]": "date",
    "binary": "binary",
    "large_binary": "binary",
}

DRIFT_SCHEMA = "file_name string, column_name string, expected string, found string"


def _spark_name(arrow_type) -> str:
    text = str(arrow_type)
    if text.startswith("timestamp["):
        return "timestamp" if getattr(arrow_type, "tz", None) else "timestamp_ntz"
    if text.startswith("decimal"):
        return text.replace("decimal128", "decimal")
    return ARROW_TO_SPARK.get(text, text)


def _open_schema(path: str):
    import pyarrow.parquet as pq
    from pyarrow import fs

    local = path[len("file:"):] if path.startswith("file:") else path
    if local.startswith("//"):
        local = local[2:]
    if "://" in path and not path.startswith("file:"):
        filesystem, inner = fs.FileSystem.from_uri(path)
        with filesystem.open_input_file(inner) as handle:
            return pq.read_schema(handle)
    return pq.read_schema(local)


def schema_drift(spark: SparkSession, root: str, expected: StructType, glob: str = "*.parquet") -> DataFrame:
    """One row per file and column whose stored type differs from ``expected``."""
    expected_types = {f.name: f.dataType.simpleString() for f in expected.fields}
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path")
    )

    def footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path in batch["path"]:
                schema = _open_schema(path)
                name = path.rstrip("/").rsplit("/", 1)[-1]
                for field in schema:
                    want = expected_types.get(field.name)
                    found = _spark_name(field.type)
                    if want is not None and want != found:
                        out.append((name, field.name, want, found))
            yield pd.DataFrame(out, columns=["file_name", "column_name", "expected", "found"])

    return files.mapInPandas(footers, DRIFT_SCHEMA)
