"""Landing folders of CSV files: read them as numbered lines, list headers,
and scan them with Spark's CSV reader binding columns by each file's header.

``landed_lines`` turns files into the ``(file_name, line_no, line)`` table the
converters in :mod:`farebox.plans.ingest` parse.  Each file is one binary
record split into lines by column expressions; Latin-1 decoding maps every
byte to one character, so the split keeps the bytes of each line exactly.
A file must fit in one task's memory, which holds for monthly chunk files.
"""

from __future__ import annotations

import csv
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_BYTES = "ISO-8859-1"


def split_file_lines(files: DataFrame, root: str) -> DataFrame:
    """Lines of binary file records (``path``, ``content``).

    ``file_name`` is the path relative to ``root``; ``line`` keeps its line
    ending, and a file ending in a newline has an empty last line, as the
    landed line tables do.
    """
    text = F.decode(F.col("content"), _BYTES)
    pieces = F.split(text, "\n", -1)
    exploded = files.select(
        F.col("path"),
        F.posexplode(pieces).alias("pos", "piece"),
        F.size(pieces).alias("pieces"),
    )
    with_ending = F.when(F.col("pos") < F.col("pieces") - 1, F.concat(F.col("piece"), F.lit("\n"))).otherwise(
        F.col("piece")
    )
    return exploded.select(
        _relative(F.col("path"), root).alias("file_name"),
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.encode(with_ending, _BYTES).alias("line"),
    )


def _strip_scheme(path: str) -> str:
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            return path[len(scheme):]
    return path


def landed_lines(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every file under ``root`` matching ``glob``, as numbered lines."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return split_file_lines(files, root)


def numbered_lines(spark: SparkSession, root: str, glob: str = "*", counts_at: str | None = None) -> DataFrame:
    """Every text file under ``root`` as numbered lines without their endings, however large it is.

    Spark reads a large file in several splits.  Lines are counted for each
    split first, so that each knows how many lines precede it.  Gzip files,
    which can't be split, are read as well.

    With ``counts_at``, a new folder, lines are counted at once and the counts
    kept there, for jobs that read the lines several times.  How Spark splits
    files must then stay as set until the lines are read.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").cast("binary").alias("line"),
    )
    splits = lines.groupBy("path", "split").agg(F.min("id").alias("first"), F.count("*").alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    starts = splits.select(
        "path",
        "split",
        _relative(F.col("path"), root).alias("file_name"),
        (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"),
    )
    if counts_at:
        starts.write.parquet(counts_at)
        starts = spark.read.parquet(counts_at)
    # One row per split, so a broadcast is small beside the text, which stays where it was read.
    return lines.join(F.broadcast(starts), ["path", "split"]).select(
        "file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line"
    )


def _relative(path, root: str):
    """A file's path below ``root``, whether or not either names the local file system."""
    local = F.regexp_replace(path, r"^file:(//)?", "")
    return F.regexp_replace(local, "^" + re.escape(_strip_scheme(root.rstrip("/") + "/")), "")


def read_typed_csv(spark: SparkSession, root: str, layout, glob: str = "*.csv"):
    """Files of a landing folder parsed under a declared layout, binding
    cells by each file's header; returns the parse result (typed rows of
    accepted files, rejected files and the problem report)."""
    from farebox.sources.csv_lines import parse_files

    return parse_files(landed_lines(spark, root, glob), layout, keep=["file_name"])


def file_headers(spark: SparkSession, paths) -> DataFrame:
    """First line of each text file that isn't blank: ``path, header``.

    Only lines from the start of a file are considered, and the first of them
    is found with a per-file minimum, never by holding a file in one group.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value"),
    )
    firsts = lines.filter((F.col("block_start") == 0) & (F.trim("value") != "")).groupBy("path").agg(
        F.min_by("value", "pos").alias("header")
    )
    return firsts


def header_names(header: str, options: dict) -> list[str]:
    """The column names that Spark's CSV reader gives to a header: empty and repeated ones get their place."""
    quote, sep = options.get("quote", '"'), options.get("sep", options.get("delimiter", ","))
    cells = next(csv.reader([header.rstrip("\r")], delimiter=sep, quotechar=quote))
    times = Counter(cell.lower() for cell in cells)
    return [f"_c{i}" if not c else f"{c}{i}" if times[c.lower()] > 1 else c for i, c in enumerate(cells)]


def cell_fields(width: int) -> StructType:
    """Columns ``_c0``, ``_c1`` and so on for the cells of a CSV line, as text."""
    return StructType([StructField(f"_c{i}", StringType()) for i in range(width)])


#: Types that are inferred for a column; a bit for each says whether a cell has it.  Others are text.
_TYPES = ("int", "bigint", "decimal(38,0)", "double", "date", "timestamp", "boolean", "string")


def _type_bit(cell: Column) -> Column:
    """The bit of the narrowest type that a cell's text has; NULL for an empty cell."""
    fits = lambda kind: cell.try_cast(kind).isNotNull()
    whole = cell.rlike(r"^[+-]?\d{1,38}$")
    # Patterns first: a failed cast is many times slower.
    number = cell.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?\s*$") | cell.isin("NaN", "Inf", "-Inf", "Infinity", "+Infinity", "-Infinity")
    tests = (
        whole & fits("int"), whole & fits("bigint"), whole, number & fits("double"),
        cell.rlike(r"^\d{4}-\d\d-\d\d$") & fits("date"), cell.rlike(r"\d[-:]") & fits("timestamp"), F.lower(cell).isin("true", "false"), F.lit(True),
    )
    return F.when(cell != "", F.coalesce(*[F.when(test, F.lit(1 << bit)) for bit, test in enumerate(tests)]))


def _common_type(bits: int | None) -> str:
    """The type that holds all cells whose bits were found."""
    found = [kind for bit, kind in enumerate(_TYPES) if (bits or 0) >> bit & 1]
    if not found or len(found) > 1 and not (set(found) <= set(_TYPES[:4]) or found == ["date", "timestamp"]):
        return "string"
    return found[-1]


def scan_csv(spark: SparkSession, paths, infer: bool = True, options: dict | None = None) -> DataFrame:
    """Read headed CSV files, binding columns by each file's own header.

    Spark's CSV reader binds columns by position after the first file's
    header, so all files are read as cells in one scan, and each cell is then
    taken from the place that its file's header gives to the column.  Types are
    inferred for the files of each distinct header; where these differ for a
    column, it is read as text.
    """
    opts = {**(options or {}), "header": "true"}
    # One row per file: what is held here is as large as the file list.
    files = [(r.path, r.header.rstrip("\r")) for r in file_headers(spark, paths).collect()]
    if not files:
        return spark.createDataFrame([], "value string")
    names = {header: header_names(header, opts) for header in sorted({header for _, header in files})}
    order = list(dict.fromkeys(name for own in names.values() for name in own))
    width = max(map(len, names.values()))
    cells = spark.read.options(**opts).schema(cell_fields(width)).csv(paths).select(
        F.col("_metadata.file_path").alias("path"), F.array(*[f"_c{i}" for i in range(width)]).alias("cells")
    )
    number = {header: i for i, header in enumerate(names)}
    places = {header: [own.index(c) if c in own else None for c in order] for header, own in names.items()}

    def bound(types: dict[str, list]) -> DataFrame:
        rows = [(path, number[header], places[header], types.get(header)) for path, header in files]
        headers = spark.createDataFrame(rows, "path string, header int, places array<int>, types array<string>")
        return cells.join(F.broadcast(headers), "path")

    cell = lambda i: F.get("cells", F.get("places", F.lit(i)))
    if not infer:
        return bound({}).select(*[cell(i).alias(c) for i, c in enumerate(order)])
    # One row for each column of a distinct header.
    cell_types = bound({}).select("header", F.posexplode("cells").alias("place", "cell")).groupBy("header", "place")
    bits = {(r.header, r.place): r.bits for r in cell_types.agg(F.bit_or(_type_bit(F.col("cell"))).alias("bits")).collect()}
    types = {
        header: [None if place is None else _common_type(bits.get((number[header], place))) for place in own]
        for header, own in places.items()
    }

    def typed(i: int) -> Column:
        kinds = sorted({own[i] for own in types.values()} - {None})
        if len(kinds) == 1:
            return cell(i).try_cast(kinds[0])
        # As text, a value looks as its type in the files of the same header writes it.
        texts = [F.when(F.get("types", F.lit(i)) == kind, cell(i).try_cast(kind).cast("string")) for kind in kinds]
        return F.coalesce(*texts)

    return bound(types).select(*[typed(i).alias(c) for i, c in enumerate(order)])
