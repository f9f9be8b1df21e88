"""Reading headed CSV exports whose columns differ from file to file."""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "_record"


def _header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names in the first line of a file; a repeated name counts once, at its first place."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()
    names = next(csv.reader([line.removeprefix("\ufeff")]), [])
    return tuple(n if n not in names[:i] else f"_{n}_{i}" for i, n in enumerate(names))


def scan_exports(spark: SparkSession, path: str, multi_line: bool = False) -> list[DataFrame]:
    """The records of all CSV files under ``path``, one frame for each distinct header.

    Columns are text, found by their header's name whatever its place; a byte
    order mark is skipped.  ``reason`` is 'short' or 'long' for records with
    fewer or more fields than their header, which keep the fields they have,
    and ``_record`` is their text.  Only the first line of each file is read to
    sort the files.  Set ``multi_line`` where quoted values hold line breaks;
    a file is then read by one task.
    """
    files = spark.read.text(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: _header(spark, file), files))
    alike = defaultdict(list)
    for file, header in zip(files, headers, strict=True):
        alike[header].append(file)
    frames = []
    for header, same in alike.items():
        rows = (spark.read.schema(", ".join(f"`{n.replace('`', '``')}` string" for n in [*header, RECORD]))
                .option("header", True).option("escape", '"').option("multiLine", multi_line)
                .option("columnNameOfCorruptRecord", RECORD).option("columnPruning", False).csv(same))
        # fields of a damaged record are counted by its commas outside quotes
        held = F.length(F.regexp_replace(F.regexp_replace(RECORD, '"(?:[^"]|"")*"', ""), "[^,]", "")) + 1
        frames.append(rows.withColumn("reason", F.when(held < len(header), "short").when(held > len(header), "long")))
    return frames


def csv_record(df: DataFrame, columns: list[str]):
    """Columns of text as one CSV record."""
    return F.to_csv(F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns]),
                    {"escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
