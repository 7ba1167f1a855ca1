"""Portable CSV exports that round-trip losslessly, except that empty strings become null."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pestle.runtime import glob_names

# Standard CSV: a header row, quotes escaped by doubling, literal backslashes and preserved whitespace.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so cap the number of rows per file.
ROWS_PER_FILE = 2_000_000

EXPORT_FILE_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS|_temporary)(\.crc)?")


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Export a DataFrame as CSV, overwriting any previous export. Fail if the directory contains unrelated files."""
    for name in glob_names(df.sparkSession, f"{path}/*"):
        if not EXPORT_FILE_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{path} holds {name!r}, which is no part of an export"
            )
    df.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on any header or value that does not match the schema."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
