"""Read and write the four tables as CSV, with lossless round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.model import TableSpec, to_ddl_schema

# RFC 4180 quoting, with Spark's default whitespace trimming disabled. Both escape options must be set to
# the quote character; otherwise the parser treats NUL as an escape character and drops it.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so keep each file small.
ROWS_PER_FILE = 2_000_000


def write_csv(table: TableSpec, rows: DataFrame, folder: str) -> None:
    """Write the table's columns as CSV to a new directory."""
    rows.select(table.columns).write.options(
        **CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder)


def read_csv(spark: SparkSession, table: TableSpec, folder: str) -> DataFrame:
    """Read a CSV directory using the table's schema. A header mismatch or malformed record raises an error.

    Spark reads empty fields as null. Stored strings are never null, so these are restored to empty strings.
    """
    strict_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    return (
        spark.read.schema(to_ddl_schema(table.types))
        .options(**CSV_OPTIONS, **strict_options)
        .csv(folder)
        .fillna("")
    )
