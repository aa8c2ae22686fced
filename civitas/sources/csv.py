"""Delimited text: writing with a header and reading back unchanged.

Settings that make a round trip exact: fields containing the delimiter,
quotes or line breaks are quoted, with quotes doubled; leading and trailing
spaces are kept on write; NULL is written as an unquoted empty field and the
empty string as ``""``; the reader accepts quoted line breaks and maps only
the unquoted empty field to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A value no real field equals: the reader's NULL marker must not match "" or any text.
_NEVER_NULL_TEXT = "\u0000<null>\u0000"


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Write ``df`` as delimited text with one header line per file (replacing ``path`` by default)."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", header: bool = True) -> DataFrame:
    """Read delimited text written by :func:`write_csv`; fields are taken by position into ``schema``.

    Malformed rows (a wrong number of fields, text in a numeric field) fail the read.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NEVER_NULL_TEXT)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(path)
    )
