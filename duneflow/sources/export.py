"""Delimited text exports that read back unchanged.

Every cell is written as text: null and the empty string both become an
empty field, values holding the separator, a quote or a line break are
quoted (quotes doubled), and leading or trailing blanks are kept. Reading
back uses an all-string schema with multi-line records, so embedded line
breaks do not split rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most rows of a file. Values may hold line breaks, so that a file is read by one task.
FILE_ROWS = 250_000

_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def plain_number(x: Column) -> Column:
    """A double as plain decimal text (``10000000`` rather than ``1.0E7``).

    The shortest text of the double is re-read as a decimal with 18 places
    and trailing zeros are dropped; where that would not read back as the
    same double (very large or very small values, NaN, infinities) the
    shortest text is kept as it is.
    """
    shortest = x.cast("string")
    dec = shortest.try_cast("decimal(38,18)")
    plain = F.regexp_replace(F.regexp_replace(dec.cast("string"), r"(\.[0-9]*?)0+$", "$1"),
                             r"\.$", "")
    exact = dec.isNotNull() & (dec.cast("double") == x)
    return F.when(exact, plain).otherwise(shortest)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text, null as the empty string; doubles as plain
    decimals."""
    cells = []
    for f in df.schema.fields:
        c = F.col(f.name)
        text = plain_number(c) if f.dataType.typeName() in ("double", "float") else c.cast("string")
        cells.append(F.coalesce(text, F.lit("")).alias(f.name))
    return df.select(*cells)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write ``df`` as delimited text with one header line per file, of ``FILE_ROWS`` rows at most.

    Existing data at ``path`` is an error unless ``mode`` says otherwise. An
    empty value is an empty field, but ``""`` where it is all of its row: readers
    skip empty lines."""
    empty = '""' if len(df.columns) == 1 else ""
    (as_text(df).write.mode(mode).options(**_OPTIONS)
     .option("sep", sep).option("header", "true").option("quoteAll", "false")
     .option("nullValue", "").option("emptyValue", empty).option("maxRecordsPerFile", FILE_ROWS).csv(path))


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """Read a delimited export back with every field as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = (spark.read.schema(schema).options(**_OPTIONS).option("sep", sep)
          .option("header", "true").option("multiLine", "true").option("mode", "FAILFAST")
          .csv(path))
    return df.na.fill("")


def export_delimited(df: DataFrame, path: str, sep: str = "\t") -> DataFrame:
    """Write ``df`` as delimited text and return the export read back."""
    write_delimited(df, path, sep)
    return read_delimited(df.sparkSession, path, df.columns, sep)
