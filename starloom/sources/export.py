"""CSV export of warehouse tables in the warehouse's text formats.

NULL is an empty unquoted field and the empty string a quoted empty field;
booleans are ``t``/``f``; decimals keep their full scale; dates are
``yyyy-MM-dd``; timestamps are ``yyyy-MM-dd HH:mm:ss`` with a fraction only
when it is not zero, without trailing zeros. Text is written as stored and
quoted when it holds a comma, quote or line break. Executors write the part
files; nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, TimestampNTZType, TimestampType

from starloom.sources.landing import EMPTY_FIELD_MARKER
from starloom.sources.schemas import text_schema

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def as_export_text(df: DataFrame) -> DataFrame:
    """Every column rendered as the text the export writes."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, BooleanType):
            text = F.when(c, F.lit("t")).when(~c, F.lit("f"))
        elif isinstance(t, (TimestampNTZType, TimestampType)):
            # The cast writes a fraction only when there is one and never shifts zone-less times.
            text = c.cast("string")
        elif isinstance(t, DateType):
            text = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(t, StringType):
            text = c
        else:
            text = c.cast("string")
        cols.append(text.alias(field.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a folder of CSV part files with header, in export text formats."""
    as_export_text(df).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_export(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an export back with every column as text (NULL and '' kept apart)."""
    from starloom.sources.landing import CSV_READ_OPTIONS

    df = spark.read.schema(text_schema(columns)).options(**CSV_READ_OPTIONS, multiLine=True).csv(path)
    return df.select(
        *[F.when(F.col(c) == F.lit(EMPTY_FIELD_MARKER), F.lit("")).otherwise(F.col(c)).alias(c) for c in columns]
    )


def export_tables(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Export each table to ``<root>/<name>``, one folder of CSV files with header per table."""
    return {name: export_csv(df, f"{root.rstrip('/')}/{name}") for name, df in tables.items()}
