"""Headed CSV export and re-import that round-trips every value.

Writing keeps outer whitespace (Spark trims it by default), doubles quotes,
keeps microseconds of timestamps and quotes values holding line breaks.
Reading uses the table's schema (no inference), multi-line records, and then
turns the missing-value tokens '', 'n/a', 'null' and 'nan' (any case) into
NULL. Each table is its own folder of part files of a limited number of rows, so
reads stay parallel across files even though a multi-line file is not split.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

log = logging.getLogger(__name__)

# Text values read back as NULL (compared ignoring case).
MISSING_TOKENS = ("", "n/a", "null", "nan")

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
    # About 70 MB of wage rows.
    "maxRecordsPerFile": "250000",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, compressed: bool = False) -> None:
    """Write one headed CSV folder, replacing it. ``single_file`` is for small sorted reports, ``compressed`` gives gzip files."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_WRITE_OPTIONS, compression="gzip" if compressed else "none").csv(path)


def count_csv_rows(spark: SparkSession, path: str) -> int:
    """Data rows of a folder written by :func:`write_csv`."""
    return spark.read.options(**_READ_OPTIONS).csv(path).count()


def csv_sink(tables: Mapping[str, DataFrame], output_dir: str) -> dict[str, str]:
    """Write each named table as its own CSV folder; empty tables are skipped with a warning."""
    written = {}
    for name, df in tables.items():
        if df.isEmpty():
            log.warning("table %s is empty; not writing it", name)
            continue
        path = f"{output_dir.rstrip('/')}/{name}"
        write_csv(df, path)
        written[name] = path
    return written


def null_missing_tokens(df: DataFrame) -> DataFrame:
    """Text cells equal to a missing-value token, ignoring case, become NULL."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(~F.lower(c).isin(*MISSING_TOKENS), c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder with a known schema, then apply the missing-value tokens."""
    raw = spark.read.options(**_READ_OPTIONS).schema(schema).csv(path)
    return null_missing_tokens(raw)
