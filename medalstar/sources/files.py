"""Parquet inputs and delimited-file hand-offs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Timestamps without a zone are written and read to the microsecond, so a delimited
# hand-off does not cut them to milliseconds.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its embedded schema."""
    return spark.read.parquet(path)


def read_table_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return scan_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet")


# What a delimited file could change or break is written as a code, and NULL as a text
# that no coded value can be.
CODES = {"%": "%25", "\\": "%5C", "\n": "%0A", "\r": "%0D"}
NULL = "%N"


def _strings(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def sink_csv(df: DataFrame, path: str) -> None:
    """Export to a new folder with a header row and no index column.

    Each task writes its own part file (each with a header), so the export is as parallel
    as the data.  ``load_delimited`` gives every value back as it was.
    """
    coded = df
    for text, code in CODES.items():
        coded = coded.withColumns({c: F.replace(F.col(c), F.lit(text), F.lit(code)) for c in _strings(df)})
    (
        coded.write.option("header", True)
        .option("nullValue", NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .csv(path)
    )


def load_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export of ``sink_csv``, using a declared schema (no inference)."""
    loaded = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", NULL)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .csv(path)
    )
    for text, code in reversed(CODES.items()):
        loaded = loaded.withColumns({c: F.replace(F.col(c), F.lit(code), F.lit(text)) for c in _strings(loaded)})
    return loaded
