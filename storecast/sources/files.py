"""CSV extracts: reading arrived sales files and publishing table extracts.

Extracts use a header line, commas, double quotes around fields that need
them with inner quotes doubled, and keep leading and trailing white space.
Zoneless times are written as ``yyyy-MM-dd HH:mm:ss`` so they read back as
the same wall-clock time in any session zone.  An extract is a folder of
part files (each with the header), written in parallel; bulk loaders take
the folder as a prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast import schemas

NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Reading also accepts a bare date (midnight), as sales files often carry.
NTZ_READ_FORMAT = "yyyy-MM-dd[ HH:mm:ss]"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampNTZFormat": NTZ_FORMAT,
}

WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
    "timestampNTZFormat": NTZ_READ_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def extract_path(folder: str, prefix: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{prefix}{name}"


def write_csv_extract(df: DataFrame, folder: str, prefix: str, name: str) -> str | None:
    """Write ``df`` as a CSV extract at ``folder/prefix+name``, replacing an old one.

    Writes nothing and returns None when ``df`` has no rows.
    """
    if df.isEmpty():
        return None
    path = extract_path(folder, prefix, name)
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return path


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an extract back with a fixed schema, columns bound by position."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_sales_files(spark: SparkSession, path: str) -> DataFrame:
    """Arrived sales CSV files in the extract layout, one file per batch.

    Columns bind by position to the six sales columns, whatever the header
    says.  ``file_name`` is the file's name and ``landed_at`` its
    modification time.  A value that does not parse becomes NULL, so a bad
    ``order_id`` makes the file fail validation; invalid bytes in text
    become U+FFFD while the row is kept.
    """
    df = (spark.read.schema(schemas.SALES_ORDER).options(**READ_OPTIONS)
          .option("multiLine", "false").csv(path))
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *schemas.SALES_COLUMNS)
