"""CSV and Parquet readers and writers.

One CSV dialect is used for writing and reading (quoted fields, doubled quotes,
header line) so values with separators, quotes or newlines survive a round
trip. ``multiLine`` is off unless asked for, because such files cannot be split
across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_DIALECT = {"quote": '"', "escape": '"', "header": "true"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    multiline: bool = False,
    encoding: str = "UTF-8",
    null_value: str = "",
) -> DataFrame:
    """Read headed CSV from a file, a directory of part files or a glob.

    With ``schema`` the columns are typed as declared and no inference pass
    runs; without it types are inferred, which costs one extra scan.
    ``null_value`` is the text standing for NULL; with the default (empty)
    an empty text cannot be told from NULL, so files written by
    :func:`write_csv` for a later read back should use a marker such as ``\\N``.
    """
    reader = (
        spark.read.options(**_DIALECT)
        .option("nullValue", null_value)
        .option("emptyValue", "")
        .option("sep", sep)
        .option("multiLine", str(bool(multiline)).lower())
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, sep: str = ",", null_value: str = "") -> None:
    """Replace the directory ``path`` with headed CSV part files.

    ``single_file`` funnels all rows through one task; use it only for small
    exports that a person opens by hand. Empty texts are written as ``""``
    and NULLs as ``null_value``.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(**_DIALECT)
        .option("nullValue", null_value)
        .option("emptyValue", '""')
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
