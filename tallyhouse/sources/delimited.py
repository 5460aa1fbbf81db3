"""Read and write RFC 4180-compatible CSV and TSV files that round-trip losslessly.

Null is written as an empty field and the empty string as a pair of quotes, so the files need no null sentinel.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SEPARATORS = {"csv": ",", "tsv": "\t"}

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # With the default value (NUL), the reader drops any NUL character that precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_delimited(
    df: DataFrame, path: str, file_format: str = "csv", partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new folder with one file per task, each with a header row."""
    df.write.options(**_DIALECT, sep=SEPARATORS[file_format]).partitionBy(
        *partition_by
    ).csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, file_format: str = "csv"
) -> DataFrame:
    """Read files written by ``write_delimited``."""
    # Without a distinct nullValue, Spark also reads the quoted empty string as null.
    reader = spark.read.options(
        **_DIALECT, sep=SEPARATORS[file_format], multiLine=True, nullValue=uuid4().hex
    )
    return reader.schema(schema).csv(path)
