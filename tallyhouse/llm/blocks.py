"""Partition a corpus into task-sized blocks for operators that make multiple passes over the text."""

import math
from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import FINGERPRINT_BITS
from tallyhouse.llm.columns import struct_excluding, text_or_empty

BLOCK_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 64

CogroupFunction = Callable[[pa.Table, pa.Table], pa.Table]


class DocumentBlocks:
    """Partitioned documents with columns ``block``, ``doc_id``, ``text`` and ``rest`` (a struct of all but ``text``).

    Block assignment depends only on a document's values, so recomputing a lost partition is deterministic. Every
    pass reuses the same shuffle output, so Spark writes it only once.
    """

    def __init__(self, documents: DataFrame, block_bytes: int):
        total_bytes = (
            documents.agg(
                F.sum(octet_length(text_or_empty()) + _ROW_OVERHEAD_BYTES)
            ).first()[0]
            or 0
        )
        # A prime block count avoids skew when IDs are allocated with a fixed stride.
        self.count = _next_prime(math.ceil(total_bytes / block_bytes))
        self.key_range = (1 << FINGERPRINT_BITS) // self.count + 1
        self._columns = documents.columns
        doc_id = col("doc_id").cast("long")
        self._rows = documents.select(
            pmod(coalesce(doc_id, xxhash64(text_or_empty())), self.count).alias(
                "block"
            ),
            doc_id.alias("doc_id"),
            col("text").cast("string").alias("text"),
            struct_excluding(documents, "text").alias("rest"),
        ).repartition("block")

    def each(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""
        return self._rows.groupBy("block").applyInArrow(func, schema)

    def each_with(
        self, other_df: DataFrame, func: CogroupFunction, schema: StructType | str
    ) -> DataFrame:
        """Cogroup each block with the ``other_df`` rows whose ``receiver`` matches it, and apply ``func``."""
        return (
            self._rows.groupBy("block")
            .cogroup(other_df.groupBy("receiver"))
            .applyInArrow(func, schema)
        )

    def rewrite(
        self, other_df: DataFrame, func: CogroupFunction, schema: str
    ) -> DataFrame:
        """Rebuild documents via ``each_with``. ``func`` must return ``rest`` followed by the ``schema`` columns."""
        output_schema = StructType(
            [self._rows.schema["rest"], *StructType.fromDDL(schema)]
        )
        # Spark passes timestamps in the session time zone but requires them to be returned in UTC.
        arrow_schema = to_arrow_schema(output_schema)
        rewritten_df = self.each_with(
            other_df,
            lambda block, rows: func(block, rows).cast(arrow_schema),
            output_schema,
        )
        columns = {
            name.lower(): col("rest")[name].alias(name) for name in self._columns
        }
        return rewritten_df.select(
            *(columns | {name: col(name) for name in rewritten_df.columns[1:]}).values()
        )


def _next_prime(minimum: int) -> int:
    return next(
        n
        for n in count(max(minimum, 2))
        if all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
    )
