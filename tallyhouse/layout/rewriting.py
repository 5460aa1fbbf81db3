"""Validate and publish folder rewrites, which must preserve exactly the same rows."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.money import total
from tallyhouse.functions.text import quoted
from tallyhouse.layout.health import list_data_files
from tallyhouse.session import run_concurrently
from tallyhouse.sources.stored import StoredTable


class RowsChangedError(RuntimeError):
    """Raised when rewritten files contain different rows from their source files. The rewrite is not published."""


class RewriteResult(NamedTuple):
    """The number of files removed and added by a rewrite."""

    files_removed: int = 0
    files_added: int = 0


def publish_rewrite(
    table: StoredTable,
    replaced: Sequence[str],
    staged: Sequence[str],
    **properties: Any,
) -> RewriteResult:
    """Swap the ``replaced`` folders for the ``staged`` ones after verifying that they contain the same rows."""
    rows_match, *file_counts = run_concurrently(
        table.spark,
        lambda: have_same_rows(table.read(replaced), table.read(staged)),
        list_data_files(table, replaced).count,
        list_data_files(table, staged).count,
    )
    if not rows_match:
        raise RowsChangedError(
            f"new folders in {table.root} differ from those that they were to replace"
        )
    table.swap(replaced, staged, **properties)
    return RewriteResult(*file_counts)


def have_same_rows(before_df: DataFrame, after_df: DataFrame) -> bool:
    """Compare row counts and sums of row hashes. The check is order-independent and avoids shuffling rows."""
    # xxhash64 rejects maps and skips nulls, so serialize maps to JSON and add a null flag per column.
    hash_inputs = ", ".join(
        f"{f'to_json({quoted(name)})' if 'map<' in data_type else quoted(name)}, {quoted(name)} IS NULL"
        for name, data_type in before_df.dtypes
    )
    digest = f"shiftright(xxhash64({hash_inputs}), 24)"
    signed_df = before_df.selectExpr("1 AS side", f"{digest} AS digest").union(
        after_df.selectExpr("-1", f"-{digest}")
    )
    return not any(signed_df.selectExpr("sum(side)", total("digest", places=0)).first())
