"""Deterministic fixed-size sampling, independent of partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

SHORTLIST_MARGIN = 2


def sample_rows(
    rows: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Return a uniform sample of ``size`` rows, or all rows if there are fewer. ``keys`` must uniquely identify a row.

    Selects the rows with the lowest hash of key and seed. Prefiltering at a threshold just above the expected
    cutoff keeps thousands of tasks from each sending ``size`` rows to the final task. The threshold is raised
    if too few rows pass, so it never changes the sample.
    """
    if size < 1:
        raise ValueError("a sample needs at least one row")
    row_hash = xxhash64(*keys, lit(seed))
    normalized_hash = row_hash / 2.0**64 + 0.5
    threshold = SHORTLIST_MARGIN * size / max(rows.count(), 1)
    while threshold < 1 and rows.where(normalized_hash <= threshold).count() < size:
        threshold *= 4
    return rows.where(normalized_hash <= threshold).orderBy(row_hash, *keys).limit(size)
