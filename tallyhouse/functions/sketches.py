"""Spark SQL expressions for approximate distinct counts using HyperLogLog sketches."""

# 2^14 registers: about 16 KB per sketch at most, and a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def to_sketch_input(value: str) -> str:
    """Hash a value of any non-map type to an integer that a sketch accepts, preserving nulls."""
    return f"IF({value} IS NULL, NULL, xxhash64({value}))"


def distinct_sketch(value: str) -> str:
    """Aggregate non-null integers or strings into a sketch."""
    return f"hll_sketch_agg({value}, {SKETCH_LG_CONFIG_K})"


def merge_sketches(sketch: str) -> str:
    """Aggregate sketches into their union. A value present in several sketches is counted once."""
    return f"hll_union_agg({sketch})"


def estimate_distinct(sketch: str, at_most: str) -> str:
    """Estimate a sketch's distinct count, capped at the known upper bound ``at_most``."""
    return f"least(coalesce(hll_sketch_estimate({sketch}), 0), {at_most})"
