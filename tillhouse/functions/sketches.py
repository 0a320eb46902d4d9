"""Approximate distinct counts in bounded memory using HyperLogLog sketches."""

# 2 ** 14 registers take at most 16 KiB and have a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def distinct_sketch(value: str) -> str:
    """Aggregate non-null values of any type into a HyperLogLog sketch."""
    return f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {HLL_LG_CONFIG_K})"


def distinct_estimate(value: str) -> str:
    """Build an aggregate expression that estimates the number of distinct non-null values."""
    return f"hll_sketch_estimate({distinct_sketch(value)})"
