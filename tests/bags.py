"""Order-insensitive comparison of collected rows (NULLs and arrays included)."""

from collections import Counter


def _hashable(v):
    if isinstance(v, list):
        return tuple(_hashable(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _hashable(x)) for k, x in v.items()))
    return v


def bag(df):
    return Counter(tuple(_hashable(v) for v in r) for r in df.collect())
