"""Join helpers: size-checked broadcast and null-safe key joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by these helpers.
# Beyond it the join is left to the planner (shuffle join, with AQE free to
# switch to a broadcast at run time if the shuffled side turns out small).
BROADCAST_MAX_ROWS = 2_000_000


def fits(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check is bounded even when the
    side is large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, cache: bool = False) -> DataFrame:
    """Hint a broadcast only when the side's size is proven small.

    With ``cache`` the side is persisted before it is counted, so the rows
    computed for the check are the rows broadcast; worth it when the same
    side is reused across many reports in one session (identical plans share
    one cache entry).  For a single report recomputing a small side is
    cheaper than building the cache.  A side that turns out too large is
    released and left to the planner.
    """
    if cache:
        df = df.persist()
    if fits(df, max_rows):
        return F.broadcast(df)
    if cache:
        df.unpersist()
    return df


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition treating NULL key parts as equal to each other."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping one copy of the keys."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        keep = [F.coalesce(left[k], r[f"__r_{k}"]).alias(k) for k in keys]
    else:
        keep = [left[k] for k in keys]
    rest = [c for c in left.columns if c not in keys]
    rest_r = [c for c in right.columns if c not in keys]
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return out
    return out.select(*keep, *[left[c] for c in rest], *[r[c] for c in rest_r])


def as_of_join(facts: DataFrame, dim: DataFrame, keys: list[str], fact_date: str,
               valid_from: str = "valid_from", valid_to: str = "valid_to", how: str = "left") -> DataFrame:
    """Attach the dimension row valid on each fact's date (keyed range join).

    The join is an equi join on ``keys`` with the date range as an extra
    condition, so rows meet only within their key; the dimension is
    broadcast when its size is proven small.  A NULL ``valid_to`` is open.
    """
    d = dim.select(*[F.col(k).alias(f"__d_{k}") for k in keys],
                   *[c for c in dim.columns if c not in keys])
    d = maybe_broadcast(d)
    cond = None
    for k in keys:
        c = facts[k] == d[f"__d_{k}"]
        cond = c if cond is None else cond & c
    cond = cond & (facts[fact_date] >= d[valid_from]) & (
        d[valid_to].isNull() | (facts[fact_date] <= d[valid_to]))
    out = facts.join(d, cond, how)
    return out.drop(*[f"__d_{k}" for k in keys])
