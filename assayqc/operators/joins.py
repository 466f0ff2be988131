"""Lookup joins against the reference tables.

Reports enrich the activity logs (the large, growing side) with the small
reference tables. No join carries an unconditional broadcast hint: Spark's
planner broadcasts a side only when its size, estimated from file statistics
(``spark.sql.autoBroadcastJoinThreshold``) or measured at run time by adaptive
execution (``spark.sql.adaptive.autoBroadcastJoinThreshold``), is under the
threshold, and otherwise plans a sort-merge join. The reference tables hold
hundreds of rows, so they are broadcast and the log is never shuffled for
them; if they ever grew past the threshold the jobs would still run.

All keys compare null-safely: a missing key matches a missing key, as the
reports require. A key found twice on the right fans rows out, as a left join
does; nothing deduplicates silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _pairs(on):
    if isinstance(on, str):
        on = [on]
    return [(k, k) if isinstance(k, str) else tuple(k) for k in on]


def lookup_join(left: DataFrame, right: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``right`` onto ``left`` on null-safe equal keys, keeping left's key columns.

    ``on`` is a column name, or a list of names or (left_name, right_name)
    pairs. The right key columns are dropped; its other columns are appended.
    ``how`` is any Spark join type that keeps left columns ("left", "inner",
    "left_semi", "left_anti").
    """
    pairs = _pairs(on)
    renames = {rk: f"__rk{i}" for i, (_, rk) in enumerate(pairs)}
    right_cols = [c for c in right.columns if c not in renames]
    left_cols = left.columns
    clash = set(right_cols) & set(left_cols)
    if clash and how not in ("left_semi", "left_anti"):
        raise ValueError(f"lookup_join: columns on both sides: {sorted(clash)}")
    r = right.withColumnsRenamed(renames)
    cond = reduce(lambda a, b: a & b, [
        F.col(f"__l.{lk}").eqNullSafe(F.col(f"__r.__rk{i}")) for i, (lk, _) in enumerate(pairs)])
    joined = left.alias("__l").join(r.alias("__r"), cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.select(*[f"__l.{c}" for c in left_cols], *[f"__r.{c}" for c in right_cols])


def semi_join(dim: DataFrame, facts: DataFrame, on) -> DataFrame:
    """Rows of ``dim`` whose key occurs in ``facts`` (null-safe); fact repeats do not multiply rows.

    The fact side is reduced to its distinct keys first, so only a key set
    shuffles; the dimension side is broadcast when small.
    """
    pairs = _pairs(on)
    keys = facts.select(*[F.col(fk).alias(f"__fk{i}") for i, (_, fk) in enumerate(pairs)]).distinct()
    d = dim
    cond = reduce(lambda a, b: a & b, [
        F.col(f"__d.{dk}").eqNullSafe(F.col(f"__f.__fk{i}")) for i, (dk, _) in enumerate(pairs)])
    matched = keys.alias("__f").join(d.alias("__d"), cond, "inner").select("__d.*")
    return matched
