"""Counting wells when the log holds repeated export rows.

Rows that share a ``log_seq`` are copies of one export row, so "wells" means
distinct log positions. Rather than several ``count(DISTINCT ...)`` aggregates
(which Spark expands into one copy of every row per distinct expression), the
count runs in two hash aggregations: first one row per (group, log_seq) with
the flags of that well, then plain counts and sums per group. Both stages
combine map-side, and the first shuffle is keyed by the log position as well,
so a hot instrument or code spreads over all reducers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_wells(df: DataFrame, keys, flags: dict[str, Column] | None = None,
                total: str = "wells", id_col: str = "log_seq") -> DataFrame:
    """Per group of ``keys``: distinct ``id_col`` as ``total``, plus one count per flag.

    ``flags`` maps an output name to a boolean condition; a well counts for it
    when the condition holds on the well's row (a null condition does not
    count). Counts are bigint.
    """
    flags = flags or {}
    keys = list(keys)
    if flags:
        per_well = df.groupBy(*keys, id_col).agg(
            *[F.max(F.coalesce(cond, F.lit(False)).cast("int")).alias(name) for name, cond in flags.items()])
    else:
        per_well = df.select(*keys, id_col).distinct()
    aggs = [F.count(F.lit(1)).alias(total)]
    aggs += [F.sum(name).cast("bigint").alias(name) for name in flags]
    if keys:
        return per_well.groupBy(*keys).agg(*aggs)
    return per_well.agg(*aggs)
