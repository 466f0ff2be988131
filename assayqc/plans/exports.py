"""What changed between two exports of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_exports(older: DataFrame, newer: DataFrame, key: str = "log_seq") -> DataFrame:
    """(key, change, changed_columns) of every key that was added, removed or changed.

    Columns are bound by name; one that only an export has counts as missing in the other. Missing values equal each
    other, as NaN does; text compares exactly. Rows of one key within an export are copies, and their number does not
    matter. Each export is shuffled once, by its key. Rows without a key cannot be matched and are left out.
    """
    names = sorted({*older.columns, *newer.columns} - {key})

    def rows(df: DataFrame, side: str) -> DataFrame:
        values = [F.col(f"`{c}`") if c in df.columns else F.lit(None) for c in names]
        return (df.where(F.col(f"`{key}`").isNotNull())
                .select(F.col(f"`{key}`").alias("key"), *[v.alias(f"{side}{i}") for i, v in enumerate(values)])
                .dropDuplicates(["key"]).withColumn(f"{side}_has", F.lit(True)))

    both = rows(older, "older").join(rows(newer, "newer"), "key", "full")
    differ = F.filter(F.array(*[F.when(~F.col(f"older{i}").eqNullSafe(F.col(f"newer{i}")), F.lit(c)) for i, c in enumerate(names)]),
                      lambda c: c.isNotNull())
    change = (F.when(F.col("older_has").isNull(), "added").when(F.col("newer_has").isNull(), "removed")
              .when(F.size(differ) > 0, "changed"))
    return (both.select(F.col("key").alias(key), change.alias("change"), differ.alias("differ")).where("change is not null")
            .select(key, "change", F.when(F.col("change") == "changed", F.col("differ")).alias("changed_columns")))
