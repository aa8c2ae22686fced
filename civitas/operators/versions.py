"""Compare two versions of a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def compare_versions(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys whose rows differ: ``change`` is 'added', 'removed' or 'changed', with the names of the changed columns.

    Both versions need the same columns, in any order; values compare exactly, and two nulls are equal. Keys with
    equal rows give no row. The job fails where a key is null or repeated in a version. Map columns can't be compared.
    Each version is shuffled on the keys once, or not at all if it was grouped by them before.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError(f"the versions differ in their columns: {sorted(set(old.columns) ^ set(new.columns))}")
    missing = [k for k in keys if k not in old.columns]
    if missing or not keys:
        raise ValueError(f"no such key columns: {missing}")
    values = sorted(c for c in old.columns if c not in keys)
    # Fixed inner names, so that columns of any name can be compared.
    key = [f"k{i}" for i in range(len(keys))]

    def side(version: DataFrame, name: str) -> DataFrame:
        row = F.struct(F.lit(True).alias("present"), *[F.col(f"`{c}`").alias(f"v{i}") for i, c in enumerate(values)])
        rows = version.select(*[F.col(f"`{c}`").alias(k) for c, k in zip(keys, key)], row.alias("row"))
        # One row for each key, so that a key with many rows in both versions isn't multiplied before the job fails.
        return rows.groupBy(*key).agg(F.count(F.lit(1)).alias(f"n_{name}"), F.first("row").alias(name))

    both = side(old, "old").join(side(new, "new"), key, "full")
    no_names = F.array().cast("array<string>")
    differing = [F.when(~F.col(f"old.v{i}").eqNullSafe(F.col(f"new.v{i}")), F.lit(c)) for i, c in enumerate(values)]
    names = F.array_compact(F.array(*differing)) if differing else no_names
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    change = (
        F.when(has_null, F.raise_error(F.lit("a key is null")).cast("string"))
        .when(F.greatest("n_old", "n_new") > 1, F.raise_error(F.concat(F.lit("repeated key: "), F.to_json(F.struct(*key)))).cast("string"))
        .when(F.col("n_old").isNull(), "added").when(F.col("n_new").isNull(), "removed").when(F.size("names") > 0, "changed")
    )
    compared = both.withColumn("names", names).withColumn("change", change).where(F.col("change").isNotNull())
    return compared.select(
        *[F.col(k).alias(c) for c, k in zip(keys, key)], "change",
        F.when(F.col("change") == "changed", F.col("names")).otherwise(no_names).alias("changed_columns"),
    )
