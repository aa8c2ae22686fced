"""Reshaping nested records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType


def _leaves(schema: StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    out = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, StructType):
            out.extend(_leaves(field.dataType, path))
        else:
            out.append(path)
    return out


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Objects at every depth become columns named by their path (``a.b.c``); arrays stay whole.

    A NULL object gives NULL leaves. Two paths with the same flat name are an error.
    """
    paths = _leaves(df.schema)
    names = [sep.join(p) for p in paths]
    if len(set(names)) != len(names):
        raise ValueError("flattened column names collide")

    def leaf(path: tuple[str, ...]) -> Column:
        col = F.col(f"`{path[0]}`")
        for part in path[1:]:
            col = col.getField(part)
        return col

    return df.select(*[leaf(p).alias(n) for p, n in zip(paths, names)])


def expand_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace the rows by the fields of one struct column, dropping the envelope around it."""
    return df.select(f"`{column}`.*")
