"""Array helpers evaluated inside one row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unordered_pairs(items: Column | str, left: str = "a", right: str = "b") -> Column:
    """Every pair of two different elements of one row's list, smaller first.

    The list is de-duplicated and sorted (byte order), so each pair appears
    once with ``left < right``. Pairs are built from one row's own list, whose
    length is bounded by the record, never from a group of rows.
    """
    arr = F.array_sort(F.array_distinct(F.col(items) if isinstance(items, str) else items))
    return F.flatten(F.transform(arr, lambda x, i: F.transform(
        F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))),
        lambda y: F.struct(x.alias(left), y.alias(right)))))
