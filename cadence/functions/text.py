"""List <-> text conversions used by the flat raw layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _regex_literal(text: str) -> str:
    # Java regex quoting, so the separator is matched literally.
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def pluck(items: Column | str, field: str) -> Column:
    """The ``field`` of every struct in an array, in order (null stays null)."""
    return F.transform(_as_col(items), lambda x: x[field])


def join_list(items: Column | str, sep: str = LIST_SEPARATOR, *,
              null_element: str | None = "", null_list: str | None = "") -> Column:
    """Join list elements with ``sep`` without escaping or trimming.

    ``null_element`` replaces a null element (``None`` skips it) and
    ``null_list`` is the result for a null list (``None`` keeps null).
    An empty list gives ``''``.
    """
    c = _as_col(items)
    joined = F.array_join(c, sep) if null_element is None else F.array_join(c, sep, null_element)
    return joined if null_list is None else F.coalesce(joined, F.lit(null_list))


def split_list(text: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """Split text on a literal separator: ``''`` gives ``[]``, null stays null."""
    c = _as_col(text)
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when(c == "", F.array().cast("array<string>"))
            .otherwise(F.split(c, _regex_literal(sep), -1)))


def split_pieces(items: Column | str, sep: str = ",") -> Column:
    """Split every element of a list on ``sep``, trim the pieces and drop empty ones."""
    pieces = F.flatten(F.transform(_as_col(items), lambda x: F.split(x, _regex_literal(sep), -1)))
    return F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p != "")
