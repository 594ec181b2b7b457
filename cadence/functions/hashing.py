"""Hash keys over several columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a null column inside a hashed key; hashes must match
# keys produced by the common dbt surrogate-key macro, which uses this value.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def surrogate_hash(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the columns as text, joined by ``-``.

    Booleans render as ``true``/``false`` and numbers in decimal; each null
    becomes :data:`NULL_SENTINEL`.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"),
                        F.lit(NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
