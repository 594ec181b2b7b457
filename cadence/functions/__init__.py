"""Column functions: pure ``Column -> Column`` helpers that stay in codegen."""

from cadence.functions.dates import calendar_parts, date_key, normalize_partial_date, parse_date_strict
from cadence.functions.hashing import NULL_SENTINEL, surrogate_hash
from cadence.functions.text import join_list, pluck, split_list, split_pieces
from cadence.functions.timestamps import parse_stamp, split_timestamp

__all__ = [
    "NULL_SENTINEL", "calendar_parts", "date_key", "join_list", "normalize_partial_date",
    "parse_date_strict", "parse_stamp", "pluck", "split_list", "split_pieces",
    "split_timestamp", "surrogate_hash",
]
