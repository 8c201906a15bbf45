"""Column -> Column cleaning functions built from Spark SQL built-ins."""

from tillstar.functions.dates import DATE_FORMATS, parse_mixed_date
from tillstar.functions.nulls import NULL_TOKENS, null_tokens_to_null
from tillstar.functions.numbers import PLAIN_NUMBER, is_plain_number, parse_number
from tillstar.functions.text import EDGE_SPACE, strip_edges, title_case

__all__ = [
    "DATE_FORMATS",
    "EDGE_SPACE",
    "NULL_TOKENS",
    "PLAIN_NUMBER",
    "is_plain_number",
    "null_tokens_to_null",
    "parse_mixed_date",
    "parse_number",
    "strip_edges",
    "title_case",
]
