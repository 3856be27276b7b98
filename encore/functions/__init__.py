"""Column expressions shared by the batch and streaming jobs."""

from encore.functions.fields import field, split_fields
from encore.functions.text import decode_utf8, is_utf8, pair_text
from encore.functions.windows import sliding_window, tumbling_window

__all__ = [
    "decode_utf8",
    "field",
    "is_utf8",
    "pair_text",
    "sliding_window",
    "split_fields",
    "tumbling_window",
]
