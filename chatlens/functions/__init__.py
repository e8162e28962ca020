"""Column-level building blocks shared by every analysis."""

from chatlens.functions.calendar import (hour_label, localize, month_label,
                                         parse_utc_timestamp, timestamp_reject_reason)
from chatlens.functions.identifiers import (blank_to_null, channel_id_from_path,
                                            strip_leading_zeros)
from chatlens.functions.text import (code_points, letter_count, lowered_length,
                                     message_length, tokenize, word_count)

__all__ = [
    "blank_to_null", "channel_id_from_path", "code_points", "hour_label", "letter_count",
    "localize", "lowered_length", "message_length", "month_label", "parse_utc_timestamp",
    "strip_leading_zeros", "timestamp_reject_reason", "tokenize",
    "word_count",
]
