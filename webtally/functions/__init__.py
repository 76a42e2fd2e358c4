"""Column expressions shared by every operator."""

from webtally.functions.codec import (
    counter_bytes_to_long, counter_hex_to_long, counter_text_to_long,
    long_to_counter_bytes, long_to_counter_hex,
)
from webtally.functions.columns import (
    batch_of, compose_key, decimal_long, decode_utf8, default_user, digits_int, digits_long,
    field_at, fields, format_day, format_second, leading_field, ntz_epoch_micros,
    offset_seconds, parse_day, parse_event_time, parse_log_time, split_key, utc_offset_text,
)
from webtally.functions.tokens import token_array

__all__ = [
    "batch_of", "compose_key", "counter_bytes_to_long", "counter_hex_to_long",
    "counter_text_to_long", "decimal_long", "decode_utf8", "default_user", "digits_int",
    "digits_long", "field_at", "fields", "format_day", "format_second", "leading_field",
    "long_to_counter_bytes", "long_to_counter_hex", "ntz_epoch_micros", "offset_seconds",
    "parse_day", "parse_event_time", "parse_log_time", "split_key", "token_array",
    "utc_offset_text",
]
