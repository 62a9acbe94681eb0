"""Column expressions shared by the operators."""

from tickvault.functions.columns import (
    exchange_class,
    gain,
    is_json_object,
    keyed_hash,
    local_day,
    nan_to_null,
    offset_seconds,
    offset_text,
    profile_field,
    profile_map,
    strip_unicode,
    trade_value,
    trading_day,
)

__all__ = [
    "exchange_class", "gain", "is_json_object", "keyed_hash", "local_day",
    "nan_to_null", "offset_seconds", "offset_text", "profile_field", "profile_map",
    "strip_unicode", "trade_value", "trading_day",
]
