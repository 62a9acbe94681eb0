"""Column expressions: trading days, exchange offsets, hashing, JSON fields.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange classes by symbol suffix, with the fixed UTC offset of each
# exchange and its regular session in local time (hh:mm).
EXCHANGES = {
    ".SA": {"offset": "-03:00", "seconds": -3 * 3600, "session": ("10:00", "17:00")},
    ".T": {"offset": "+09:00", "seconds": 9 * 3600, "session": ("09:00", "15:00")},
    "none": {"offset": "-05:00", "seconds": -5 * 3600, "session": ("09:30", "16:00")},
}

# Unicode-aware strip of leading and trailing whitespace (tab, CR, LF,
# no-break space and the other Unicode spaces).
_STRIP_PATTERN = r"(?U)^\s+|\s+$"
_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text is kept."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def trading_day(c: str | Column) -> Column:
    """The date written in the first ten characters of a raw ``Date`` text.

    The exchange offset that follows is ignored on purpose: the bar of
    ``2024-12-03 00:00:00+09:00`` belongs to 3 December.  The result is null
    when the prefix is not a valid ``yyyy-MM-dd`` date and does not depend on
    the session time zone.
    """
    prefix = F.substring(_col(c), 1, 10)
    return F.when(prefix.rlike(_DAY_PATTERN), prefix.try_cast("date"))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so it never wins a max or poisons a sum."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def exchange_class(symbol: str | Column) -> Column:
    """'.SA', '.T' or 'none', from the symbol suffix."""
    s = _col(symbol)
    return (F.when(s.endswith(".SA"), F.lit(".SA"))
            .when(s.endswith(".T"), F.lit(".T"))
            .otherwise(F.lit("none")))


def offset_seconds(symbol: str | Column) -> Column:
    """Fixed UTC offset of the symbol's exchange, in seconds."""
    s = _col(symbol)
    return (F.when(s.endswith(".SA"), F.lit(EXCHANGES[".SA"]["seconds"]))
            .when(s.endswith(".T"), F.lit(EXCHANGES[".T"]["seconds"]))
            .otherwise(F.lit(EXCHANGES["none"]["seconds"])))


def offset_text(symbol: str | Column) -> Column:
    """Fixed UTC offset of the symbol's exchange, as '+hh:mm' text."""
    s = _col(symbol)
    return (F.when(s.endswith(".SA"), F.lit(EXCHANGES[".SA"]["offset"]))
            .when(s.endswith(".T"), F.lit(EXCHANGES[".T"]["offset"]))
            .otherwise(F.lit(EXCHANGES["none"]["offset"])))


def local_seconds(ts: str | Column, symbol: str | Column) -> Column:
    """Seconds since the epoch on the exchange's local wall clock."""
    return F.unix_seconds(_col(ts)) + offset_seconds(symbol)


def local_day(ts: str | Column, symbol: str | Column) -> Column:
    """Exchange-local calendar date of a UTC instant (time-zone independent)."""
    return F.date_from_unix_date(
        F.floor(local_seconds(ts, symbol) / F.lit(86400)).cast("int"))


def keyed_hash(seed, purpose: str, symbol: str | Column, day: str | Column) -> Column:
    """A repeatable 32-bit draw keyed by seed, purpose, symbol and day.

    First eight hex digits of MD5('seed|purpose|symbol|yyyy-MM-dd') read as a
    non-negative integer.  Unlike ``rand(seed)`` it does not change with
    partitioning or retries, so a recomputed task gives the same values.
    """
    key = F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), _col(symbol),
                      _col(day).cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def trade_value(quantity: str | Column, close: str | Column) -> Column:
    """quantity * close; ``+ 0.0`` turns a zero-quantity -0.0 into 0.0."""
    return _col(quantity) * _col(close) + F.lit(0.0)


def gain(side: str | Column, quantity: str | Column, open_: str | Column,
         close: str | Column) -> Column:
    """Gain of a trade: a sale earns the day's move, anything else costs its value.

    Only the exact text 'sell' takes the first branch; 'SELL', ' sell', other
    text and null all count as purchases.
    """
    q, o, c = _col(quantity), _col(open_), _col(close)
    return (F.when(_col(side) == F.lit("sell"), q * (c - o) + F.lit(0.0))
            .otherwise(-(q * c) + F.lit(0.0)))


def is_json_object(payload_map: str | Column) -> Column:
    """True when the payload parsed to a JSON object (see ``profile_map``)."""
    return _col(payload_map).isNotNull()


def profile_map(payload: str | Column) -> Column:
    """Parse a provider payload into a string map; null unless a JSON object.

    Numbers keep the text they were written with (1200, 164000.0), strings have
    their escapes decoded, and nested values stay as JSON text.  The payload is
    read as the only element of an array, which rejects text after the object
    and a second object; single quotes aren't JSON either.
    """
    one = F.from_json(F.concat(F.lit("["), _col(payload), F.lit("]")), "array<map<string,string>>",
                      {"allowSingleQuotes": "false"})
    return F.when(F.size(one) == 1, F.try_element_at(one, F.lit(1)))


def profile_field(payload_map: str | Column, key: str, default: str | None = "N/A") -> Column:
    """A profile key's value, with ``default`` for a missing or null key."""
    value = F.try_element_at(_col(payload_map), F.lit(key))
    return value if default is None else F.coalesce(value, F.lit(default))
