"""Column expressions that decode and encode the change-capture wire formats.

All of them are built from Spark's own functions, so they run inside whole-stage
code generation, over whole tables, with no per-row Python.

Wire formats:

* a date is a count of days since 1970-01-01, as text in the raw layer;
* an amount of type ``NUMERIC(p, s)`` is the standard, padded base64 of the
  shortest big-endian two's-complement form of its unscaled integer
  (``AhMZnQ==`` is 348061.73, ``/w==`` is -0.01).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain integer: optional minus sign and decimal digits only.
PLAIN_INTEGER = r"^-?[0-9]+\z"

# Standard padded base64: characters of the standard alphabet followed by at most
# two '=' signs, the whole a multiple of four characters long.
BASE64_CHARS = r"^[A-Za-z0-9+/]*={0,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_date(c: Column | str) -> Column:
    """Day count held as text (or a number) -> ``date``; anything but a plain integer -> NULL."""
    text = _col(c).cast("string")
    return F.when(
        text.rlike(PLAIN_INTEGER),
        F.date_from_unix_date(text.try_cast("int")),
    )


def wire_decimal(c: Column | str, precision: int = 15, scale: int = 2) -> Column:
    """Base64 two's-complement amount -> ``decimal(precision, scale)``.

    NULL for NULL, empty, non-padded or non-standard base64, for more than eight
    bytes and for values outside the target precision. The sign is extended from
    the first byte and the scale is applied exactly, never through a double.
    """
    if precision > 18:
        raise ValueError("wire_decimal supports up to 8 bytes (precision 18)")
    text = _col(c)
    raw = F.try_to_binary(text, F.lit("base64"))
    n = F.octet_length(raw)
    padded_hex = F.rpad(F.hex(raw), 16, "0")
    # conv with a negative target base reads the 64 bits as a signed value; the
    # arithmetic shift then drops the padding while extending the sign.
    signed = F.call_function("shiftright", F.conv(padded_hex, 16, -10).cast("long"), F.lit(64) - n * 8)
    unit = "0." + "0" * (scale - 1) + "1" if scale else "1"
    scaled = signed.cast("decimal(19,0)") * F.lit(unit).cast(f"decimal({scale + 1},{scale})")
    size = F.length(text)
    valid = (size > 0) & (size % 4 == 0) & text.rlike(BASE64_CHARS) & (n >= 1) & (n <= 8)
    return F.when(valid, scaled.try_cast(f"decimal({precision},{scale})"))


def encode_wire_decimal(c: Column | str, scale: int = 2) -> Column:
    """``decimal`` -> standard padded base64 of its shortest two's-complement form."""
    unscaled = (_col(c) * F.lit(10**scale)).cast("long")
    magnitude = F.when(unscaled < 0, F.bitwise_not(unscaled)).otherwise(unscaled)
    nbytes = F.floor(F.length(F.bin(magnitude)) / 8) + 1
    # hex of a negative long is already its 16-digit two's complement.
    hex16 = F.lpad(F.hex(unscaled), 16, "0")
    return F.base64(F.unhex(hex16.substr(F.lit(17) - nbytes * 2, nbytes * 2)))


def unix_days(c: Column | str) -> Column:
    """``date`` -> days since 1970-01-01 (the wire form of a date)."""
    return F.unix_date(_col(c))


def day_key(c: Column | str) -> Column:
    """Date -> ``yyyy-MM-dd`` text, the grouping key of daily marts."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def month_key(c: Column | str) -> Column:
    """Date -> ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def table_from_topic(c: Column | str) -> Column:
    """``server.schema.table`` -> ``table`` (the last dot-separated segment)."""
    return F.substring_index(_col(c), ".", -1)


def sanitized_topic(c: Column | str) -> Column:
    """``server.schema.table`` -> ``server_schema_table``, a folder-friendly name."""
    return F.translate(_col(c), ".", "_")


def millis_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds -> UTC ``timestamp``."""
    return F.timestamp_millis(_col(c))


def body_text(c: Column | str = "value") -> Column:
    """Message bytes -> text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


# JSON string literals (unrolled and possessive, so long strings do not recurse).
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _without(t: Column, chars: str) -> Column:
    for ch in chars:
        t = F.replace(t, F.lit(ch), F.lit(""))
    return t


def _balanced(t: Column) -> Column:
    # Byte-level replace is much cheaper than translate or a regex here.
    return F.length(_without(t, "{[")) == F.length(_without(t, "}]"))


def is_json_object(text: Column | str) -> Column:
    """True when the text is one complete JSON object: valid JSON, an object at the root,
    nothing but white space after it, no duplicate keys.

    Spark's JSON readers stop after the first complete value, so trailing text (``{}}``)
    is caught by balancing braces and brackets outside string literals. The balance is
    first taken over the raw text (cheap); only text whose raw count is unbalanced, which
    is rare, is recounted with its string literals removed.
    """
    t = _col(text)
    # Valid JSON whose first character is '{' has an object at its root.
    # Read as a list, the text must have exactly one element: two objects in a row don't parse.
    listed = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    is_object = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull() & t.rlike(r"^\s*\{")
    # The two-argument rtrim takes the characters to trim first.
    ends_with_brace = F.call_function("rtrim", F.lit(" \t\n\r"), t).endswith("}")
    balanced = F.when(_balanced(t), F.lit(True)).otherwise(_balanced(F.regexp_replace(t, _JSON_STRING, "")))
    return F.when(is_object & ends_with_brace, balanced).otherwise(F.lit(False))
