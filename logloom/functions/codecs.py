"""Wire codecs: UTF-8 strings and 8-byte big-endian signed longs, as column expressions.

Decoding never throws. Invalid UTF-8 is repaired with one U+FFFD per maximal invalid
subsequence (``make_valid_utf8``) and flagged; a long must be exactly 8 bytes. Null
bytes decode to null and are not malformed; empty text bytes decode to ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_utf8(text: Column) -> Column:
    """UTF-8 bytes of a string; null stays null, '' gives zero bytes."""
    return text.cast("binary")


def encode_long(n: Column) -> Column:
    """8-byte big-endian two's-complement bytes of a long."""
    return F.unhex(F.lpad(F.hex(n.cast("long")), 16, "0"))


def decode_utf8(raw: Column) -> Column:
    return F.make_valid_utf8(raw.cast("string"))


def utf8_malformed(raw: Column) -> Column:
    """True when non-null bytes are not valid UTF-8; false for null."""
    return F.coalesce(~F.is_valid_utf8(raw.cast("string")), F.lit(False))


def decode_long(raw: Column) -> Column:
    """The long held by exactly 8 big-endian bytes; null for any other length."""
    return F.when(F.octet_length(raw) == 8, F.conv(F.hex(raw), 16, -10).cast("long"))


def long_malformed(raw: Column) -> Column:
    return F.coalesce(F.octet_length(raw) != 8, F.lit(False))


CODECS = {
    "string": (encode_utf8, decode_utf8, utf8_malformed),
    "long": (encode_long, decode_long, long_malformed),
}
