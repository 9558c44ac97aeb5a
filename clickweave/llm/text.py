"""Column expressions on text shared by the document operators.

White space means the six ASCII characters space, tab, line feed, vertical tab, form feed
and carriage return; a word is a run of anything else. A null text has no words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case; every other letter stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def utf8_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def utf8_crc32(text: Column) -> Column:
    """Unsigned CRC-32 of a text's UTF-8 bytes; a null text counts as empty."""
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))
