"""Text helpers: coordinate parsing, keys for matching, length checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COORD_TYPE = "decimal(18,4)"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_coordinate(text: Column) -> Column:
    """Coordinate text as ``decimal(18,4)``, rounded half up.

    Surrounding white space is ignored; empty or non-numeric text (``n/a``,
    ``NaN``) gives NULL instead of failing the job.
    """
    return strip_space(text).try_cast(COORD_TYPE)


def char_length(text: Column) -> Column:
    """Length in Unicode code points, white space included."""
    return F.char_length(text)


def email_key(email: Column) -> Column:
    """An e-mail address trimmed and lower-cased; NULL when empty."""
    key = F.lower(strip_space(email))
    return F.when(key != "", key)


def phone_key(phone: Column, min_digits: int = 7) -> Column:
    """The digits of a phone number before any extension marker ``x``.

    NULL when fewer than ``min_digits`` digits remain, so short or partial
    numbers never link records.
    """
    head = F.regexp_extract(phone, r"^([^xX]*)", 1)
    digits = F.regexp_replace(head, r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)
