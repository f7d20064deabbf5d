"""House-number keys and house-number arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def house_key(c: Column | str, profile: str = "digits") -> Column:
    """House key of ``c`` under ``profile``. NULL stays NULL.

    ``basic``: trimmed and upper-cased.
    ``compact``: hyphens and whitespace removed.
    ``first``: trimmed, then the text before the first hyphen.
    ``digits`` (default): trimmed, digits only, leading zeros removed; may be empty.
    """
    c = F.col(c) if isinstance(c, str) else c
    if profile == "basic":
        return F.upper(F.trim(c))
    if profile == "compact":
        return F.regexp_replace(c, r"[-\s]", "")
    if profile == "first":
        return F.substring_index(F.trim(c), "-", 1)
    if profile == "digits":
        return F.regexp_replace(F.regexp_replace(F.trim(c), "[^0-9]", ""), "^0+", "")
    raise ValueError(f"unknown house profile {profile!r}")


def house_number(key: Column) -> Column:
    """A house key read as a 64-bit whole number; NULL when it is not one."""
    return key.try_cast("bigint")


def house_gap(a: Column, b: Column) -> Column:
    """Absolute gap between two house keys; NULL unless both are 64-bit numbers."""
    return F.abs(F.try_subtract(house_number(a), house_number(b)))


def same_side(a: Column, b: Column) -> Column:
    """True when both house keys are whole numbers of equal parity."""
    return F.pmod(house_number(a), F.lit(2)) == F.pmod(house_number(b), F.lit(2))
