"""Key and label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SHA-256 of the empty string: the key shared by NULL and '' names.
BLANK_NAME_KEY = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def hash_key(name: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 name, NULL read as ''; never NULL.

    Stores and suppliers have no id of their own, so the name is their identity
    and namesakes share one key.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.sha2(F.coalesce(c, F.lit("")), 256)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space, a NULL part skipped, '' if both are NULL."""
    return F.concat_ws(" ", first, last)
