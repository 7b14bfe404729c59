"""Normalized keys and hashes for comparing names, contact details and entire rows."""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

from bankflow.functions.rules import NON_ALPHANUMERIC_PATTERN

# Lowercase accented Latin letters and their unaccented equivalents.
_ACCENTED = "".join(
    c
    for c in map(chr, range(0xE0, 0x250))
    if c.islower() and unicodedata.normalize("NFD", c) != c
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null so that they never match as join keys."""
    return nullif(text, lit(""))


def name_key(name: Column) -> Column:
    """Normalize a name to lowercase ASCII letters and digits, or null if none remain."""
    return null_if_empty(lower(regexp_replace(name, NON_ALPHANUMERIC_PATTERN, "")))


def category_key(text: Column) -> Column:
    """Trim and lowercase a categorical value, such as a channel or country."""
    return lower(trim(text))


def _fold_case_and_accents(text: Column) -> Column:
    unaccented = regexp_replace(
        translate(lower(text), _ACCENTED, _UNACCENTED), r"[\u0300-\u036f]", ""
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(unaccented)


def tokenize_name(name: Column) -> Column:
    """Split a name in any script into lowercase, unaccented tokens, dropping initials and digits."""
    return regexp_extract_all(
        _fold_case_and_accents(name), lit(r"[\p{L}\p{M}]{2,}|\p{Lo}"), 0
    )


def address_key(address: Column) -> Column:
    """Lowercase an address and strip accents, whitespace and punctuation."""
    return null_if_empty(
        regexp_replace(_fold_case_and_accents(address), r"[^\p{L}\p{N}]", "")
    )


def merchant_key(name: Column) -> Column:
    """Lowercase and trim a merchant name, collapsing repeated spaces."""
    return regexp_replace(trim(lower(name)), " {2,}", " ")


def email_key(email: Column) -> Column:
    return null_if_empty(lower(trim(email)))


def phone_key(phone_number: Column) -> Column:
    return null_if_empty(regexp_replace(phone_number, "[^0-9]", ""))


def fingerprint(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit row hash for comparing versions of a record without shuffling their values.

    Collisions are too likely across all rows of a large table, so combine the hash with the key or use two seeds.
    Spark's hash skips nulls, so each column's null flag is also hashed to distinguish (x, null) from (null, x).
    """
    return expr(
        "xxhash64({}, {})".format(
            seed, ", ".join(f"{name} IS NULL, {name}" for name in columns)
        )
    )
