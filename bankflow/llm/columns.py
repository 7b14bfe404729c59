"""Column expressions shared by the text operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses ``lower``, which is much faster and gives the same result."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return regexp_count(empty_if_null(text), lit(WORD_PATTERN)).cast("long")


def is_held_out(num_folds: int) -> Column:
    """Flag about one in ``num_folds`` documents using a portable CRC32 of ``doc_id``. Null IDs are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return the columns whose lowercased names are not in ``excluded``, quoted to allow special characters."""
    return [
        col("`{}`".format(name.replace("`", "``")))
        for name in df.columns
        if name.lower() not in excluded
    ]


def pack_row(df: DataFrame, *excluded: str) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(*columns_except(df, *excluded)).alias("row")
