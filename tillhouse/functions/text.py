"""Text rules of the master schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """True when the text is null or only white space."""
    return text.isNull() | text.rlike(r"^\s*$")


def too_long(text: Column, limit: int) -> Column:
    """True when the text has more than ``limit`` characters (code points)."""
    return F.char_length(text) > F.lit(limit)
