"""Price text to decimal.

Feeds carry prices such as ``129.99$``, ``$129.99`` or `` 129.99$ ``.  Every
``$`` is removed, then outer white space; what remains must be one to eight
digits, optionally a point and one or two digits.  Anything else (thousands
separators, words, double points, empty text) is not a price.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits before the point (1-8) keep every value inside decimal(10,2).
PRICE_PATTERN = r"\A[0-9]{1,8}(\.[0-9]{1,2})?\z"
OUTER_SPACE = r"^\s+|\s+$"


def price_core(text: Column) -> Column:
    """The price text without any ``$`` and without outer white space."""
    return F.regexp_replace(F.translate(text, "$", ""), OUTER_SPACE, "")


def parse_price(text: Column) -> Column:
    """decimal(10,2) value of a price text, or null when it is not a price."""
    core = price_core(text)
    return F.when(core.rlike(PRICE_PATTERN), core.try_cast("decimal(10,2)"))
