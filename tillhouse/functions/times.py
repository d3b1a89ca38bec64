"""Sale-time parsing and calendar attributes.

Sale times arrive as month-first text ``M/d/yyyy H:mm``.  The text is valid
only when it is exactly that: month 1-12 and day in one or two digits (the day
must exist in that month), a four-digit year, one space, hour 0-23 in one or
two digits, a colon and a two-digit minute.  The result is a wall-clock
``timestamp_ntz`` with zero seconds; no time zone is applied.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_TIME_PATTERN = r"\A(0?[1-9]|1[0-2])/[0-9]{1,2}/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9]\z"

# The same with an optional two-digit year and optional seconds; and year-first with every part at full length.
LOOSE_TIME_PATTERN = (r"\A(0?[1-9]|1[0-2])/[0-9]{1,2}/([0-9]{2}|[0-9]{4}) "
                      r"([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z")
YEAR_FIRST_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]\z"

# Months of each season, as the seasonal report groups them.
SEASONS = (("Spring", (3, 4, 5)), ("Summer", (6, 7, 8)), ("Fall", (9, 10, 11)),
           ("Winter", (12, 1, 2)))


def parse_sale_time(text: Column) -> Column:
    """timestamp_ntz of a valid sale-time text, else null.

    The fields are cut out with ``substring_index`` (no second regular
    expression) once the text is known to match the pattern.
    """
    cut = F.substring_index
    month = cut(text, "/", 1)
    day = cut(cut(text, "/", 2), "/", -1)
    year = cut(cut(text, " ", 1), "/", -1)
    hour = cut(cut(text, " ", -1), ":", 1)
    minute = cut(text, ":", -1)
    ts = F.try_make_timestamp_ntz(*[part.try_cast("int") for part in (year, month, day, hour, minute)],
                                  F.lit(0))
    return F.when(text.rlike(SALE_TIME_PATTERN), ts)


def parse_any_sale_time(text: Column) -> Column:
    """timestamp_ntz of a sale time in one of the other common forms too, else null.

    Outer spaces don't count.  Beside the usual form these are valid: a two-digit
    year (20yy), seconds, and ``yyyy-MM-dd HH:mm``.
    """
    core = F.trim(text)
    year_first = core.rlike(YEAR_FIRST_PATTERN)
    parts = F.split(core, "[-/ :]")
    year, month, day = (F.when(year_first, parts[a]).otherwise(parts[b]).try_cast("int") for a, b in ((0, 2), (1, 0), (2, 1)))
    full_year = F.when(~year_first & (F.length(parts[2]) == 2), year + 2000).otherwise(year)
    seconds = F.coalesce(F.get(parts, F.lit(5)).try_cast("int"), F.lit(0))
    ts = F.try_make_timestamp_ntz(full_year, month, day, parts[3].try_cast("int"), parts[4].try_cast("int"), seconds)
    return F.when(year_first | core.rlike(LOOSE_TIME_PATTERN), ts)


def weekend_flag(ts: Column) -> Column:
    """1 on Saturday or Sunday, else 0."""
    return F.dayofweek(ts).isin(1, 7).cast("int")


def half_of_year(month: Column) -> Column:
    return F.when(month <= 6, F.lit(1)).otherwise(F.lit(2))


def season(month: Column) -> Column:
    expr = None
    for name, months in SEASONS:
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def calendar_attributes(ts: Column) -> list[Column]:
    """The time dimension's calendar columns of a sale time."""
    month = F.month(ts)
    return [
        F.to_date(ts).alias("transaction_date"),
        weekend_flag(ts).alias("weekend"),
        F.date_format(ts, "HH:mm:ss").alias("time_of_day"),
        half_of_year(month).cast("int").alias("half_of_year"),
        month.cast("int").alias("month"),
        F.quarter(ts).cast("int").alias("quarter"),
        F.year(ts).cast("int").alias("year"),
    ]
