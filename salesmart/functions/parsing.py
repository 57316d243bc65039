"""Column expressions that turn extract text into typed values.

Extract lines arrive as text.  Parsing never raises: an empty field or a value
that does not parse becomes null, and the line then counts as incomplete.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six sales fields of an extract line, in file order.
SALES_FIELDS = ("customer_id", "product_id", "quantity", "sale_amount", "region", "sale_time")

# Timestamps in the extracts are written as 'yyyy-MM-dd HH:mm:ss', no zone.
SALE_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Price-list prices: digits, a decimal comma and exactly two digits ('1419,90').
COMMA_PRICE_REGEX = r"^[0-9]+,[0-9]{2}$"

# Whole numbers written with ASCII digits only (populations).
DIGITS_REGEX = r"^[0-9]+$"

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: str | Column) -> Column:
    """Text to bigint; null when it is not an integer (a lone space included)."""
    return _col(c).try_cast("bigint")


def parse_int(c: str | Column) -> Column:
    return _col(c).try_cast("int")


def parse_money(c: str | Column) -> Column:
    """Text to decimal(18,2), rounding half up ('299.70000000000005' -> 299.70).

    A decimal comma does not parse.
    """
    return _col(c).try_cast(MONEY)


def parse_timestamp(c: str | Column, regex: str = SALE_TIME_REGEX) -> Column:
    """Text in the fixed 'yyyy-MM-dd HH:mm:ss' layout to timestamp_ntz.

    The layout is checked first, so other layouts ('06.03.2024 09:29') and
    impossible dates give null; the result does not depend on the session zone.
    """
    c = _col(c)
    return F.when(c.rlike(regex), c.try_cast("timestamp_ntz"))


def parse_comma_price(c: str | Column) -> Column:
    """'1419,90' to 1419.90; anything else (thousands separators, empty) to null."""
    c = _col(c)
    return F.when(c.rlike(COMMA_PRICE_REGEX),
                  F.regexp_replace(c, ",", ".").try_cast(MONEY))


def parse_digits(c: str | Column) -> Column:
    """All-ASCII-digit text to bigint; spaces or any other character give null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_REGEX), c.try_cast("bigint"))


def all_present(cols=SALES_FIELDS) -> Column:
    """True when none of ``cols`` is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & _col(c).isNotNull()
    return cond
