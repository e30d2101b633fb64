"""Column expressions for parsing numeric strings and handling non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null so they don't corrupt sums and comparisons."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double; ``-``, ``n/a``, ``NaN`` and ``0,31`` become null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))
