"""Clock text such as ``34:30`` (minutes and seconds) as fractional minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def clock_minutes(col: Column | str) -> Column:
    """Minutes as FLOAT: the text before the first colon plus the text after it / 60.

    Text with no colon has 0 seconds (``'12'`` is 12.0).  Either part must be a
    decimal number, so ``'n/a'``, ``''``, ``'34:'`` and null give null;
    ``'34.000000:12'`` gives 34.2.
    """
    c = F.col(col) if isinstance(col, str) else col
    has_colon = F.instr(c, ":") > 0
    minutes = _decimal(F.substring_index(c, ":", 1))
    seconds = F.when(has_colon, _decimal(F.regexp_extract(c, r"^[^:]*:(.*)$", 1))).otherwise(F.lit(0.0))
    return (minutes + seconds / F.lit(60.0)).cast("float")
