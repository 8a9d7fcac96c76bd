"""32-bit activity masks over a trailing window of days.

Masks are non-negative LONGs holding 32 bits, so ``bit_count`` sees exactly
those bits (an INT mask would turn negative when the top bit is set).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW_32 = 0xFFFFFFFF


def low_bits(mask: Column, bits: int = 32) -> Column:
    return mask.bitwiseAND(F.lit((1 << bits) - 1).cast("long"))


def activity_mask(dates: str, as_of: dt.date, days: int = 31, legacy: bool = False) -> Column:
    """Pack an array of active dates into a 32-bit mask, newest day leftmost.

    A date ``a`` days before ``as_of`` (``0 <= a < days``) sets bit ``31 - a``,
    so ``as_of`` itself is the highest bit.  With ``legacy=True`` the bit is
    ``32 - a`` and only the low 32 bits are kept, which drops ``as_of``: the
    layout of masks computed as a sum of ``2^(32 - a)``.
    """
    top = 32 if legacy else 31
    day = f"DATE'{as_of.isoformat()}'"
    body = (
        f"aggregate(coalesce({dates}, array()), 0L, (acc, d) -> acc | "
        f"CASE WHEN datediff({day}, d) BETWEEN 0 AND {days - 1} "
        f"THEN shiftleft(1L, {top} - datediff({day}, d)) ELSE 0L END)"
    )
    return low_bits(F.expr(body))


def bit_window(newest: int, bits: int = 32) -> int:
    """The mask of the ``newest`` highest of ``bits`` bits (the latest days)."""
    return ((1 << newest) - 1) << (bits - newest)
