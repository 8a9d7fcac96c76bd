"""Column expressions built only from Spark's built-in functions.

Everything here returns a :class:`pyspark.sql.Column`, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from dimstack.functions.bits import activity_mask, bit_window, low_bits
from dimstack.functions.clock import clock_minutes
from dimstack.functions.eventtime import EVENT_TIME_PATTERN, event_date, event_timestamp
from dimstack.functions.json import json_member, json_object
from dimstack.functions.ordering import key_value, nulls_last_key
from dimstack.functions.text import contains_token
from dimstack.functions.tiers import DEFAULT_TIERS, tier

__all__ = [
    "DEFAULT_TIERS",
    "EVENT_TIME_PATTERN",
    "activity_mask",
    "bit_window",
    "clock_minutes",
    "contains_token",
    "event_date",
    "event_timestamp",
    "json_member",
    "json_object",
    "key_value",
    "low_bits",
    "nulls_last_key",
    "tier",
]
