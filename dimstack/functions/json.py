"""JSON property bags for graph vertices and edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(**members: Column) -> Column:
    """A JSON object text with the given members; null members are kept as null."""
    return F.to_json(
        F.struct(*[value.alias(name) for name, value in members.items()]),
        {"ignoreNullFields": "false"},
    )


def json_member(col: Column | str, name: str) -> Column:
    """A member of a JSON object text as text (numbers as written), or null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get_json_object(c, f"$.{name}")


def json_members(col: str, *names: str) -> Column:
    """Several members of a JSON object text, each as text or null, read in one pass."""
    return F.from_json(col, ", ".join(f"`{n}` string" for n in dict.fromkeys(names)))
