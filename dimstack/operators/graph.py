"""A typed property graph held in two tables.

``vertices(identifier, type, properties)`` and ``edges(subject_identifier,
subject_type, object_identifier, object_type, edge_type, properties)``, where
identifiers are text unique only within a type and properties are JSON
objects.  Joins between the two always use both identifier and type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstack.functions.json import json_member, json_members, json_object
from dimstack.operators.tables import dedupe
from dimstack.sources import storage

VERTEX_COLUMNS = ["identifier", "type", "properties"]
EDGE_KEYS = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"]
EDGE_COLUMNS = [*EDGE_KEYS, "properties"]

# Co-occurring members: most members in one list, and pairs counted in one partition.
ROSTER = 1_000
PAIRS = 300_000


def row_vertices(df: DataFrame, id_col: str, vertex_type: str, props: Mapping[str, Column]) -> DataFrame:
    """One vertex per input row, with the given JSON members."""
    return df.select(
        F.col(id_col).cast("string").alias("identifier"),
        F.lit(vertex_type).alias("type"),
        json_object(**props).alias("properties"),
    )


def deduped_vertices(df: DataFrame, id_col: str, vertex_type: str, props: Mapping[str, Column]) -> DataFrame:
    """One vertex per id from an input that may repeat ids: the first row by
    the other columns ascending, nulls last."""
    return row_vertices(dedupe(df, [id_col]), id_col, vertex_type, props)


def aggregate_vertices(df: DataFrame, id_col: str, vertex_type: str, aggs: Mapping[str, Column]) -> DataFrame:
    """One vertex per id, whose JSON members are aggregates over its rows.

    The aggregates are combined on the map side, so a hot id costs one
    partial row per map task.
    """
    agg = df.groupBy(id_col).agg(*[a.alias(name) for name, a in aggs.items()])
    return row_vertices(agg, id_col, vertex_type, {name: F.col(name) for name in aggs})


def row_edges(
    df: DataFrame,
    subject: str,
    subject_type: str,
    obj: str,
    object_type: str,
    edge_type: str | Column,
    props: Mapping[str, Column],
) -> DataFrame:
    """One edge per input row."""
    et = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    return df.select(
        F.col(subject).cast("string").alias("subject_identifier"),
        F.lit(subject_type).alias("subject_type"),
        F.col(obj).cast("string").alias("object_identifier"),
        F.lit(object_type).alias("object_type"),
        et.alias("edge_type"),
        json_object(**props).alias("properties"),
    )


def participation_edges(
    df: DataFrame, subject: str, subject_type: str, obj: str, object_type: str, edge_type: str, props: Mapping[str, Column]
) -> DataFrame:
    """One edge per (subject, object) from rows already reduced to one per pair."""
    return row_edges(df, subject, subject_type, obj, object_type, edge_type, props)


def cooccurrence_edges(
    df: DataFrame,
    group: str,
    member: str,
    side: str,
    measure: str,
    node_type: str,
    same_side: str = "shares_team",
    other_side: str = "play_against",
) -> DataFrame:
    """Edges between members that share a group, once per unordered pair.

    The subject is the larger member id, the object the smaller.  Pairs whose
    ``side`` values are equal get ``same_side``, all others ``other_side``.
    Per (subject, object, edge type): ``num_games`` (groups shared) and the
    sums of each side's ``measure``.

    Each member is sent the list of its group once, not a row per pair, so the
    shuffle carries a few bytes a pair.  Groups beyond ``ROSTER`` members are
    listed in parts.  Pairs are then counted where their subject is, in
    partitions of about ``PAIRS`` pairs, which fit in memory.
    """
    lines = df.where(F.col(group).isNotNull()).select(
        F.col(group).alias("_g"), F.col(member).alias("_s"), F.col(side).alias("_s_side"), F.col(measure).alias("_s_m")
    )
    size = F.count(F.lit(1))
    pairs = lines.groupBy("_g").agg(size.cast("double").alias("n")).agg(F.sum(F.expr("n * (n - 1) / 2"))).first()[0] or 0
    part = F.pmod(F.xxhash64("_s"), F.ceil(size.over(Window.partitionBy("_g")) / ROSTER))
    rosters = lines.withColumn("_part", part).groupBy("_g", "_part").agg(
        F.collect_list(F.struct(F.col("_s").alias("o"), F.col("_s_side").alias("side"), F.col("_s_m").alias("m"))).alias("_all")
    )
    smaller = F.filter("_all", lambda x: x["o"] < F.col("_s"))
    lists = lines.join(rosters, "_g").withColumn("_all", smaller).where(F.size("_all") > 0).select(
        "_s",
        "_s_m",
        F.transform("_all", lambda x: x["o"]).alias("_o"),
        F.transform("_all", lambda x: x["m"]).alias("_o_m"),
        F.transform("_all", lambda x: F.coalesce(x["side"] == F.col("_s_side"), F.lit(False))).alias("_same"),
    )
    met = lists.repartition(int(pairs // PAIRS) + 1, "_s").select("_s", "_s_m", F.inline(F.arrays_zip("_o", "_o_m", "_same")))
    agg = met.groupBy("_s", "_o", "_same").agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum("_s_m").alias("subject_points"),
        F.sum("_o_m").alias("object_points"),
    )
    return row_edges(
        agg,
        "_s",
        node_type,
        "_o",
        node_type,
        F.when(F.col("_same"), F.lit(same_side)).otherwise(F.lit(other_side)),
        {"num_games": F.col("num_games"), "subject_points": F.col("subject_points"), "object_points": F.col("object_points")},
    )


def count_by(df: DataFrame, col: str, name: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def vertex_counts(vertices: DataFrame) -> DataFrame:
    """Vertices per type."""
    return count_by(vertices, "type", "vertices")


def edge_counts(edges: DataFrame) -> DataFrame:
    """Edges per edge type."""
    return count_by(edges, "edge_type", "edges")


def max_edge_property_text(
    vertices: DataFrame, edges: DataFrame, vertex_type: str, label_member: str, prop: str, label: str = "label", name: str = "max_value"
) -> DataFrame:
    """:func:`max_edge_property` compared as text, so ``'9'`` beats ``'30'``."""
    return max_edge_property(vertices, edges, vertex_type, label_member, prop, None, label, name)


def max_edge_property(
    vertices: DataFrame,
    edges: DataFrame,
    vertex_type: str,
    label_member: str,
    prop: str,
    as_type: str | None = None,
    label: str = "label",
    name: str = "max_value",
) -> DataFrame:
    """Per vertex label, the greatest ``prop`` over the vertices' outgoing edges.

    Without ``as_type`` the member is compared as text (so ``'9'`` beats
    ``'30'``); with it, after a cast.  Vertices sharing a label merge.  Edges
    are reduced to one row per subject before the join.  Sorted descending,
    nulls first.
    """
    value = json_member("properties", prop)
    if as_type:
        value = value.try_cast(as_type)
    per_subject = (
        edges.where(F.col("subject_type") == F.lit(vertex_type))
        .groupBy("subject_identifier", "subject_type")
        .agg(F.max(value).alias("_m"))
    )
    v = vertices.where(F.col("type") == F.lit(vertex_type)).select(
        F.col("identifier").alias("subject_identifier"),
        F.col("type").alias("subject_type"),
        json_member("properties", label_member).alias(label),
    )
    return (
        v.join(per_subject, ["subject_identifier", "subject_type"])
        .groupBy(label)
        .agg(F.max("_m").alias(name))
        .orderBy(F.col(name).desc_nulls_first())
    )


def neighbour_report(
    vertices: DataFrame,
    edges: DataFrame,
    object_type: str,
    numerator: str,
    denominator: str,
    label_member: str,
    edge_members: Mapping[str, str],
    ratio: str = "ratio",
    label: str = "label",
) -> DataFrame:
    """Per edge to an ``object_type`` vertex: the subject's label, the ratio
    of two subject members (a zero denominator counts as 1) and chosen edge
    members as text."""
    v = vertices.select(
        F.col("identifier").alias("subject_identifier"),
        F.col("type").alias("subject_type"),
        json_members("properties", label_member, numerator, denominator).alias("_v"),
    ).select(
        "subject_identifier",
        "subject_type",
        F.col("_v")[label_member].alias(label),
        F.col("_v")[numerator].cast("double").alias("_num"),
        F.col("_v")[denominator].cast("double").alias("_den"),
    )
    e = edges.where(F.col("object_type") == F.lit(object_type)).withColumn("_e", json_members("properties", *edge_members.values()))
    e = e.select(*EDGE_KEYS, *[F.col("_e")[m].alias(f"_e{i}") for i, m in enumerate(edge_members.values())])
    j = e.join(v.hint("shuffle_hash"), ["subject_identifier", "subject_type"])  # edges need no sort
    den = F.when(F.col("_den") == 0, F.lit(1.0)).otherwise(F.col("_den"))
    return j.select(
        "subject_identifier",
        "object_identifier",
        "edge_type",
        label,
        (F.col("_num") / den).alias(ratio),
        *[F.col(f"_e{i}").alias(alias) for i, alias in enumerate(edge_members)],
    )


def endpoint_violations(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per edge end whose (identifier, type) is not a vertex, with
    ``missing_end`` 'subject' or 'object'.  Every distinct end is looked up
    once; only the edges of missing ones are then picked.  Reads ``edges``
    twice, so store them first."""
    ends = [
        F.struct(F.lit(end).alias("missing_end"), F.col(f"{end}_identifier").alias("identifier"), F.col(f"{end}_type").alias("type"))
        for end in ("subject", "object")
    ]
    rows = edges.select(*EDGE_KEYS, F.inline(F.array(*ends)))
    known = vertices.select("identifier", "type")
    missing = storage.staged(rows.select("identifier", "type").distinct().join(known, ["identifier", "type"], "left_anti"), "missing_ends")
    same = rows["identifier"].eqNullSafe(missing["identifier"]) & rows["type"].eqNullSafe(missing["type"])
    return rows.join(missing, same, "left_semi").select(*EDGE_KEYS, "missing_end")
