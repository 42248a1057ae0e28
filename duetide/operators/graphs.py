"""Graph algorithms that traverse paths of any length in few passes over the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from duetide.operators.joins import lookup_join
from duetide.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its smallest reachable id, ``component``.

    No row is returned for a component's smallest id. Uses the alternating algorithm of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and the
    neighbours of a high-degree node are only ever aggregated.
    """
    oriented_edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("parent"),
    )
    edges = materialize(
        oriented_edges.where(col("node") != col("parent")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.withColumnRenamed("parent", "component")


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` links from every ``node`` to its root, summing ``weight`` along the path.

    Returns ``node`` with ``ending``: ``complete`` if the path ends at a node without a parent,
    ``broken`` if a parent is unknown, or ``loop`` for a cycle. For acyclic paths, ``root`` is the
    last node reached, ``depth`` the number of edges and ``weight`` the inclusive root-to-node sum.

    Uses pointer jumping: each pass extends an unfinished path with the path of its next node,
    doubling its length. If a pass finishes no path, all remaining paths lead into cycles.
    """
    paths = materialize(
        nodes.select(
            "node",
            "parent",
            when(isnull("parent"), "complete").alias("ending"),
            col("node").alias("root"),
            lit(0).cast("bigint").alias("depth"),
            "weight",
        ),
        "walks",
    )
    is_active = isnull("ending")
    finished_paths = paths.where(~is_active)
    active_paths = paths.where(is_active)
    previous_count = None
    active_count = active_paths.count()
    prefilter_threshold = active_count // 4
    while active_count not in (0, previous_count):
        lookup_paths = finished_paths.unionByName(active_paths)
        if active_count <= prefilter_threshold:
            # Spark can broadcast the few parent ids, but not the left side of the outer join below.
            parent_ids = active_paths.select(col("parent").alias("node")).distinct()
            lookup_paths = lookup_paths.join(parent_ids, "node", "left_semi")
        paths = materialize(_extend_paths(active_paths, lookup_paths), "walks")
        finished_paths = finished_paths.unionByName(paths.where(~is_active))
        active_paths = paths.where(is_active)
        previous_count = active_count
        active_count = active_paths.count()
    cyclic_paths = active_paths.select("node", lit("loop").alias("ending"))
    return finished_paths.drop("parent").unionByName(
        cyclic_paths, allowMissingColumns=True
    )


def _extend_paths(active_paths: DataFrame, paths: DataFrame) -> DataFrame:
    parent_paths = paths.select(
        col("node").alias("parent"), struct(*paths.columns[1:]).alias("next")
    )
    weight = coalesce(col("weight") + col("next.weight"), "weight")
    return lookup_join(active_paths, parent_paths, ["parent"]).select(
        "node",
        "next.parent",
        when(isnull("next"), "broken").otherwise(col("next.ending")).alias("ending"),
        coalesce("next.root", "root").alias("root"),
        coalesce(col("depth") + col("next.depth") + 1, "depth").alias("depth"),
        weight.cast(paths.schema["weight"].dataType).alias("weight"),
    )


def _min_parents(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_alias)).agg(
        F.min("parent").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id in its neighbourhood."""
    joined = lookup_join(edges, _min_parents(edges, "parent"), ["parent"])
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_parents(edges, "node"), ["node"])
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.where((col("is_child") == 1) & (col("n") > 1)).isEmpty()
