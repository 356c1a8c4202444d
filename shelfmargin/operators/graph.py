"""Graph algorithms that take a logarithmic number of join iterations, each checkpointed to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfmargin.operators.joins import lookup
from shelfmargin.sources.scratch import ScratchTables, checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected, two-column edge list with a representative node as its ``component``.

    Each iteration rehashes the nodes and merges each into the lowest-hashed among itself and its neighbours. This
    shrinks the graph by a constant factor regardless of its shape, so total work is linear in the edge count. See
    Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020. Nodes that have
    only self-loops are excluded.
    """
    with ScratchTables(links.sparkSession) as scratch:
        edges = scratch.keep(_normalize_edges(links.toDF("a", "b")))
        leader_mappings = [_choose_leaders(edges, seed=0)]
        while not (
            edges := scratch.keep(_contract_edges(edges, leader_mappings[-1]))
        ).isEmpty():
            leader_mappings.append(_choose_leaders(edges, seed=len(leader_mappings)))

        components = leader_mappings.pop()
        for mapping in reversed(leader_mappings):
            joined = lookup(mapping, components.toDF("leader", "final"), "leader")
            components = joined.select(
                "node", coalesce("final", "leader").alias("leader")
            )
        return checkpoint(components.toDF("node", "component"))


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``next`` pointers from each ``node`` until reaching null. The links must not form a cycle.

    Returns each node with the ``value`` of its chain's last node and the ``length`` of the chain in nodes.
    Uses pointer jumping: each iteration doubles the distance that a link spans.
    """
    has_next = col("next").isNotNull()
    with ScratchTables(links.sparkSession) as scratch:
        paths = scratch.keep(
            links.select("node", "next", "value", lit(1).cast("bigint").alias("length"))
        )
        while not paths.filter(has_next).isEmpty():
            successors = paths.select(
                col("node").alias("next"),
                struct("next", "value", "length").alias("onward"),
            )
            extended_paths = lookup(
                paths.filter(has_next), successors, "next", "inner"
            ).select(
                "node",
                "onward.next",
                "onward.value",
                (col("length") + col("onward.length")).alias("length"),
            )
            paths = scratch.keep(paths.filter(~has_next).unionByName(extended_paths))
        return checkpoint(paths.drop("next"))


def _normalize_edges(links: DataFrame) -> DataFrame:
    without_self_loops = links.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(
                xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("id")
            )
            for endpoint in "ab"
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint, "inner"
        )
    return _normalize_edges(edges.select("a_leader", "b_leader").toDF("a", "b"))
