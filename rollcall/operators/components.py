"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020. Each
iteration hashes the nodes with a new seed and merges each into the lowest-hash node in its
neighbourhood. The graph shrinks by a constant fraction per iteration, so even a path graph needs
only O(log n) iterations.

Here the neighbourhood is extended to every node reachable within the same chunk of edges. This
avoids a long tail of iterations over a nearly empty graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.functions.literals import to_named_columns
from rollcall.operators.joins import Lookup, lookup_join
from rollcall.session import checkpoint, materialize_with_metrics


def connected_components(links: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Compute connected components from pairs of bigint node IDs.

    Returns ``node``, ``component`` (the component's minimum node ID) and ``size``. Nodes with only
    self-loops are omitted. Each task holds about ``chunk_edges`` edges in memory at a time.
    """
    edges, n_edges = _materialize_distinct_edges(links.toDF("a", "b"))
    mappings: list[Lookup] = []
    while n_edges:
        chunks = edges.coalesce(math.ceil(n_edges / chunk_edges))
        mapping = Lookup(
            _choose_representatives(chunks, len(mappings), chunk_edges), ["node"]
        )
        mappings.append(mapping)
        if n_edges <= chunk_edges:
            break
        source_mapped = mapping.join(edges.selectExpr("a AS node", "b"))
        contracted = mapping.join(source_mapped.selectExpr("b AS node", "leader AS a"))
        edges, n_edges = _materialize_distinct_edges(
            contracted.selectExpr("a", "leader AS b")
        )
    if not mappings:
        return edges.selectExpr("a AS node", "a AS component", "0L AS size")

    # Compose in reverse to join the small later mappings first and the large initial one only once.
    roots = mappings.pop().table
    for mapping in reversed(mappings):
        root_lookup = roots.selectExpr("node AS leader", "leader AS root")
        roots = lookup_join(mapping.table, root_lookup, ["leader"])
        roots = roots.selectExpr("node", "coalesce(root, leader) AS leader")
    if mappings:
        roots = checkpoint(roots)
    component_stats = roots.groupBy("leader").agg(
        *to_named_columns(component="min(node)", size="count(*)")
    )
    return lookup_join(roots, component_stats, ["leader"]).drop("leader")


def _materialize_distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, then materialize and count the edges.

    A checkpoint is not enough: it preserves Spark's size estimate, which each iteration's joins
    cube, until query planning spends minutes multiplying million-digit numbers.
    """
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    materialized, metrics = materialize_with_metrics(
        canonical_edges.distinct(), edges="count(*)"
    )
    return materialized, metrics["edges"]


def _choose_representatives(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable within any single chunk of edges."""

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_edges:
                yield _find_local_representatives(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield _find_local_representatives(pa.Table.from_batches(chunk))

    return (
        edges.select(
            "a",
            "b",
            *to_named_columns(
                lot_a=f"xxhash64({seed}, a)", lot_b=f"xxhash64({seed}, b)"
            ),
        )
        .mapInArrow(generate_candidates, "node bigint, offer bigint")
        .groupBy("node")
        .agg(*to_named_columns(leader=f"min_by(offer, xxhash64({seed}, offer))"))
    )


def _find_local_representatives(edges: pa.Table) -> pa.RecordBatch:
    endpoints, hashes = (
        np.concatenate([edges[f"{prefix}a"], edges[f"{prefix}b"]])
        for prefix in ("", "lot_")
    )
    nodes, first_indices, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_indices])
    nodes, (a, b) = nodes[hash_order], np.argsort(hash_order)[node_indices].reshape(
        2, -1
    )

    # Union-find: attach each edge's higher root to its lower root, compress paths, and repeat.
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pa.record_batch({"node": nodes, "offer": nodes[parent]})
