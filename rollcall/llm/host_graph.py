"""The host link graph, materialised once for iterative score propagation.

Edges far outnumber hosts, so they are stored in a bucketed table and each iteration shuffles only
scores. To limit skew, the edges of a high-degree host are salted across buckets (the ``lane``
column), and the host's score is replicated for each salt value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rollcall.functions.literals import to_named_columns
from rollcall.operators.joins import lookup_join
from rollcall.operators.skew import find_hot_keys, with_salt_count
from rollcall.session import new_scratch_path, scratch_table

_SENDER_KEY = ["forward", "host"]
_SALTED_SENDER_KEY = [*_SENDER_KEY, "lane"]


class HostGraph:
    """Distinct ``source`` to ``target`` edges, stored in both directions, excluding self-loops.

    Spark keeps bucketing metadata only in its catalog, so a uniquely named table exists in the
    current schema for the duration of the ``with`` block. Its files are in shared scratch storage.
    """

    def __init__(self, links: DataFrame):
        edges_expr = "stack(2, true, source, target, false, target, source) AS (forward, host, neighbour)"
        distinct_links = (
            links.filter("source != target").select("source", "target").distinct()
        )
        self._arcs = scratch_table(distinct_links.selectExpr(edges_expr))
        self._hubs = find_hot_keys(self._arcs, _SENDER_KEY)
        self._spark = links.sparkSession
        self._table = f"host_graph_{uuid.uuid4().hex}"

    def __enter__(self) -> HostGraph:
        degrees = self._arcs.groupBy(*_SENDER_KEY).agg(
            *to_named_columns(degree="count(*)")
        )
        salt = to_named_columns(lane="int(pmod(xxhash64(neighbour), lanes))")
        n_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        (
            self._with_lanes(lookup_join(self._arcs, degrees, _SENDER_KEY))
            .select(*_SENDER_KEY, *salt, "neighbour", "degree")
            .repartition(n_buckets, *_SALTED_SENDER_KEY)
            .write.bucketBy(n_buckets, *_SALTED_SENDER_KEY)
            .saveAsTable(
                self._table, "parquet", path=new_scratch_path(self._spark, "host-graph")
            )
        )
        return self

    def __exit__(self, *_: object) -> None:
        self._spark.sql(f"DROP TABLE {self._table}")

    def inflow(self, scores: DataFrame, damping: float) -> DataFrame:
        """Split each host's damped ``mass`` evenly among its neighbours and sum it per recipient."""
        salt = to_named_columns(lane="explode(sequence(0, lanes - 1))")
        salted_scores = self._with_lanes(scores).select(*_SENDER_KEY, *salt, "mass")
        return (
            self._spark.table(self._table)
            .join(salted_scores, _SALTED_SENDER_KEY)
            .groupBy("forward", *to_named_columns(host="neighbour"))
            .agg(*to_named_columns(mass=f"{damping}D * sum(mass / degree)"))
        )

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        if self._hubs is None:
            return df.selectExpr("*", "1 AS lanes")
        return with_salt_count(df, _SENDER_KEY, self._hubs, "lanes").fillna(
            {"lanes": 1}
        )
