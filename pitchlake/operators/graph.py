"""Iterative message passing along the edges of a graph, implemented with joins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from pitchlake.relational import aggregate
from pitchlake.runtime import configure, materialize, write_scratch

# A node above this degree is a hub. Its edges are sharded across tasks to mitigate skew.
HUB_DEGREE = 100_000
# Hubs are broadcast, so the degree threshold scales with the graph to stay within this limit.
MAX_HUBS = 100_000

_MIN_EDGES_PER_TASK = 50_000
_MAX_EDGES_PER_TASK = 2_000_000

# Identical iterations don't benefit from adaptive replanning, and their size estimates are
# unreliable. They therefore use a static plan and share a class loader and generated code.
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


class Graph:
    """Edges from ``node`` to ``neighbour``, with any other columns, prepared for repeated joins.

    The edges are written to a scratch table. Inside a ``with`` block they are also cached,
    partitioned by node, so each iteration shuffles only the node values.

    :meth:`nodes` and DataFrames derived from it use a separate session that is tuned for long
    chains of joins and sized for the graph. The caller's session is not modified.
    """

    def __init__(self, edges: DataFrame, sort_by: str = "node") -> None:
        spark = edges.sparkSession
        scratch_path = write_scratch(edges)
        self.edges = spark.read.schema(edges.schema).parquet(scratch_path)

        degrees = aggregate(self.edges, ["node"], "count(*) AS degree")
        degree_stats = degrees.selectExpr(
            "coalesce(sum(degree), 0)", "coalesce(max(degree), 0)"
        )
        self.size, max_degree = degree_stats.collect()[0]

        hub_threshold = max(HUB_DEGREE, math.ceil(self.size / MAX_HUBS))
        self._hubs, self._join_key = None, ["node"]
        if max_degree > hub_threshold:
            hubs = degrees.filter(f"degree > {hub_threshold}")
            self._hubs = materialize(
                hubs.selectExpr("node", f"ceil(degree / {hub_threshold}) AS shards")
            )
            self._join_key = ["node", "shard"]

        num_partitions = _choose_task_count(
            self.size, spark.sparkContext.defaultParallelism
        )
        stored_edges = (
            _create_step_session(spark, num_partitions)
            .read.schema(edges.schema)
            .parquet(scratch_path)
        )
        sharded_edges = self._sharded(stored_edges, "pmod(xxhash64(neighbour), shards)")
        self._placed = sharded_edges.repartition(
            num_partitions, *self._join_key
        ).sortWithinPartitions(sort_by)

    def __enter__(self) -> Graph:
        self._placed.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._placed.unpersist()

    def nodes(self) -> DataFrame:
        """Return each distinct ``node`` with an outgoing edge, as input to the first iteration."""
        return self._placed.selectExpr("node").distinct()

    def attach(
        self, node_values: DataFrame, edge_filter: str | None = None
    ) -> DataFrame:
        """Join ``node_values`` (one row per ``node``) to the edges that match ``edge_filter``.

        Filtering on the ``sort_by`` column skips non-matching edges without reading them. A hub's
        value is replicated to each shard of its edges.
        """
        edges = self._placed.filter(edge_filter) if edge_filter else self._placed
        replicated_values = self._sharded(
            node_values, "explode(sequence(0, shards - 1))"
        )
        return replicated_values.hint("shuffle_hash").join(edges, self._join_key)

    def _sharded(self, df: DataFrame, shard_expr: str) -> DataFrame:
        if self._hubs is None:
            return df
        with_shard_counts = df.join(broadcast(self._hubs), "node", "left").fillna(
            {"shards": 1}
        )
        return with_shard_counts.selectExpr(*df.columns, f"{shard_expr} AS shard")


def _create_step_session(spark: SparkSession, tasks: int) -> SparkSession:
    """Create a session that inherits all ``spark`` settings, even those ``conf.set`` rejects."""
    new_session = spark.newSession()
    inherited_settings = dict(
        spark.conf.getAll.items() - new_session.conf.getAll.items()
    )
    settings = (
        inherited_settings
        | _STEP_SETTINGS
        | {"spark.sql.shuffle.partitions": str(tasks)}
    )
    return configure(
        SparkSession(spark.sparkContext, new_session._jsparkSession, settings)
    )


def _choose_task_count(num_edges: int, num_cores: int) -> int:
    """Choose a task count that uses the available cores and avoids oversized or tiny tasks."""
    parallelism = min(num_cores, math.ceil(num_edges / _MIN_EDGES_PER_TASK))
    return max(1, parallelism, math.ceil(num_edges / _MAX_EDGES_PER_TASK))
