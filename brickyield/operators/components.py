"""Distributed connected components using union-find on partitions of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from brickyield.operators.joins import join_lookup
from brickyield.operators.kernels import local_components
from brickyield.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the edges ``(left, right, region)`` to its component's minimum node.

    Each task runs union-find on one partition of the edges. Local components that share nodes form
    a much smaller graph, which is contracted in the same way until it fits in one task. No task
    ever holds an entire long chain or giant component. ``region`` is any sortable partitioning
    hint for colocating edges; it affects performance but never the result.
    """
    output_schema = edges.selectExpr("left AS node", "right AS root", "region").schema
    mappings = []
    while True:
        edges = materialize(edges, "edges")
        num_partitions = math.ceil(edges.count() / edges_per_task)
        if num_partitions <= 1:
            break
        partitioned = edges.repartitionByRange(
            num_partitions, "region", "left", "right"
        )
        roots = materialize(
            partitioned.mapInArrow(local_components, output_schema), "roots"
        )
        min_roots = roots.groupBy("node").agg(F.min("root").alias("component"))
        mappings.append(min_roots)
        cross_edges = roots.join(min_roots, "node").filter(
            col("root") != col("component")
        )
        endpoints = (col("component").alias("left"), col("root").alias("right"))
        edges = cross_edges.groupBy(*endpoints).agg(F.min("region").alias("region"))

    roots = edges.coalesce(1).mapInArrow(local_components, output_schema)
    components = materialize(
        roots.selectExpr("node", "root AS component"), "components"
    )
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "merged")
        merged = join_lookup(
            mapping, final_labels, ["component"], "left", spread_by=["node"]
        )
        components = materialize(
            merged.selectExpr("node", "coalesce(merged, component) AS component"),
            "components",
        )
    return components
