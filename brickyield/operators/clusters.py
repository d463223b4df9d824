"""Single-linkage clustering of places with a distance threshold."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, struct

from brickyield.functions import geo
from brickyield.operators.components import connected_components
from brickyield.operators.joins import join_lookup
from brickyield.operators.nearest import SPLITS_PER_AXIS, SAME_SITE_TOLERANCE_M
from brickyield.sources.scratch import materialize

# Cell width, in blocks, for the neighbor join. Linked blocks are at most half this apart per axis.
DISTRICT_BLOCKS = 4
# Edges are partitioned by cells this many blocks wide, so that most clusters stay within one task.
REGION_BLOCKS = 200


def cluster_places(
    places: DataFrame, max_distance_m: float, key: str = "place_id"
) -> DataFrame:
    """Return the cluster ID (minimum key) and cluster size for each place with valid coordinates.

    Places at most ``max_distance_m`` apart are linked. All places in a *block*, a grid cell with
    that diagonal, are linked without comparison. Blocks are the nodes of a bounded-degree graph.
    """
    max_chord = geo.arc_to_chord(max_distance_m)
    cell_size = max_chord / math.sqrt(3)
    points = places.filter(geo.has_valid_coordinates()).select(
        key, geo.to_cartesian().alias("site")
    )
    points = points.withColumn("cube", geo.get_grid_cell("site", cell_size))
    blocks = points.groupBy("cube").agg(
        F.min(key).alias("node"), count("*").alias("size"), *_extent_aggregates()
    )
    blocks = materialize(blocks, "blocks")

    components = connected_components(
        _find_linked_blocks(blocks, points.drop(key).distinct(), cell_size, max_chord)
    )
    labelled = blocks.join(components, "node", "left").select(
        "cube", "size", coalesce("component", "node").alias("cluster_id")
    )
    labelled = materialize(labelled, "clusters")
    sizes = labelled.groupBy("cluster_id").agg(F.sum("size").alias("cluster_size"))
    clustered = join_lookup(points, labelled, ["cube"], spread_by=[key], weight="size")
    with_sizes = join_lookup(
        clustered, sizes, ["cluster_id"], spread_by=[key], weight="cluster_size"
    )
    return with_sizes.select(key, "cluster_id", "cluster_size")


def _extent_aggregates() -> list[Column]:
    """Return aggregates for a cell's bounding box and representative point (``witness``)."""
    return [geo.bounding_box("site").alias("box"), F.min("site").alias("witness")]


def _find_linked_blocks(
    blocks: DataFrame, points: DataFrame, cell_size: float, max_chord: float
) -> DataFrame:
    """Return the pairs of blocks that have points within ``max_chord`` of each other.

    A pair of cells is linked if their representative points are in range, and pruned if their
    bounding boxes are not. Unresolved cells are subdivided and compared in the same way, unless
    other subcells have already linked their blocks. Individual points are never joined pairwise.
    """
    pairs = _find_neighboring_blocks(blocks)
    edge_dfs = []
    while True:
        candidates = pairs.filter(
            geo.min_box_distance("a.box", "b.box") <= max_chord
        ).select(
            *("left", "right", "region"),
            array("a.cube", "b.cube").alias("cubes"),
            (
                geo.chord_distance("a.witness", "b.witness")
                <= max_chord + SAME_SITE_TOLERANCE_M
            ).alias("linked"),
        )
        candidates = materialize(candidates, "pairs")
        edge_dfs.append(candidates.filter("linked").select("left", "right", "region"))
        unresolved = candidates.join(edge_dfs[-1], ["left", "right"], "left_anti")
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs).distinct()

        cell_size /= SPLITS_PER_AXIS
        cells_to_split = unresolved.select(explode("cubes").alias("cube")).distinct()
        cell_points = join_lookup(
            points, cells_to_split, ["cube"], "left_semi", spread_by=["site"]
        )
        refined = cell_points.withColumns(
            {"whole": col("cube"), "cube": geo.get_grid_cell("site", cell_size)}
        )
        points = materialize(refined, "members")
        subcells = points.groupBy("whole", "cube").agg(*_extent_aggregates())
        pairs = unresolved
        for index, alias in enumerate("ab"):
            is_subcell = col("cubes")[index] == col(alias)["whole"]
            pairs = pairs.join(subcells.select(struct("*").alias(alias)), is_subcell)


def _find_neighboring_blocks(blocks: DataFrame) -> DataFrame:
    nearby_district = explode(geo.get_neighboring_cells("cube", DISTRICT_BLOCKS))
    left = blocks.select(struct("*").alias("a"), nearby_district.alias("district"))
    own_district = geo.get_grid_cell("cube", DISTRICT_BLOCKS)
    right = blocks.select(struct("*").alias("b"), own_district.alias("district"))
    edge_cols = {
        "left": col("a.node"),
        "right": col("b.node"),
        "region": geo.get_grid_cell("a.cube", REGION_BLOCKS),
    }
    return left.join(right, "district").filter("a.node < b.node").withColumns(edge_cols)
