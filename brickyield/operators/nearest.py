"""Exact k-nearest-neighbor search on the globe, implemented as equi-joins on 3D grid cells.

The ``spot`` column holds query points and the ``site`` column holds candidate positions. Each query
point probes the eight cells around it and is joined only to sites in sparse cells. Dense cells are
subdivided, and a query point descends only into subcells that could contain one of its nearest
sites. This avoids a full cross product within any cell, however dense.

Each probe receives its cell's sites as one small array and keeps only the nearest, so the other
sites in range are never sorted or shuffled. The partition count scales with the number of query
points and sites.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    nth_value,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from brickyield.functions import geo
from brickyield.operators.joins import (
    HOT_KEY_SAMPLE,
    SALT_BUCKET_TASK_FRACTION,
    join_lookup,
)
from brickyield.operators.ordering import top_n_per_group
from brickyield.settings import COORDINATES
from brickyield.sources.scratch import materialize

# Distances within this tolerance are treated as equal.
TIE_TOLERANCE_M = 1e-6
# Positions in the same cell of this size count as one site, e.g. a pole at different longitudes.
SAME_SITE_TOLERANCE_M = 1e-8
# Cells with more than SITES_PER_CUBE sites are split into SPLITS_PER_AXIS parts along each axis.
SITES_PER_CUBE = 200
SPLITS_PER_AXIS = 4
# Target number of neighbors requested per task, and the approximate limit on places in its sites.
PLACES_PER_TASK = 200_000


def nearest(
    origins: DataFrame,
    places: DataFrame,
    place_key: str,
    radius_m: float,
    k: int = 1,
    *,
    sites_per_cube: int = SITES_PER_CUBE,
) -> DataFrame:
    """Find the ``k`` nearest places within the radius of each distinct valid origin.

    Ties are broken by the lowest ``place_key``. The result has the origin's coordinates, the
    place's other columns and ``distance_m``; join it back to the origins on the coordinates.
    """
    attribute_columns = [name for name in places.columns if name not in COORDINATES]
    sites = _group_places_by_site(places, attribute_columns, place_key, k)
    query_points = (
        origins.select(*COORDINATES).filter(geo.has_valid_coordinates()).distinct()
    )
    query_points = materialize(query_points, "spots")
    num_partitions = _estimate_partition_count(query_points, k)
    query_points = query_points.repartition(num_partitions, *COORDINATES).withColumn(
        "spot", geo.to_cartesian()
    )
    pairs = find_nearby_sites(
        query_points, sites, radius_m, k, sites_per_cube, spot_tasks=num_partitions
    )
    neighbors = _select_nearest_places(pairs, place_key, k, num_partitions)
    return materialize(
        neighbors.select(*COORDINATES, *attribute_columns, "distance_m"), "nearest"
    )


def find_nearby_sites(
    query_points: DataFrame,
    sites: DataFrame,
    radius_m: float,
    k: int = 1,
    sites_per_cube: int = SITES_PER_CUBE,
    *,
    spot_tasks: int = 1,
) -> DataFrame:
    """Find pairs within the radius that include each query point's ``k`` nearest sites and ties.

    The inputs must have distinct positions in ``spot`` and ``site`` respectively. The result has
    the columns of both, plus ``distance_m``. ``spot_tasks`` is the number of partitions needed for
    the query points alone.
    """
    search_radius = geo.arc_to_chord(radius_m) + 2 * TIE_TOLERANCE_M
    cell_size = 2 * search_radius
    neighbor_cells = query_points.withColumn(
        "_cube", explode(geo.get_neighboring_cells("spot", cell_size))
    )
    probes = neighbor_cells.withColumns(
        {"_cube": xxhash64("_cube"), "_reach": lit(search_radius)}
    )
    sites = materialize(sites.withColumn("_cube", _cube_join_key(cell_size)), "sites")
    pair_dfs = []
    num_partitions = max(spot_tasks, _estimate_partition_count(sites, k))
    while cell_size > SAME_SITE_TOLERANCE_M:
        dense_cells = (
            sites.groupBy("_cube").count().filter(col("count") > sites_per_cube)
        )
        if dense_cells.isEmpty():
            break
        dense_cells = materialize(dense_cells, "crowded")
        sparse_sites, dense_sites = (
            join_lookup(
                sites, dense_cells, ["_cube"], how, spread_by=["site"], weight="count"
            )
            for how in ("left_anti", "left_semi")
        )
        pair_dfs.append(_join_probes_to_sites(probes, sparse_sites, k, num_partitions))
        cell_size /= SPLITS_PER_AXIS
        subcell_sites = materialize(
            dense_sites.withColumn("_part", _cube_join_key(cell_size)), "sites"
        )
        probes = materialize(
            _descend_into_subcubes(probes, subcell_sites, k, num_partitions), "probes"
        )
        sites = subcell_sites.drop("_cube").withColumnRenamed("_part", "_cube")
    pair_dfs.append(_join_probes_to_sites(probes, sites, k, num_partitions))
    return reduce(DataFrame.unionByName, pair_dfs).filter(
        col("distance_m") <= radius_m + TIE_TOLERANCE_M
    )


def _group_places_by_site(
    places: DataFrame, attribute_columns: list[str], place_key: str, k: int
) -> DataFrame:
    """Return one row per ``site``, with the attributes of its first ``k`` places in ``_places``.

    Places are repartitioned before sorting, since a single input file can hold millions.
    """
    cell_columns = {
        f"_cube_{axis}": geo.get_grid_cell("site", SAME_SITE_TOLERANCE_M)[axis]
        for axis in geo.AXES
    }
    valid_places = places.filter(geo.has_valid_coordinates()).withColumn(
        "site", geo.to_cartesian()
    )
    pruned = _prune_hot_sites(
        valid_places.withColumns(cell_columns).drop("site"),
        list(cell_columns),
        place_key,
        k,
    )
    repartitioned = pruned.repartition(
        _estimate_partition_count(valid_places, 1), *cell_columns
    )
    place_list = collect_list(struct(*attribute_columns))
    return (
        top_n_per_group(repartitioned, list(cell_columns), [place_key], k, "_rank")
        .groupBy(*cell_columns)
        .agg(F.min(geo.to_cartesian()).alias("site"), place_list.alias("_places"))
        .drop(*cell_columns)
    )


def _prune_hot_sites(
    places: DataFrame, site_columns: list[str], place_key: str, k: int
) -> DataFrame:
    """Reduce skew by pruning hot sites, such as a default map pin, to their lowest keys.

    A place is dropped only if a sample has at least ``k`` lower keys at its site, so it could never
    be in the result. Each pruned site holds a minimum fraction of a task's rows, which bounds the
    number of such sites.
    """
    cutoff_rank = max(
        k, math.ceil(PLACES_PER_TASK * SALT_BUCKET_TASK_FRACTION * HOT_KEY_SAMPLE)
    )
    sample = places.select(*site_columns, col(place_key).alias("_last")).sample(
        HOT_KEY_SAMPLE, 0
    )
    cutoffs = top_n_per_group(
        sample, site_columns, ["_last"], cutoff_rank, "_rank"
    ).filter(col("_rank") == cutoff_rank)
    return (
        places.join(broadcast(cutoffs.drop("_rank")), site_columns, "left")
        .filter(coalesce(col(place_key) <= col("_last"), lit(True)))
        .drop("_last")
    )


def _estimate_partition_count(positions: DataFrame, k: int) -> int:
    """Estimate partitions from row count, not bytes, since position rows are small but fan out."""
    default_parallelism = positions.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(positions.count() * k / PLACES_PER_TASK), default_parallelism)


def _repartition_by_position(
    df: DataFrame, num_partitions: int, *position_columns: str
) -> DataFrame:
    """Repartition by the position's ``_hash``, for windows partitioned by hash and position.

    Spark normalizes floating-point window keys, so partitioning by the position itself would
    trigger a second shuffle whose partition count does not scale with the row count.
    """
    return df.withColumn("_hash", xxhash64(*position_columns)).repartition(
        num_partitions, "_hash"
    )


def _cube_join_key(cell_size: float) -> Column:
    """Hash the site's grid cell into a single join key.

    One column joins faster than three, and a hash collision only adds sites that are out of range.
    """
    return xxhash64(geo.get_grid_cell("site", cell_size))


def _join_probes_to_sites(
    probes: DataFrame, sites: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Join each probe to the ``k`` nearest in-range sites in its cell, including ties."""
    site_list = collect_list(struct(*sites.drop("_cube").columns))
    sites_by_cell = (
        sites.repartition(num_partitions, "_cube")
        .groupBy("_cube")
        .agg(site_list.alias("_sites"))
    )
    chords = col("_chords")
    search_radius = col("_reach")
    site_distances = transform(
        "_sites", lambda site: geo.chord_distance("spot", site["site"])
    )
    kth_distance = get(
        sort_array(F.filter(chords, lambda chord: chord <= search_radius)), k - 1
    )
    nearest_sites = F.filter("_sites", lambda _, i: chords[i] <= search_radius)
    return (
        join_lookup(
            probes, sites_by_cell, ["_cube"], spread_by=["spot"], tasks=num_partitions
        )
        .withColumn("_chords", site_distances)
        .withColumn("_reach", least(search_radius, kth_distance + 2 * TIE_TOLERANCE_M))
        .select(*probes.drop("_cube", "_reach").columns, inline(nearest_sites))
        .withColumn("distance_m", geo.chord_to_arc(geo.chord_distance("spot", "site")))
    )


def _descend_into_subcubes(
    probes: DataFrame, subcell_sites: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Move probes from dense cells into the subcells that could contain a nearest site.

    A subcell with at least ``k`` sites limits the search radius to the farthest corner of its
    bounding box.
    """
    boxes = subcell_sites.groupBy("_cube", "_part").agg(
        count("*").alias("_sites"), geo.bounding_box("site").alias("_box")
    )
    min_distance, max_distance = geo.point_to_box_distance_bounds("spot", "_box")
    radius_bound = when(col("_sites") >= k, max_distance + 2 * TIE_TOLERANCE_M)
    search_radius = F.min(least("_reach", radius_bound)).over(
        Window.partitionBy("_hash", "spot")
    )
    candidates = (
        join_lookup(
            probes,
            materialize(boxes, "boxes"),
            ["_cube"],
            spread_by=["spot"],
            tasks=num_partitions,
        )
        .withColumn("_near", min_distance)
        .filter("_near <= _reach")
    )
    return (
        _repartition_by_position(candidates, num_partitions, "spot")
        .withColumns({"_reach": search_radius, "_cube": col("_part")})
        .filter("_near <= _reach")
        .select(probes.columns)
    )


def _select_nearest_places(
    pairs: DataFrame, place_key: str, k: int, num_partitions: int
) -> DataFrame:
    """Select each origin's ``k`` nearest places, breaking ties at the cutoff by lowest key."""
    origin_columns = ["_hash", *COORDINATES]
    distance = col("distance_m")
    origin_window = Window.partitionBy(*origin_columns)
    # Prefilter by distance bucket before exploding sites. The extra bucket keeps all possible ties.
    bucket_rank = dense_rank().over(
        origin_window.orderBy(floor(distance / (2 * TIE_TOLERANCE_M)))
    )
    candidates = (
        _repartition_by_position(pairs, num_partitions, *COORDINATES)
        .withColumn("_step", bucket_rank)
        .filter(col("_step") <= k + 1)
        .select(*origin_columns, inline("_places"), distance)
    )
    distance_window = origin_window.orderBy(distance).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_cutoff = candidates.withColumn(
        "_edge", nth_value(distance, k).over(distance_window)
    )
    snapped_distance = when(
        F.abs(distance - col("_edge")) <= TIE_TOLERANCE_M, col("_edge")
    ).otherwise(distance)
    return top_n_per_group(
        with_cutoff, origin_columns, [snapped_distance, place_key], k, "_rank"
    )
