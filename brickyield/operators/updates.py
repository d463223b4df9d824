"""Apply a feed of listing updates with last-write-wins semantics per unit.

Withdrawals are retained as tombstones, so the result is independent of arrival order, duplicate
updates and batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from brickyield.functions.numbers import split_for_exact_sum
from brickyield.operators.cleaning import apply_caps
from brickyield.operators.locations import join_addresses
from brickyield.operators.neighborhoods import NeighborhoodLookup, with_group_means
from brickyield.operators.ordering import get_last_per_key
from brickyield.operators.pruning import build_range_filter
from brickyield.settings import GROUP_MEANS, PRICE_CAPS, RARE_THRESHOLD, Caps
from brickyield.sources.schemas import ADVERT_SCHEMA

UPDATE_ORDER = ("updated_at", "update_id")


def newest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per unit, breaking timestamp ties by highest ``update_id``."""
    return get_last_per_key(updates, ["unit_id"], UPDATE_ORDER)


def apply_updates(listings: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the latest updates, drop withdrawn listings and add each row's merge ``outcome``."""
    advert = struct(*ADVERT_SCHEMA.names)
    existing = listings.select("unit_id", advert.alias("old"))
    incoming = latest_updates.select("unit_id", "withdrawn", advert.alias("new"))
    outcome = (
        when(isnull("new"), "kept").when(isnull("old"), "inserted").otherwise("updated")
    )
    return (
        existing.join(incoming, "unit_id", "full")
        .filter(~col("withdrawn").eqNullSafe(True))
        .withColumn("advert", coalesce("new", "old"))
        .select("unit_id", "advert.*", outcome.alias("outcome"))
    )


def get_latest_unit_states(states: DataFrame, units: DataFrame) -> DataFrame:
    """Return the latest stored state per distinct unit. A range filter skips most other pages."""
    pruned_states = states.filter(build_range_filter(units, "unit_id"))
    return newest_updates(pruned_states.join(units, "unit_id", "left_semi"))


def get_pending_updates(updates: DataFrame, applied_updates: DataFrame) -> DataFrame:
    """Return the latest update per unit, unless it or a newer one has already been applied."""
    latest_updates = newest_updates(updates.unionByName(applied_updates))
    return latest_updates.join(applied_updates, ["unit_id", "update_id"], "left_anti")


def changes_by_batch(feed: DataFrame, initial_states: DataFrame) -> DataFrame:
    """Return the ``before`` and ``after`` state of every unit changed by each ``batch``.

    ``initial_states`` holds the unit states before the first batch and uses the update schema.
    """
    history = initial_states.withColumn("batch", lit(-1)).unionByName(feed)
    latest_per_batch = get_last_per_key(history, ["unit_id", "batch"], UPDATE_ORDER)

    state = struct(*UPDATE_ORDER, "unit_id", "withdrawn", *ADVERT_SCHEMA.names)
    unit_window = Window.partitionBy("unit_id").orderBy("batch")
    before = F.max(state).over(unit_window.rowsBetween(Window.unboundedPreceding, -1))
    changes = latest_per_batch.select(
        "batch", before.alias("before"), state.alias("after")
    )
    return changes.filter("batch >= 0 AND (before IS NULL OR after > before)")


def to_signed_changes(changes: DataFrame) -> DataFrame:
    """Convert changes to retractions (``sign`` -1) and additions (``sign`` 1) of active adverts."""
    signed = changes.selectExpr(
        "batch", "stack(2, -1, before, 1, after) AS (sign, advert)"
    )
    return signed.select("batch", "sign", "advert.*").filter(~col("withdrawn"))


def compute_aggregate_deltas(
    adverts: DataFrame,
    address_book: DataFrame,
    caps: Caps = PRICE_CAPS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each advert's delta to its neighborhood's aggregates, negated if ``sign`` is -1.

    Sums are split into exact components to avoid floating-point drift across repeated updates.
    """
    deltas = {"listings": lit(1), "neighborhood_count": isnotnull("sold").cast("int")}
    for name in GROUP_MEANS.values():
        deltas[f"{name}_exact"], deltas[f"{name}_outsize"] = split_for_exact_sum(
            col(name)
        )
        deltas[f"{name}_count"] = isnotnull(name).cast("int")
    located = apply_caps(join_addresses(adverts, address_book), caps).dropna(
        subset="neighborhood"
    )
    signed_exprs = [f"IF(sign < 0, -{name}, {name}) AS {name}" for name in deltas]
    return located.withColumns(deltas).selectExpr(*by, "neighborhood", *signed_exprs)


def build_lookup_from_aggregates(
    aggregates: DataFrame, caps: Caps = PRICE_CAPS, threshold: int = RARE_THRESHOLD
) -> NeighborhoodLookup:
    """Build the lookup of groups and means from summed ``compute_aggregate_deltas`` output."""
    sums = {
        f"{name}_sum": expr(f"double({name}_exact) + {name}_outsize")
        for name in GROUP_MEANS.values()
    }
    non_empty = aggregates.filter(col("listings") > 0).withColumns(sums)
    return NeighborhoodLookup(with_group_means(non_empty, threshold), caps)
