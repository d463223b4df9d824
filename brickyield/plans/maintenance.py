"""Incremental update jobs for the listings and their neighborhood aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from brickyield.operators import updates
from brickyield.operators.neighborhoods import NeighborhoodLookup, merge_aggregates
from brickyield.plans.market_data import MarketData
from brickyield.sources.outputs import OutputFolder, Version
from brickyield.sources.schemas import SCHEMAS
from brickyield.sources.scratch import materialize, scratch_scope
from brickyield.sources.tables import Inputs


def merge_listing_updates(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Merge changed, new and withdrawn adverts into the listings.

    Publishes the merged ``listings`` together with each unit's ``newest_updates``. The next run
    resumes from those, so duplicate or stale updates have no effect.
    """
    data = MarketData(spark, inputs)
    output = OutputFolder(spark, output_dir)
    feed = data["listing_updates"]
    if (previous_version := output.latest()) is not None:
        feed = feed.unionByName(previous_version.read("newest_updates"))
    with output.publish() as version:
        latest_updates = version.write("newest_updates", updates.newest_updates(feed))
        return version.write(
            "listings", updates.apply_updates(data["listings"], latest_updates)
        )


def refresh_neighborhood_means(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Incrementally refresh the stored neighborhood groups and means, one batch at a time.

    The first run aggregates the listings and writes them sorted by unit, storing those in its feed
    separately. Later runs skip the listings and look up the stored states of the units in their
    feed. Each batch applies only its own deltas to the aggregates and publishes the lookup with the
    new states, so an interrupted run resumes with the remaining updates. Returns the final means.
    """
    data = MarketData(spark, inputs)
    output = OutputFolder(spark, output_dir)
    feed = data["listing_updates"]
    is_first_run = output.latest() is None
    with scratch_scope():
        units = materialize(feed.select("unit_id").distinct(), "units")
        if is_first_run:
            with output.publish("listings") as version:
                # Snapshot rows have no timestamp, so they sort before every update.
                snapshot = data["listings"].withColumn("withdrawn", lit(False))
                version.write_sorted("states", snapshot, ["unit_id"], wanted=units)
                states = version.read_wanted("states", SCHEMAS["listing_updates"])
                initial_states = materialize(
                    updates.get_latest_unit_states(states, units), "known"
                )
                changes, batch_count = _materialize_changes(
                    feed, initial_states, batches
                )
                # Treat the snapshot as batch -1 so it shares the changes' address book join.
                baseline = snapshot.withColumn("sign", lit(1)).withColumn(
                    "batch", lit(-1)
                )
                signed = updates.to_signed_changes(changes)
                deltas = _materialize_batch_deltas(
                    signed.unionByName(baseline, allowMissingColumns=True), data.book
                )
                _save_lookup(version, deltas.filter("batch = -1").drop("batch"))
        else:
            states = output.read_appended("states", SCHEMAS["listing_updates"])
            initial_states = materialize(
                updates.get_latest_unit_states(states, units), "known"
            )
            feed = materialize(
                updates.get_pending_updates(feed, initial_states), "updates"
            )
            changes, batch_count = _materialize_changes(feed, initial_states, batches)
            deltas = _materialize_batch_deltas(
                updates.to_signed_changes(changes), data.book
            )
        for batch_filter in (
            col("batch") == batch_id for batch_id in range(batch_count)
        ):
            with scratch_scope(), output.publish("updates") as version:
                new_states = changes.filter(batch_filter).select("after.*")
                version.write_sorted("states", new_states, ["unit_id"])
                batch_deltas = deltas.filter(batch_filter).drop("batch")
                _save_lookup(version, output.read("tallies").unionByName(batch_deltas))
    return NeighborhoodLookup.load(output.latest()).means()


def _materialize_changes(
    feed: DataFrame, initial_states: DataFrame, batches: int
) -> tuple[DataFrame, int]:
    """Materialize the changes for all batches and return them with the batch count."""
    feed, batch_count = _assign_batches(feed, batches)
    changes = updates.changes_by_batch(feed, initial_states)
    return materialize(changes, "changes", partition_by=["batch"]), batch_count


def _materialize_batch_deltas(
    signed_changes: DataFrame, address_book: DataFrame
) -> DataFrame:
    """Compute and materialize the aggregate deltas for each batch of signed changes."""
    deltas = updates.compute_aggregate_deltas(
        signed_changes, address_book, by=["batch"]
    )
    return materialize(
        merge_aggregates(deltas, by=["batch"]), "shifts", partition_by=["batch"]
    )


def _save_lookup(version: Version, partial_aggregates: DataFrame) -> None:
    aggregates = version.write("tallies", merge_aggregates(partial_aggregates))
    updates.build_lookup_from_aggregates(aggregates).save(version)


def _assign_batches(feed: DataFrame, batches: int) -> tuple[DataFrame, int]:
    """Assign a ``batch`` per contiguous ``update_id`` range and return the feed and batch count."""
    min_id, max_id = feed.agg(F.min("update_id"), F.max("update_id")).first()
    batch_indices = range(0 if min_id is None else batches)
    start_ids = {min_id + (max_id - min_id + 1) * i // batches for i in batch_indices}
    batch_id = sum(
        ((col("update_id") >= start).cast("int") for start in start_ids), lit(-1)
    )
    return feed.withColumn("batch", batch_id), len(start_ids)
