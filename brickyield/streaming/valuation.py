"""Streaming target scoring and incremental refitting of the price model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from brickyield.models.moments import Moments, compute_stable_moments
from brickyield.models.valuation import (
    Valuation,
    fit_from_stats,
    aggregate_training_stats,
)
from brickyield.operators.locations import join_addresses
from brickyield.operators.neighborhoods import (
    GROUP_COLUMN,
    NeighborhoodLookup,
    merge_aggregates,
)
from brickyield.operators.returns import is_worth_buying, profit_columns
from brickyield.plans.market_data import MarketData
from brickyield.settings import (
    COORDINATES,
    GROUP_MEANS,
    PRICE_MODEL,
    ROW_KEY,
    ModelSpec,
)
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import Inputs, stream_table
from brickyield.streaming.sinks import append_idempotently, process_available_batches

OFFERS_SCHEMA = """
    unit_id bigint, place_id bigint, predicted_price double, predicted_days double,
    cost double, profit double, profit_per_day double
"""


def stream_score_targets(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Score incoming targets with the supplied models and append the profitable ``offers``."""
    data = MarketData(spark, inputs)
    output = OutputFolder(spark, output_dir)
    addresses = _materialize_address_book(data)
    valuation = Valuation.supplied(
        join_addresses(data["listings"], addresses), data["saved_models"]
    )
    price = col("predicted_price")
    days = col("predicted_days")
    profit_metrics = profit_columns(price, col("value"), days)

    def score_batch(targets: DataFrame, batch_id: int) -> None:
        scored = valuation.with_resale(
            valuation.lookup.transform(join_addresses(targets, addresses))
        )
        offers = scored.withColumns(profit_metrics).filter(is_worth_buying())
        append_idempotently(
            output,
            "offers",
            offers.select(*ROW_KEY, price, days, *profit_metrics),
            batch_id,
        )

    process_available_batches(
        stream_table(spark, inputs, "targets"), output, score_batch
    )
    return output.read_appended("offers", OFFERS_SCHEMA)


def stream_price_model(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refit the price model, matching a full fit without rereading past listings.

    Each batch is merged into the per-neighborhood statistics. Groups, means and coefficients are
    then recomputed and published as a loadable ``Valuation``. Returns the latest coefficients.
    """
    output = OutputFolder(spark, output_dir)
    addresses = _materialize_address_book(MarketData(spark, inputs))

    def refit(listings: DataFrame, batch_id: int) -> None:
        enriched = join_addresses(listings, addresses)
        previous_version = output.latest()

        def compute_moments(
            specs: Sequence[ModelSpec],
        ) -> tuple[NeighborhoodLookup, list[list[Moments]]]:
            stats = aggregate_training_stats(enriched, specs)
            if previous_version is not None:
                stats = merge_aggregates(
                    stats.unionByName(previous_version.read("tallies"))
                )
            lookup, moments = fit_from_stats(materialize(stats, "tallies"), specs)
            return lookup, [moments]

        # Sums can only be merged if they share an origin, so reuse that of the first training rows.
        if previous_version is not None and previous_version.read_json("training_rows"):
            centered_spec = replace(
                PRICE_MODEL, origin=previous_version.read_json("origin")
            )
            lookup, [[moments]] = compute_moments([centered_spec])
        else:
            lookup, [[moments]] = compute_stable_moments(compute_moments, [PRICE_MODEL])
        with output.publish("batch", batch_id) as version:
            version.write("tallies", lookup.table.drop(GROUP_COLUMN, *GROUP_MEANS))
            Valuation(lookup, {PRICE_MODEL.name: moments.fit()}).save(version)
            version.write_json("training_rows", moments.rows)
            version.write_json("origin", moments.spec.origin)
        output.retire_own_versions(before=batch_id - 1)

    process_available_batches(stream_table(spark, inputs, "listings"), output, refit)
    coefficients = output.read("coefficients").drop("model_name")
    training_rows = output.latest().read_json("training_rows")
    return coefficients.withColumn("training_rows", lit(training_rows).cast("long"))


def _materialize_address_book(data: MarketData) -> DataFrame:
    """Materialize the address book to avoid parsing it again for every batch."""
    return materialize(
        data.book.select("place_id", *COORDINATES, "neighborhood"), "book"
    )
