"""Streaming queries over listing updates.

Results are unaffected by duplicates, late data and micro-batch boundaries.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    try_divide,
    when,
)

from brickyield.operators.joins import join_lookup
from brickyield.operators.locations import deduplicate_addresses
from brickyield.operators.ordering import PARTITION_ID_COLUMN, with_ordered_partitions
from brickyield.operators.pruning import build_range_filter
from brickyield.operators.updates import UPDATE_ORDER
from brickyield.plans.market_data import MarketData
from brickyield.settings import COORDINATES
from brickyield.sources.outputs import ADDED, OutputFolder
from brickyield.sources.scratch import materialize, scratch_scope
from brickyield.sources.tables import Inputs, stream_table
from brickyield.streaming.repeats import deduplicate_stream
from brickyield.streaming.sinks import LiveTable, process_available_batches

STATE_SCHEMA = """
    unit_id bigint, updates bigint, update_id bigint, status string,
    value double, time_on_market double
"""
WEEKLY_SCHEMA = """
    neighborhood string, week_start date, updates bigint, sold_updates bigint,
    value_sum double, value_count bigint, mean_value double
"""
# A lead summarizes a run of consecutive prices for one unit and identifies the run's last update.
LEADS_SCHEMA = """
    unit_id bigint, cuts bigint, deepest_cut double, opening_value double, closing_value double,
    updated_at timestamp_ntz, update_id bigint
"""


def stream_listing_state(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest price, status and update count for each listing."""
    table = LiveTable(
        OutputFolder(spark, output_dir), "state", ["unit_id"], STATE_SCHEMA
    )
    latest = F.max(
        struct(*UPDATE_ORDER, "withdrawn", "sold", "value", "time_on_market")
    )
    status = (
        when(col("newest.withdrawn"), "withdrawn")
        .when(col("newest.sold") == 1, "sold")
        .when(col("newest.sold") == 0, "on_market")
        .otherwise("unknown")
    )
    states = (
        _stream_deduplicated_updates(spark, inputs)
        .groupBy("unit_id")
        .agg(count("*").alias("updates"), latest.alias("newest"))
        .select(
            *("unit_id", "updates", "newest.update_id"),
            status.alias("status"),
            *("newest.value", "newest.time_on_market"),
        )
    )
    process_available_batches(states, table.output, table.upsert, "update")
    return table.read()


def stream_weekly_activity(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Track updates, reported sales and mean asking price per neighborhood and calendar week.

    Weeks start on Monday, in UTC. Withdrawals are excluded. Late updates are applied to the week
    of their event time.
    """
    key = ["neighborhood", "week_start"]
    table = LiveTable(OutputFolder(spark, output_dir), "weeks", key, WEEKLY_SCHEMA)
    addresses = deduplicate_addresses(MarketData(spark, inputs).book).dropna(
        subset="neighborhood"
    )
    addresses = materialize(addresses.drop("place_id"), "book")
    metrics = {
        "updates": lit(1),
        "sold_updates": col("sold").eqNullSafe(1).cast("int"),
        "value_sum": col("value"),
        "value_count": isnotnull("value").cast("int"),
    }

    def merge_batch(updates: DataFrame, batch_id: int) -> None:
        week_start = trunc(col("updated_at").cast("date"), "week")
        enriched = join_lookup(updates, addresses, COORDINATES, spread_by=["update_id"])
        batch_totals = enriched.groupBy(
            "neighborhood", week_start.alias("week_start")
        ).agg(*(F.sum(expr).alias(name) for name, expr in metrics.items()))
        batch_totals = materialize(batch_totals, "weeks")
        weekly_totals = (
            batch_totals.unionByName(
                table.read(batch_totals).select(batch_totals.columns)
            )
            .groupBy(*key)
            .agg(*(F.sum(name).alias(name) for name in metrics))
            .withColumn("mean_value", try_divide("value_sum", "value_count"))
        )
        table.upsert(weekly_totals, batch_id)

    process_available_batches(
        _stream_deduplicated_updates(spark, inputs).filter("NOT withdrawn"),
        table.output,
        merge_batch,
    )
    return table.read().drop("value_sum", "value_count")


def stream_price_cuts(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Identify listings whose asking price has been cut, as purchase leads.

    A late update can add or remove a cut anywhere in a listing's history, so prices are stored in
    an append-only history table. Leads are refreshed whenever the number of batches has doubled
    and once the stream has caught up. A refresh only looks up the history of listings with a late
    or duplicate update.
    """
    table = LiveTable(
        OutputFolder(spark, output_dir), "leads", ["unit_id"], LEADS_SCHEMA
    )
    history = OutputFolder(spark, (table.output.folder / "history").path)
    prices = (
        stream_table(spark, inputs, "listing_updates")
        .filter("NOT withdrawn AND value > 0")
        .select("unit_id", *UPDATE_ORDER, "value")
    )

    def refresh_leads() -> None:
        first_pending_id = table.output.next_number()
        if pending := list(
            takewhile(lambda v: v.number >= first_pending_id, history.versions())
        ):
            new_prices = spark.read.parquet(
                *(v.path("prices.parquet") for v in pending)
            )
            leads = compute_updated_leads(
                new_prices, table.read(), history.read("prices")
            )
            table.upsert(leads, pending[0].number)

    def append_to_history(batch: DataFrame, batch_id: int) -> None:
        with history.publish(ADDED, batch_id) as version:
            version.write_sorted("prices", batch.distinct(), ["unit_id", *UPDATE_ORDER])
        if batch_id + 1 >= 2 * table.output.next_number():
            refresh_leads()

    process_available_batches(prices, history, append_to_history)
    with scratch_scope():
        refresh_leads()
    return table.read().filter(col("cuts") > 0).drop(*UPDATE_ORDER)


def compute_updated_leads(
    new_prices: DataFrame, leads: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the updated lead for each unit in ``new_prices``.

    If all of a unit's new prices come after its existing lead, the lead is updated incrementally.
    Otherwise it is recomputed from ``history``.
    """
    order = struct(*UPDATE_ORDER)
    updated_units = materialize(
        new_prices.groupBy("unit_id").agg(F.min(order).alias("earliest")), "units"
    )
    existing = leads.filter(build_range_filter(updated_units, "unit_id")).join(
        updated_units, "unit_id"
    )
    existing = materialize(
        existing.select(*leads.columns, (order >= existing.earliest).alias("late")),
        "leads",
    )

    late_units = materialize(existing.filter("late").select("unit_id"), "late")
    pruned_history = history.filter(build_range_filter(late_units, "unit_id"))
    past_prices = join_lookup(
        pruned_history, late_units, ["unit_id"], "left_semi", spread_by=["update_id"]
    )
    prices = new_prices.unionByName(past_prices).distinct()
    single_price_runs = prices.selectExpr(
        *("unit_id", "0 AS cuts", "double(NULL) AS deepest_cut"),
        *("value AS opening_value", "value AS closing_value", *UPDATE_ORDER),
    )
    runs = single_price_runs.unionByName(existing.filter("NOT late").drop("late"))
    # A long history can span partitions: merge runs within each one, then across the boundaries.
    partition_runs = _merge_price_runs(
        with_ordered_partitions(runs, ["unit_id", *UPDATE_ORDER]),
        ["unit_id", PARTITION_ID_COLUMN],
    )
    return _merge_price_runs(partition_runs, ["unit_id"])


def _merge_price_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive price runs into one per key, including the cuts between runs."""
    previous = lag("closing_value").over(
        Window.partitionBy(*keys).orderBy(*UPDATE_ORDER)
    )
    current = col("opening_value")
    order = struct(*UPDATE_ORDER)
    with_cuts = runs.withColumn(
        "_cut", when(current < previous, (previous - current) / previous)
    )
    return with_cuts.groupBy(*keys).agg(
        (F.sum("cuts") + count("_cut")).alias("cuts"),
        F.max(greatest("deepest_cut", "_cut")).alias("deepest_cut"),
        min_by("opening_value", order).alias("opening_value"),
        max_by("closing_value", order).alias("closing_value"),
        *(F.max(order)[name].alias(name) for name in UPDATE_ORDER),
    )


def _stream_deduplicated_updates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return deduplicate_stream(
        stream_table(spark, inputs, "listing_updates"), "update_id"
    )
