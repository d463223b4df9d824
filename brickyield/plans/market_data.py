"""Input tables and derived views shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from brickyield.operators.cleaning import union_tables
from brickyield.operators.locations import join_addresses, with_address_parts
from brickyield.session import fits_broadcast
from brickyield.settings import COORDINATES, SALE_OUTCOME
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import Inputs, read_table


class MarketData:
    """Lazy loader for input tables, accessed by name: ``data["listings"]``."""

    def __init__(self, spark: SparkSession, inputs: Inputs):
        self._spark, self._inputs = spark, inputs
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._inputs, name)
        return self._tables[name]

    @cached_property
    def book(self) -> DataFrame:
        """The address lookup table with parsed street, neighborhood and postcode columns."""
        return with_address_parts(self["addresses"])

    @cached_property
    def located_listings(self) -> DataFrame:
        """Listings with their neighborhood, one row per address matched on coordinates."""
        return join_addresses(self["listings"], self.book)

    @cached_property
    def located_targets(self) -> DataFrame:
        """Targets with their neighborhood, one row per address matched on coordinates."""
        return join_addresses(self["targets"], self.book)

    @cached_property
    def reused_listings(self) -> DataFrame:
        """``located_listings``, materialized for reuse if the address join requires a shuffle."""
        return self.reused(self.located_listings)

    def reused_listings_and_targets(self) -> tuple[DataFrame, DataFrame]:
        """Return located listings and targets for reuse, computed with a single address join."""
        units = union_tables(
            "source", {name: self[name] for name in ("listings", "targets")}
        )
        located = self.reused(join_addresses(units, self.book), partition_by=["source"])
        listings = located.filter("source = 'listings'").drop("source")
        return listings, located.filter("source = 'targets'").drop(
            "source", *SALE_OUTCOME
        )

    def reused(self, located: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize located units for reuse if the address join requires a shuffle."""
        if fits_broadcast(self.book.select(*COORDINATES, "place_id", "neighborhood")):
            return located
        return materialize(located, "located", partition_by)
