"""Business defaults. Each can be overridden by a parameter of the functions that use it."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

Caps = Mapping[str, float]

BUDGET = 150_000_000
DAYS_PER_WEEK = 7

# A location needs more than this many listings with a known sale status to form its own group.
RARE_THRESHOLD = 50
CATCH_ALL_GROUP = "outros"

# Minimum share of listings for a neighborhood to get its own indicator column.
RARE_SHARE = 0.01
RARE_LABEL = "Other"

# Upper bounds that keep data entry errors and outliers from skewing the linear models.
PRICE_CAPS: Caps = {"rooms": 5, "garages": 5, "useful_area": 400}
TIME_CAPS: Caps = {"rooms": 4, "garages": 4, "useful_area": 300, "value": 2_500_000}

# Maps each location feature to the listing column it averages per neighborhood group.
GROUP_MEANS = {
    "group_rooms": "rooms",
    "group_garages": "garages",
    "group_area": "useful_area",
    "group_value": "value",
    "group_days": "time_on_market",
}

# Features available before an apartment is listed, and outcomes known only afterwards.
UNIT_FEATURES = ("rooms", "garages", "useful_area", "interior_quality", "value")
SALE_OUTCOME = ("time_on_market", "sold")

COORDINATES = ("latitude", "longitude")

# Composite key: a unit has one row for each address at its coordinates.
ROW_KEY = ("unit_id", "place_id")


@dataclass(frozen=True)
class ModelSpec:
    """Label, features and training settings of a linear model.

    ``caps`` clip the model's inputs only, leaving the table unchanged. ``alpha`` is the Lasso
    penalty on the unscaled coefficients; 0 gives ordinary least squares. ``origin`` is the offset
    subtracted from each variable during fitting, and affects only numerical precision.
    """

    name: str
    label: str
    features: tuple[str, ...]
    caps: Caps = field(default_factory=dict)
    alpha: float = 10.0
    sold_only: bool = False
    origin: Mapping[str, float] = field(default_factory=dict)

    @property
    def prefix(self) -> str:
        """The model name as a safe column prefix, hex-encoded if necessary."""
        return (
            self.name
            if re.fullmatch("[a-z_]+", self.name)
            else f"x{self.name.encode().hex()}"
        )

    @property
    def variables(self) -> tuple[str, ...]:
        """The feature columns followed by the label column."""
        return (*self.features, self.label)

    def on_all_listings(self) -> ModelSpec:
        """Return a copy that has no caps and trains on both sold and unsold listings."""
        return replace(self, caps={}, sold_only=False)


PRICE_MODEL = ModelSpec(
    "price", "value", ("garages", "useful_area", "group_value"), PRICE_CAPS
)
TIME_MODEL = ModelSpec(
    "time", "time_on_market", (*UNIT_FEATURES, *GROUP_MEANS), TIME_CAPS, sold_only=True
)
