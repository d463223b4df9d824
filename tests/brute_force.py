"""Brute-force reference implementations of logic that SQL cannot express.

They share no code with the library.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd

from tests.support import run_reference_query

PRICE_FEATURES = ["garages", "useful_area", "group_value"]
TIME_FEATURES = [
    *["rooms", "garages", "useful_area", "interior_quality", "value"],
    *["group_rooms", "group_garages", "group_area", "group_value", "group_days"],
]
FEATURES = {"price": PRICE_FEATURES, "time": TIME_FEATURES}
LABELS = {"price": "value", "time": "time_on_market"}
KEY_COLUMNS = ["unit_id", "place_id"]


def load_model_inputs(folder: str, source: str) -> pd.DataFrame:
    df = run_reference_query(folder, "neighborhood_features")
    return df[df.source == source].sort_values(KEY_COLUMNS, ignore_index=True)


def apply_caps(df: pd.DataFrame, **caps: float) -> pd.DataFrame:
    return df.assign(**{name: np.fmin(df[name], cap) for name, cap in caps.items()})


def apply_time_caps(df: pd.DataFrame) -> pd.DataFrame:
    return apply_caps(df, rooms=4, garages=4, useful_area=300, value=2_500_000)


def load_training_set(folder: str, model: str) -> tuple[np.ndarray, np.ndarray]:
    df = load_model_inputs(folder, "listings")
    if model == "time":
        df = apply_time_caps(df[df.sold == 1])
    df = df.dropna(subset=[*FEATURES[model], LABELS[model]])
    return df[FEATURES[model]].to_numpy(float), df[LABELS[model]].to_numpy(float)


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit ordinary least squares and return ``[intercept, *weights]``."""
    centered = x - x.mean(axis=0)
    scale = np.where(np.ptp(x, axis=0) > 0, centered.std(axis=0), np.inf)
    weights = np.linalg.lstsq(centered / scale, y - y.mean(), rcond=1e-7)[0] / scale
    return np.r_[y.mean() - x.mean(axis=0) @ weights, weights]


def fit_lasso(x: np.ndarray, y: np.ndarray, alpha: float = 10.0) -> np.ndarray:
    """Fit a lasso model by trying every sign pattern and return ``[intercept, *weights]``."""
    centered = x - x.mean(axis=0)
    gram = centered.T @ centered / len(y)
    xty = centered.T @ (y - y.mean()) / len(y)
    non_constant = np.flatnonzero(np.ptp(x, axis=0) > 0)
    best_weights = np.zeros(x.shape[1])
    best_loss = 0.0
    for size in range(1, len(non_constant) + 1):
        signs = np.array(list(itertools.product([-1, 1], repeat=size))).T
        for active in map(list, itertools.combinations(non_constant, size)):
            sub_gram = gram[np.ix_(active, active)]
            stddevs = np.sqrt(np.diag(sub_gram))
            if np.linalg.eigvalsh(sub_gram / np.outer(stddevs, stddevs))[0] < 1e-11:
                continue
            fits = np.linalg.solve(sub_gram, xty[active, None] - alpha * signs)
            losses = (
                fits * (sub_gram @ fits / 2 - xty[active, None]) + alpha * abs(fits)
            ).sum(axis=0)
            losses[(np.sign(fits) != signs).any(axis=0)] = np.inf
            if losses.min() < best_loss:
                best_weights = np.zeros(x.shape[1])
                best_loss = losses.min()
                best_weights[active] = fits[:, losses.argmin()]
    return np.r_[y.mean() - x.mean(axis=0) @ best_weights, best_weights]


def predict(coefficients: np.ndarray, x: np.ndarray | pd.DataFrame) -> np.ndarray:
    return coefficients[0] + (np.asarray(x, float) * coefficients[1:]).sum(axis=1)


def held_out_errors(
    x: np.ndarray, y: np.ndarray, alpha: float = 10.0
) -> list[np.ndarray]:
    """Return the residuals for each fold of an unshuffled five-fold cross-validation."""
    return [
        y[fold]
        - predict(fit_lasso(np.delete(x, fold, 0), np.delete(y, fold), alpha), x[fold])
        for fold in np.array_split(np.arange(len(y)), 5)
    ]


def best_total(costs, gains, budget: float, units=None) -> float:
    """Return the knapsack optimum from the full Pareto frontier of (cost in cents, gain) pairs.

    If ``units`` is given, at most one item is selected per unit.
    """
    options_by_unit = {}
    for unit, cost, gain in zip(
        itertools.count() if units is None else units, costs, gains
    ):
        if gain > 0 and 0 <= cost <= budget + 1:
            options_by_unit.setdefault(unit, [(0, 0.0)]).append(
                (round(cost * 100), gain)
            )
    total_costs, total_gains = np.zeros(1, dtype=np.int64), np.zeros(1)
    for options in options_by_unit.values():
        total_costs = np.concatenate([total_costs + price for price, _ in options])
        total_gains = np.concatenate([total_gains + gain for _, gain in options])
        order = np.argsort(total_costs, kind="stable")
        total_costs, total_gains = total_costs[order], total_gains[order]
        improves = np.r_[
            True, total_gains[1:] > np.maximum.accumulate(total_gains)[:-1]
        ]
        keep_mask = improves & (total_costs <= round(budget * 100))
        total_costs, total_gains = total_costs[keep_mask], total_gains[keep_mask]
    return float(total_gains.max())


def on_globe(row: dict) -> bool:
    latitude = row["latitude"]
    longitude = row["longitude"]
    return (
        None not in (latitude, longitude)
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def haversine(origin: dict, places: list[dict]) -> np.ndarray:
    origin_lat, origin_lon = np.radians([origin["latitude"], origin["longitude"]])
    lats = np.radians([place["latitude"] for place in places])
    lons = np.radians([place["longitude"] for place in places])
    lon_term = np.cos(origin_lat) * np.cos(lats) * np.sin((lons - origin_lon) / 2) ** 2
    lat_term = np.sin((lats - origin_lat) / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(lat_term + lon_term, 1)))


def nearest_places(
    origin: dict, places: list[dict], key: str, radius_m: float, count: int = 1
) -> list[tuple[dict, float]]:
    """Find the origin's nearest neighbors by linear scan. All places need valid coordinates."""
    if not on_globe(origin):
        return []
    candidates = [
        p for p in zip(places, haversine(origin, places)) if p[1] <= radius_m + 1e-6
    ]
    neighbors = []
    while candidates and len(neighbors) < count:
        min_distance = min(distance for _, distance in candidates)
        neighbors.append(
            min(
                (p for p in candidates if p[1] <= min_distance + 1e-6),
                key=lambda p: p[0][key],
            )
        )
        candidates.remove(neighbors[-1])
    return neighbors


def clusters(places: list[dict], link_m: float) -> list[tuple[int, int, int]]:
    """Find connected components by BFS and return sorted (place_id, cluster_id, cluster_size)."""
    places = sorted(filter(on_globe, places), key=lambda place: place["place_id"])
    adjacency = np.array([haversine(place, places) <= link_m for place in places])
    labels = np.full(len(places), -1)
    for start in range(len(places)):
        frontier = (np.arange(len(places)) == start) & (labels < 0)
        while frontier.any():
            labels[frontier] = start
            frontier = adjacency[frontier].any(axis=0) & (labels < 0)
    return [
        (place["place_id"], places[root]["place_id"], int((labels == root).sum()))
        for place, root in zip(places, labels)
    ]
