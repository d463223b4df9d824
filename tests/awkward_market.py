"""A small synthetic market dataset that is far dirtier and more skewed than real data.

All addresses, geocoder responses and corrupted texts are fictional. A third of the rows in each
table share one hot key: a coordinate pair, unit, point or purchase list.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

# Above 2 ** 53, so that casting an id to double causes a detectable loss of precision.
FIRST_ID = 2**60
DEFAULT_MAP_PIN = (-12.5, -53.5)

ADVERT_DATES = [
    *(date(year, month, 1) for year in (2022, 2023) for month in (3, 6, 7, 8)),
    *(date(1970, 1, 1), date(2023, 6, 30), date(9999, 11, 1)),
]
NEIGHBORHOODS = [
    *["Centro"] * 6,
    *["CENTRO", "Água Fria", "Água Fria", "outros", "Other", "", "\tVila"] * 2,
    *["Sul-Leste", "a.b`c", "\U0001f3e0", "Ａlto"],
]
INVALID_RESPONSES = [
    None,
    "",
    "<html>busy</html>",
    '{"error": "quota"}',
    '{"address_components": []}',
    '{"address_components": [{"long_name": "Cut", "types": ["sublocality"]}], "geometry": {"loc',
    '{"address_components": [{"long_name": "Tail", "types": []}]} and more',
    "{'address_components': [{'long_name': 'Quotes', 'types': []}]}",
    '[{"address_components": [{"long_name": "Listed", "types": []}]}]',
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table except the raw CSV lines."""
    rng = random.Random(seed)
    coords = [(-12 - rng.random() / 100, -53 - rng.random() / 100) for _ in range(45)]
    edge_coords = [
        (0.0, 0.0),
        (-0.0, 0.0),
        (None, None),
        (-12.5, None),
        (-125.0, -535.0),
        (90.0, 7.0),
    ]

    def maybe_null(value, null_rate=0.08):
        return None if rng.random() < null_rate else value

    def sample_skewed(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    def make_location(pair):
        return dict(zip(("latitude", "longitude"), pair))

    def make_listing():
        area = rng.choice(
            [-1.0, 0.0, 3000.5, *(rng.uniform(20, 450) for _ in range(30))]
        )
        price = round(abs(area) * rng.uniform(6000, 14000), rng.choice([-3, -3, 2]))
        return {
            **make_location(sample_skewed(DEFAULT_MAP_PIN, coords + edge_coords)),
            "rooms": maybe_null(rng.choice([1, 2, 3, 4, 6, 99])),
            "garages": maybe_null(rng.randint(0, 7)),
            "useful_area": maybe_null(area),
            "interior_quality": maybe_null(rng.randint(0, 4)),
            "value": maybe_null(rng.choice([-250_000.0, *[price] * 40])),
            "time_on_market": maybe_null(
                float(rng.randint(-8, 60) + int(abs(area)) // 4)
            ),
            "sold": maybe_null(rng.choice([0, 0, 1, 1, 1, 2])),
        }

    def make_timestamp():
        return datetime(2024, 1, 7, 23, 59, 59) + timedelta(
            seconds=rng.choice([0, 1, 9e5, 5e6])
        )

    def make_address(index):
        name = "Centro" if index == 0 else rng.choice(NEIGHBORHOODS)
        street = rng.choice(["Rua A", "rua a", 'Ed. "Sol" - Rua B', " Rua C\\ ", ""])
        postal_code = rng.choice(["00417-220", "00417", "", "99999-000 "])
        text = f"{street}, {index} - {name}, Cidade - XA, {postal_code}, País"
        malformed = [None, "", "Cidade - XA, País", f"{text},"]
        geocoded_names = [name, f"{name}\xa0\t", f" {name}", name.lower(), None]
        return {
            "address": rng.choice(malformed) if index % 9 == 8 else text,
            "geocoded_neighborhood": rng.choice(geocoded_names),
        }

    def make_response(index):
        types = [
            ["route"],
            ["sublocality"],
            ["sublocality_level_1"],
            ["Sublocality", None],
            None,
        ]
        components = [
            {"long_name": maybe_null(f"Nome {index} ç{i}"), "types": rng.choice(types)}
            for i in range(rng.randint(1, 4))
        ]
        payload = {
            "address_components": components,
            "formatted_address": maybe_null(f"Rua\n{index}"),
        }
        if index % 4:
            payload["geometry"] = {
                "location": {"lat": -12, "lng": -53.25},
                "extra": [1],
            }
        text = json.dumps(payload, indent=rng.choice([None, 1]))
        return (
            text
            if index % 3
            else INVALID_RESPONSES[index // 3 % len(INVALID_RESPONSES)]
        )

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)

    listings = [{"unit_id": FIRST_ID + n, **make_listing()} for n in range(900)]
    targets = [{"unit_id": FIRST_ID + 1000 + n, **make_listing()} for n in range(200)]
    known_coords = [
        DEFAULT_MAP_PIN,
        DEFAULT_MAP_PIN,
        *coords[:38],
        *coords[:6],
        *edge_coords[1:4],
    ]
    addresses = [
        {"place_id": FIRST_ID - n, **make_location(pair), **make_address(n)}
        for n, pair in enumerate(known_coords)
    ]
    addresses.append(
        {
            "place_id": 5,
            **make_location((1.0, 1.0)),
            "address": "R, 1 - Nova, C - X, 1, P",
        }
    )
    targets.append({"unit_id": -1, **make_listing(), **make_location((1.0, 1.0))})
    for n, bad_coords in enumerate(
        [
            DEFAULT_MAP_PIN[::-1],
            (DEFAULT_MAP_PIN[0] * 1e6, DEFAULT_MAP_PIN[1]),
            (1e6, 1e6),
        ]
    ):
        listings.append({"unit_id": FIRST_ID + 900 + n, **make_location(bad_coords)})
    unit_ids = [unit["unit_id"] for unit in listings + targets]

    return {
        "listings": listings,
        "targets": targets,
        "addresses": addresses,
        "gps_points": [
            {
                "point_id": n,
                **make_location(sample_skewed(DEFAULT_MAP_PIN, coords + edge_coords)),
            }
            for n in range(60)
        ],
        "geocode_responses": with_duplicates(
            [
                {
                    "response_id": FIRST_ID + n,
                    "point_id": sample_skewed(0, range(65)),
                    "fetched_at": make_timestamp(),
                    "response": make_response(n),
                }
                for n in range(150)
            ]
        ),
        "appraisals": [
            {
                "unit_id": unit_id,
                "point_estimate": maybe_null(rng.uniform(1e5, 5e6)),
                "estimated_days": maybe_null(float(rng.randint(-3, 30))),
            }
            for unit_id in [*rng.sample(unit_ids, 800), 12345]
        ],
        "purchases": with_duplicates(
            [
                {
                    "unit_id": FIRST_ID + rng.randrange(100),
                    "round_id": sample_skewed(0, range(25)),
                    "value": maybe_null(rng.choice([0.0, 0.1, 1 / 3, 7.5e5])),
                    "predicted_days": maybe_null(
                        rng.choice([-8, -3, -0.0, 0, 6.9, 7, 1e-7, 2e4])
                    ),
                    "profit": maybe_null(rng.choice([0.0, 0.2, -4e4, 9e5])),
                }
                for _ in range(120)
            ]
        ),
        "listing_updates": with_duplicates(
            [
                {
                    "update_id": FIRST_ID + n,
                    "unit_id": sample_skewed(FIRST_ID, unit_ids[780:930]),
                    "updated_at": make_timestamp(),
                    "withdrawn": rng.random() < 0.2,
                    **make_listing(),
                }
                for n in range(400)
            ]
        ),
        "saved_models": [
            {"model_name": name, "feature": feature, "coefficient": coefficient}
            for name, weights in SUPPLIED_MODELS.items()
            for feature, coefficient in weights.items()
        ],
        "listing_history": [
            {
                "unit_id": unit_id,
                "advertised_on": maybe_null(rng.choice(ADVERT_DATES)),
                "price_paid": maybe_null(
                    rng.choice([0.0, 1.0, *[rng.uniform(1e5, 5e6)] * 8])
                ),
            }
            for unit_id in [*unit_ids[20:], 12345]
        ],
        "renovation_rates": [
            {"from_quality": grade, "cost_per_m2": cost, "work_days": days}
            for grade, cost, days in [(1, 20.0, 3.0), (2, 2.5, -40.0), (4, 0.0, 0.0)]
        ],
    }


SUPPLIED_MODELS = {
    "price": {
        "intercept": -9e5,
        "garages": 4e4,
        "useful_area": 1e4,
        "group_value": 0.5,
    },
    "time": {
        **{"intercept": -60.0, "rooms": -1.0, "garages": 2.0, "useful_area": 0.1},
        **{
            "interior_quality": 0.0,
            "value": 2e-5,
            "group_rooms": 0.0,
            "group_garages": -2.0,
        },
        **{"group_area": -0.05, "group_value": -5e-6, "group_days": 0.9},
    },
}
