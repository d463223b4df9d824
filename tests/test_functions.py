"""Test column expressions against hand-computed results. All addresses are synthetic."""

import pytest
from pyspark.sql.functions import col

from brickyield.functions import addresses, errors, geo, geocoder, numbers
from brickyield.operators.returns import profit_columns
from brickyield.session import create_small_df


@pytest.fixture
def check(spark):
    """Return a helper that checks expressions against a mapping of inputs to expected outputs."""

    def assert_cases(schema, cases, *expressions):
        rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        actual = create_small_df(spark, rows, schema).select(*expressions).collect()
        assert [row[0] if len(row) == 1 else tuple(row) for row in actual] == list(
            cases.values()
        )

    return assert_cases


def test_extracts_address_components(check):
    cases = {
        "Rua A, 10 - Centro, Cidade - XA, 01000-000, País": (
            "Rua A",
            "Centro",
            "01000-000",
        ),
        "Ed. Sol - Rua B, 1 - Jardim Sul-Leste, C, \t1, P": ("Rua B", "Leste", "\t1"),
        "Rua C, 2 – Vila, C, 1, P": ("Rua C", "2 – Vila", "1"),
        "Cidade - XA, País": ("XA", None, "Cidade - XA"),
        ",,,": ("", "", ""),
        "": ("", None, None),
        None: (None, None, None),
    }
    extractors = (addresses.street, addresses.neighborhood, addresses.postcode)
    check("address string", cases, *(extract("address") for extract in extractors))


def test_names_differ_ignores_only_trailing_whitespace(check):
    cases = {
        ("A \t", "A\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"): False,
        (" A", "A"): True,
        ("a", "A"): True,
        ("A\N{ZERO WIDTH SPACE}", "A"): True,
        (None, None): True,
    }
    check("a string, b string", cases, addresses.names_differ("a", "b"))


def test_cap_column(check):
    cases = {-3: (-3, -3), 4: (4, 4), 5: (5, 5), 6: (5, 6), None: (5, None)}
    check(
        "rooms int",
        cases,
        *(numbers.cap_column("rooms", {"rooms": cap}) for cap in (5, -1)),
    )


def test_week_bins_truncate_towards_zero(check):
    cases = {
        -8.0: -7,
        -3.0: 0,
        6.9: 0,
        7.0: 7,
        None: None,
        1e19: 2**63 - 1,
        -1e300: -(2**63),
    }
    check("days double", cases, numbers.week_bin("days"))


def test_split_for_exact_sum_is_lossless(check):
    exact_part, remainder = numbers.split_for_exact_sum(col("x"))
    cases = {value: value for value in (0.1, 1 / 3, 4e-13, -1e15, 1e300)}
    check("x double", cases, exact_part.cast("double") + remainder)


def test_parse_response_rejects_malformed_json_and_allows_duplicate_keys(check):
    valid = '{"address_components": [{"long_name": "A"}], "x": 1, "x": [2], "seal": {}}'
    suffixes = [
        ',"x":1',
        ',"closed":true} junk',
        "] junk",
        ',{"seal":"0"}]',
        f",{valid}",
        valid,
        ",",
    ]
    invalid_values = [
        "NaN",
        "'a'",
        "01",
        '"a\tb"',
        '"\\q"',
        "[1,]",
        "+1",
        "tru",
        '{"y" 1}',
        "1 /* */",
    ]
    malformed = [valid + suffix for suffix in suffixes] + [valid[:-1], "", None]
    malformed += [
        f'{{"{key}": {value}}}' for value in invalid_values for key in ("x", "seal")
    ]
    cases = {valid: True, f" {valid}\n": True, **dict.fromkeys(malformed, False)}
    check("text string", cases, geocoder.parse_response("text").isNotNull())


def test_error_metrics_by_sale_status(check):
    actual, predicted, sold = map(col, ("actual", "predicted", "sold"))
    cases = {
        (100, 80, 1): (0.2, 0.0, 20.0, 0.2),
        (100, 120, 1): (0.2, 0.2, -20.0, -0.2),
        (100, 80, 0): (0.2, 0.2, 20.0, 0.2),
        (100, 120, 0): (0.2, 0.0, 0.0, 0.0),
        (-100, 100, 1): (2.0, 2.0, -200.0, 2.0),
        (0, 80, 1): (None, None, -80.0, None),
        (None, 80, 1): (None, None, None, None),
        (100, None, 0): (None, None, 0.0, 0.0),
    }
    check(
        "actual double, predicted double, sold int",
        cases,
        errors.percentage_error(actual, predicted),
        errors.censored_percentage_error(actual, predicted, sold),
        *errors.censored_residuals(actual, predicted, sold).values(),
    )


def test_profit_per_day_allows_negative_days_only_when_requested(check):
    cases = {
        (300, 100, 4): (50.0, 50.0),
        (100, 200, -10): (None, 10.0),
        (3, 1, 0): (None, None),
    }
    variants = (profit_columns(*map(col, "pcd"), strict) for strict in (True, False))
    check(
        "p double, c double, d double",
        cases,
        *(cols["profit_per_day"] for cols in variants),
    )


def test_formats_coordinates_as_dms(check):
    cases = {
        (-12.04339, -53.422667): "12 2m 36.2s S, 53 25m 21.6s W",
        (0.999999, 180.0): "1 0m 0.0s N, 180 0m 0.0s E",
        (1e300, 0.0): None,
        (None, 0.0): None,
    }
    check("a double, b double", cases, geo.format_dms(col("a"), col("b")))
