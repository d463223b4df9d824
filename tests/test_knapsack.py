"""Tests for budget-constrained selection against a brute-force reference."""

import itertools
import random

import pytest

from brickyield.operators import budget_search
from brickyield.operators.budget_search import SearchConfig
from brickyield.operators.choices import select_best_versions
from brickyield.operators.knapsack import best_subset
from brickyield.plans import selection
from brickyield.session import create_small_df
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.tables import read_table
from tests.brute_force import best_total
from tests.support import (
    collect_sorted_rows,
    run_sql,
    run_reference_query,
    write_tables,
)

ITEMS_SCHEMA = "unit_id bigint, cost double, profit_per_day double"


def make_items_df(spark, items):
    return create_small_df(
        spark, [(i, *item) for i, item in enumerate(items)], ITEMS_SCHEMA
    )


def random_problem(rng: random.Random, size: int) -> list[tuple[float, float]]:
    """Generate (cost, gain) items from a known easy, degenerate or hard knapsack instance class."""
    costs = [round(rng.uniform(0.01, 40), rng.choice([0, 2])) for _ in range(size)]
    gain_fn = rng.choice(
        [
            lambda cost: rng.uniform(-5, 50),
            lambda cost: cost * 0.3,
            lambda cost: cost + 5,
            lambda cost: cost * rng.uniform(0.95, 1.05),
            lambda cost: 7.0,
        ]
    )
    items = [(cost, gain_fn(cost)) for cost in costs]
    return items + items[:1] * rng.choice([0, 0, 3, 12]) + [(500.0, 1e4), (1e300, 1.0)]


def assert_optimal_selections(spark, problems, budget, search):
    rows = [
        (name, i, *item)
        for name, items in problems.items()
        for i, item in enumerate(items)
    ]
    items_df = create_small_df(spark, rows, f"name int, {ITEMS_SCHEMA}")
    result = best_subset(items_df, budget, by=["name"], search=search)
    selected = result.chosen.toPandas()
    summaries = result.summary.collect()
    assert sorted(summary.name for summary in summaries) == sorted(problems)
    for summary in summaries:
        group = selected[selected.name == summary.name]
        optimum = best_total(*zip(*problems[summary.name]), budget)
        assert group.unit_id.is_unique and (group.cost * 100).round().sum() <= round(
            budget * 100
        )
        assert group.profit_per_day.sum() == pytest.approx(optimum, rel=1e-9)
        assert (summary.status, summary.units) == ("optimal", len(group))
        assert (
            summary.upper_bound
            >= summary.best_total
            == pytest.approx(optimum, rel=1e-9)
        )
        assert summary.spend == pytest.approx(group.cost.sum())


@pytest.fixture
def later_passes(monkeypatch):
    """Return a list that records one entry for each search pass after the first."""
    calls, original_fn = [], budget_search._moves_left
    monkeypatch.setattr(
        budget_search,
        "_moves_left",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    return calls


def test_outperforms_greedy_selection(spark):
    items_df = make_items_df(spark, [(10.0, 60.0), (20.0, 100.0), (30.0, 120.0)])
    result = best_subset(items_df, 50)
    assert collect_sorted_rows(result.flag(items_df), "unit_id", "selected") == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]
    assert collect_sorted_rows(result.summary, "best_total", "upper_bound") == [
        (220.0, 240.0)
    ]


def test_selects_zero_cost_items_and_skips_ineligible_items(spark):
    edge_cases = [
        (0.0, 1.0),
        (0.004, 1.0),
        (-1.0, 9.0),
        (None, 9.0),
        (1.0, None),
        (1.0, 0.0),
        (9.0, 99.0),
    ]
    result = best_subset(make_items_df(spark, [*edge_cases, (5.004, 2.0)]), 5)
    assert collect_sorted_rows(result.chosen, "unit_id") == [(0,), (1,), (7,)]


def test_selects_nothing_when_all_items_exceed_budget(spark):
    result = best_subset(make_items_df(spark, [(10.0, 60.0), (1e300, 100.0)]), 9.99)
    assert collect_sorted_rows(result.summary) == [
        (9.99, "optimal", 2, 0, 0.0, 0.0, 0, 0.0)
    ]


def test_solves_batch_of_random_problems(cluster_like):
    rng = random.Random(1)
    problems = {name: random_problem(rng, rng.randint(1, 40)) for name in range(300)}
    assert_optimal_selections(cluster_like, problems, 100.5, SearchConfig())


def test_stays_optimal_when_moves_and_states_exceed_task_limits(spark):
    rng = random.Random(2)
    problems = {name: random_problem(rng, 10) for name in range(80)}
    assert_optimal_selections(
        spark, problems, 90, SearchConfig(moves_per_task=4, states_per_task=6)
    )


def test_hard_instance_optimizations_preserve_optimality(spark, monkeypatch):
    monkeypatch.setattr(budget_search, "FIRST_PASS_STATES", 1)
    rng, problems = random.Random(6), {}
    for name in range(150):
        costs = [
            round(rng.uniform(3, 40), rng.choice([2, *[0] * 6])) for _ in range(28)
        ]
        bonus, noise = rng.choice([0, 2, -2]), rng.choice([0, 1e-6, 1e-2, 1])
        problems[name] = [
            (cost, cost + bonus + rng.uniform(0, noise)) for cost in costs
        ]
        problems[name] += problems[name][:1] * 3
    assert_optimal_selections(spark, problems, 150.37, SearchConfig())


@pytest.mark.parametrize("copy", [(7.0, 70.0), (7.0, 21.0), (7.0, 0.1)])
def test_stays_optimal_with_many_duplicate_items(spark, copy):
    rng = random.Random(3)
    items = [(round(rng.uniform(5, 30), 2), rng.uniform(1, 30)) for _ in range(1000)]
    assert_optimal_selections(spark, {0: items + [copy] * 500}, 1000, SearchConfig())


def test_many_low_cost_items_require_few_passes(spark, later_passes):
    rng = random.Random(5)
    high_yield_items = [(3000.0, 9000.0), (3000.0, 8900.0), (3000.0, 8800.0)]
    problems = {
        0: high_yield_items + [(100.0, rng.uniform(1, 20)) for _ in range(9000)],
        1: high_yield_items
        + [(round(rng.uniform(90, 200), 2), rng.uniform(1, 20)) for _ in range(9000)],
    }
    assert_optimal_selections(spark, problems, 6550, SearchConfig())
    assert len(later_passes) <= 2


def test_equal_gain_to_cost_ratios_fill_large_budget_within_cents(spark):
    rng = random.Random(4)
    costs = [round(rng.uniform(1e5, 3e6), 2) for _ in range(3000)]
    summary = best_subset(
        make_items_df(spark, [(c, c / 300) for c in costs]), 1.5e8
    ).summary.first()
    assert summary.status == "optimal"
    assert 1.5e8 - 0.15 <= summary.spend <= 1.5e8


@pytest.mark.parametrize("bonus", [0, 20_000, -20_000])
@pytest.mark.parametrize("digits", [2, 20])
def test_uniform_markup_is_solved_optimally_in_two_passes(
    spark, medium_market, later_passes, bonus, digits
):
    targets_df = read_table(spark, medium_market, "targets")
    appraisals_df = targets_df.selectExpr(
        "unit_id",
        f"round(value * 1.1 + {bonus}, {digits}) AS point_estimate",
        "30D AS estimated_days",
    )
    inputs = {"targets": targets_df, "appraisals": appraisals_df}
    summary = selection.selection_summary(spark, inputs).first()
    assert summary.status == "optimal" and len(later_passes) <= 1
    assert 1.5e8 - 0.2 <= summary.spend <= 1.5e8


@pytest.mark.parametrize(
    ("digits", "bonus", "budget"),
    [(2, 60, 1.5e8), (2, -60, 1.5e8), (-3, 0, 150_000_777.77)],
)
def test_linear_gains_reach_cardinality_bound(spark, digits, bonus, budget):
    rng = random.Random(4)
    costs = sorted(
        (round(rng.uniform(1e5, 3e6), digits) for _ in range(5000)), reverse=bonus < 0
    )
    count = sum(spent <= budget for spent in itertools.accumulate(costs)) + (bonus < 0)
    result = best_subset(
        make_items_df(spark, [(c, c / 300 + bonus) for c in costs]), budget
    )
    summary = result.summary.first()
    assert summary.spend <= budget
    assert summary.best_total == pytest.approx(1.5e8 / 300 + bonus * count, rel=1e-9)


def test_very_large_costs_count_towards_budget_and_are_selectable(spark, tmp_path):
    costs = [5.0, 7.0, *[1e19] * 15]
    inputs = write_tables(
        tmp_path,
        targets=[{"unit_id": i, "value": cost} for i, cost in enumerate(costs)],
        appraisals=[
            {"unit_id": i, "point_estimate": cost * (20 - i), "estimated_days": 1.0}
            for i, cost in enumerate(costs)
        ],
    )
    flagged_df = selection.select_within_budget_approx(spark, inputs)
    assert collect_sorted_rows(
        flagged_df.where("selected = 1 AND cost > 10"), "unit_id"
    ) == [(2,)]


@pytest.mark.parametrize(
    ("seed", "search"),
    [
        (0, SearchConfig()),
        (1, SearchConfig()),
        (2, SearchConfig(moves_per_task=40, states_per_task=300)),
    ],
)
def test_selects_at_most_one_version_per_unit(spark, seed, search):
    rng = random.Random(seed)
    units = [[(0, 1.0), (4, 5.0), (4, 5.0), (8, 9.0)], [(900, 1e4), (3, -1.0)]]
    for _ in range(40):
        costs = [rng.randint(5, 60) for _ in range(rng.randint(1, 4))]
        units.append(
            [(cost, cost * rng.uniform(1 - 0.5 / 5**seed, 1.01)) for cost in costs]
        )
    units += [units[5]] * 20
    totals = [0.0] * 302
    for versions in units:
        totals = [
            max(
                [
                    totals[budget],
                    *(totals[budget - c] + gain for c, gain in versions if c <= budget),
                ]
            )
            for budget in range(302)
        ]
    rows = [
        (grade, i, *version)
        for i, unit in enumerate(units)
        for grade, version in enumerate(unit)
    ]
    items_df = create_small_df(spark, rows, f"grade int, {ITEMS_SCHEMA}")
    selected = select_best_versions(
        items_df, 301, version="grade", search=search
    ).chosen.toPandas()
    assert selected.unit_id.is_unique and selected.cost.sum() <= 301
    assert selected.profit_per_day.sum() == pytest.approx(totals[-1], rel=1e-9)


def test_meets_tolerance_on_greedy_worst_case(spark):
    items_df = make_items_df(spark, [(1.0, 2.0), (100.0, 100.0)])
    summary = best_subset(
        items_df, 100, search=SearchConfig(tolerance=0.01)
    ).summary.first()
    assert (summary.status, summary.best_total) == ("within_tolerance", 100.0)


def eligible_candidates(input_dir):
    query = """
        SELECT unit_id, value AS cost, (point_estimate - value) / estimated_days AS gain
        FROM targets JOIN appraisals USING (unit_id)
        WHERE estimated_days > 0 AND value > 0 AND point_estimate > value"""
    return run_sql(input_dir, query).to_pandas()


def test_select_within_budget(spark, market, tmp_path):
    flagged = selection.select_within_budget(
        spark, market, str(tmp_path), budget=4e7
    ).toPandas()
    eligible = eligible_candidates(market)
    selected = flagged[flagged.selected == 1]
    optimum = best_total(eligible.cost, eligible.gain, 4e7)
    assert sorted(flagged.unit_id) == sorted(
        run_reference_query(market, "profit_per_day").unit_id
    )
    assert set(selected.unit_id) <= set(eligible.unit_id) and selected.cost.sum() <= 4e7
    assert selected.profit_per_day.sum() == pytest.approx(optimum, rel=1e-9)
    summary = OutputFolder(spark, str(tmp_path)).read("summary").first()
    assert (summary.status, summary.best_total) == (
        "optimal",
        pytest.approx(optimum, rel=1e-9),
    )


def test_select_within_budget_approx(spark, market):
    flagged = selection.select_within_budget_approx(spark, market).toPandas()
    eligible = eligible_candidates(market)
    selected = flagged[flagged.selected == 1]
    budget = eligible.cost.sum() / 10
    assert selected.cost.sum() <= budget
    assert selected.profit_per_day.sum() >= 0.99 * best_total(
        eligible.cost, eligible.gain, budget
    )


def test_selection_summary(spark, small_market):
    summary = selection.selection_summary(spark, small_market).first()
    eligible = eligible_candidates(small_market)
    ranked = eligible.iloc[(-eligible.gain / eligible.cost).argsort()]
    fractions = ((1.5e8 - ranked.cost.cumsum()) / ranked.cost + 1).clip(0, 1)
    assert (summary.budget, summary.affordable) == (150_000_000, len(eligible))
    assert summary.best_total == pytest.approx(
        best_total(eligible.cost, eligible.gain, 1.5e8)
    )
    assert summary.upper_bound == pytest.approx(
        (fractions * ranked.gain).sum(), rel=1e-12
    )


def test_budget_frontier(spark, market):
    eligible = eligible_candidates(market)
    frontier = collect_sorted_rows(selection.budget_frontier(spark, market))
    assert [budget for budget, *_ in frontier] == [n * 50_000_000 for n in range(1, 7)]
    for budget, total, _, spend in frontier:
        assert total == pytest.approx(
            best_total(eligible.cost, eligible.gain, budget), rel=1e-9
        )
        assert spend <= budget


def test_select_per_neighborhood(spark, market, tmp_path):
    summaries = selection.select_per_neighborhood(
        spark, market, str(tmp_path)
    ).collect()
    places = (
        run_reference_query(market, "matched_targets")
        .sort_values("place_id")
        .drop_duplicates("unit_id")
    )
    groups = dict(
        list(eligible_candidates(market).merge(places).groupby("neighborhood"))
    )
    assert sorted(summary.neighborhood for summary in summaries) == sorted(groups)
    for summary in summaries:
        group = groups[summary.neighborhood]
        assert summary.eligible == len(group) and summary.spend <= 5e6
        optimum = best_total(group.cost, group.gain, 5e6)
        assert summary.best_total == pytest.approx(optimum, rel=1e-9)
    selected_df = OutputFolder(spark, str(tmp_path)).read("chosen")
    assert selected_df.count() == sum(summary.units for summary in summaries)


def test_best_total_is_zero_for_empty_input(spark, tmp_path):
    summary_df = selection.selection_summary(spark, write_tables(tmp_path))
    assert collect_sorted_rows(summary_df) == [
        (150_000_000, "optimal", 0, 0.0, 0.0, 0, 0.0)
    ]
