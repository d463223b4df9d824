"""Exact search for the best changes to a greedy selection, run in tasks of bounded size.

Candidate changes (*moves*) are applied in order of loss to a Pareto frontier of states (Nemhauser
and Ullmann, 1969). Each improved solution prunes more moves, so one short pass usually suffices.

More passes are needed if gains are nearly linear in costs, since almost no move then has a loss.
These *hard* problems are restarted with three optimizations:

* approximate frontiers of the remaining moves, which complete a state to use nearly all the budget;
* a linear upper bound (``line``): if an item gains ``slope`` per cent plus ``bonus``, moves gain at
  most slope times slack, plus bonus times added units, plus each move's excess over the line;
* two phases: non-round prices first, then multiples of a round ``step``, which cannot spend a
  state's slack modulo that step.

Any remaining states are searched to completion. After each pass they are sorted by cents and
repartitioned, so that states from different tasks are compared and dominated ones are pruned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    inline,
    lit,
    min_by,
    percentile_approx,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from brickyield.operators.frontier import (
    drop_outclassed_moves,
    fit_lines,
    search_shares,
)
from brickyield.operators.joins import join_lookup
from brickyield.operators.ordering import add_row_numbers
from brickyield.session import get_shuffle_partitions
from brickyield.sources.scratch import materialize, scratch_iterations

# Relative tolerance within which two totals are considered equal.
EXACT_TOLERANCE = 5e-10
# A problem that exceeds this many states in the first pass is treated as hard (nearly linear).
FIRST_PASS_STATES = 10_000
# The round step is the highest power of ten that divides the cents of this fraction of the moves.
ROUND_SHARE = 0.75

_NO_FLIPS = "CAST(array() AS array<array<bigint>>)"
_GREEDY_STATES = f"""array(named_struct(
    'turn', named_struct('step', 0L, 'loss', 0D, 'place', 0L),
    'cents', 0L, 'gain', 0D, 'forfeit', 0D, 'flips', {_NO_FLIPS}))"""
_NO_LINE = "named_struct('slope', 0D, 'bonus', 0D, 'bound', double('inf'))"


@dataclass(frozen=True)
class SearchConfig:
    """Search tolerance and per-task limits. The limits never affect the proven total.

    The search stops once the total is proven to be within the relative ``tolerance`` of the optimum.
    """

    tolerance: float = EXACT_TOLERANCE
    moves_per_task: int = 500
    states_per_task: int = 200_000


def find_best_flips(
    greedy: DataFrame, moves: DataFrame, search: SearchConfig, rivals: int = 1
) -> DataFrame:
    """Return the ``problem`` and ``span`` of each move in an optimal selection.

    Each move has a sort key, ``turn``, and the ``cents``, ``gain`` and ``units`` that it adds. Up to
    ``rivals`` moves may share a turn; these are mutually exclusive.
    """
    count = greedy.count()
    first_pass_limit = min(FIRST_PASS_STATES, search.states_per_task)
    moves = moves.withColumns({"turn": _move_order_key(lit(1)), "forfeit": lit(0.0)})
    initial_shares = greedy.selectExpr(
        *(
            "problem",
            "rate",
            "slack",
            "room",
            "margin",
            "1L AS step",
            f"{_NO_LINE} AS line",
        ),
        f"named_struct('gain', 0D, 'flips', {_NO_FLIPS}) AS best",
        f"{_GREEDY_STATES} AS states",
    )
    results = _run_search_pass(
        initial_shares, count, moves, replace(search, states_per_task=first_pass_limit)
    )
    max_state_count = results.agg(F.max(size("states"))).first()[0] or 0
    if max_state_count > first_pass_limit:
        results, moves = _restart_hard_problems(
            results, moves, first_pass_limit, search.moves_per_task
        )
    if max_state_count > 0:
        results = _search_until_optimal(results, moves, search, rivals)
    return results.selectExpr("problem", "explode(best.flips) AS span")


def _run_search_pass(
    shares: DataFrame, count: int, moves: DataFrame, search: SearchConfig
) -> DataFrame:
    kernel = partial(search_shares, search.moves_per_task, search.states_per_task)
    top_moves = _top_moves_per_kind(moves, search.moves_per_task)
    return materialize(_run_tasks(shares, count, top_moves, kernel), "shares")


def _search_until_optimal(
    results: DataFrame, moves: DataFrame, search: SearchConfig, rivals: int
) -> DataFrame:
    """Run search passes until each problem's ``best`` is proven optimal, and return the problems."""
    problems = results.drop("states")
    share_size = max(search.states_per_task // 2, 1)
    for _ in scratch_iterations():
        candidates = problems.unionByName(results.drop("states"))
        best = candidates.groupBy("problem").agg(F.max("best").alias("best"))
        problems = materialize(problems.drop("best").join(best, "problem"), "problems")
        open_problems = problems.filter("line.bound > best.gain + margin")
        open_shares = results.join(open_problems, "problem", "left_semi")
        states, count = add_row_numbers(
            open_shares.select("problem", inline("states")),
            ["problem", "cents"],
            "place",
        )
        if count == 0:
            break
        moves = materialize(_moves_left(moves, states, problems, rivals), "moves")
        shares = states.groupBy(
            "problem", expr(f"place div {share_size} AS share")
        ).agg(expr("collect_list(struct(turn, cents, gain, forfeit, flips)) AS states"))
        shares = problems.join(shares.drop("share"), "problem")
        results = _run_search_pass(shares, count, moves, search)
    return problems


def _run_tasks(
    shares: DataFrame, count: int, moves: DataFrame, kernel: Callable
) -> DataFrame:
    """Join each share (a chunk of states) to its problem's short move list and apply the kernel.

    ``count`` is an upper bound on the number of shares.
    """
    move = struct("turn", "cents", "gain", "units", "forfeit", "span")
    moves_by_problem = moves.groupBy("problem").agg(
        sort_array(collect_set(move)).alias("moves")
    )
    num_partitions = get_shuffle_partitions(shares.sparkSession) if count > 1 else 1
    task_inputs = shares.join(moves_by_problem, "problem").repartition(num_partitions)
    return task_inputs.mapInArrow(kernel, task_inputs.drop("moves").schema.toNullable())


def _top_moves_per_kind(moves: DataFrame, count: int, *kinds: str) -> DataFrame:
    """Return the top-ranked moves per problem and kind. Spark applies the limit before shuffling."""
    rank = F.rank().over(
        Window.partitionBy("problem", *map(expr, kinds)).orderBy("turn")
    )
    return moves.withColumn("rank", rank).filter(col("rank") <= count).drop("rank")


def _move_order_key(step: Column) -> Column:
    return struct(step.cast("long").alias("step"), "turn.loss", "turn.place")


def _restart_hard_problems(
    results: DataFrame, moves: DataFrame, state_limit: int, sample_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return all problems and moves, with hard problems reset and given a step and linear bound."""
    is_hard = size("states") > state_limit
    hard = _with_step_and_unit_bounds(
        results.filter(is_hard).withColumn("states", expr(_GREEDY_STATES)), moves
    )

    def join_moves(problems: DataFrame, how: str = "inner") -> DataFrame:
        problem_params = problems.select("problem", "step", "line")
        return join_lookup(moves, problem_params, ["problem"], how, spread_by=["span"])

    # Sample the best round and non-round moves, plus a few at each distance from the greedy cutoff.
    sample = _top_moves_per_kind(
        join_moves(hard), (sample_size + 1) // 2, "cents % step = 0"
    ).union(
        _top_moves_per_kind(join_moves(hard), 4, "cents > 0", "floor(log2(turn.place))")
    )
    fitted = materialize(_run_tasks(hard, hard.count(), sample, fit_lines), "lined")

    is_round = F.min(expr("cents % step = 0")).over(
        Window.partitionBy("problem", "turn")
    )
    move_updates = {
        "turn": _move_order_key(when(is_round, col("step")).otherwise(1)),
        "forfeit": expr("zeroifnull(line.slope * cents + line.bonus * units - gain)"),
    }
    moves = join_moves(fitted, "left").withColumns(move_updates).select(moves.columns)
    moves = materialize(moves, "moves")
    excess_gains = moves.groupBy("problem").agg(
        expr("sum(greatest(-forfeit, 0)) AS beyond")
    )
    bonus_sql = "line.bonus * IF(line.bonus > 0, most_units, fewest_units)"
    line = col("line").withField(
        "bound", expr(f"line.slope * slack + {bonus_sql} + beyond")
    )
    restarted = (
        fitted.join(excess_gains, "problem")
        .withColumn("line", line)
        .select(results.columns)
    )
    return materialize(restarted.union(results.filter(~is_hard)), "shares"), moves


def _with_step_and_unit_bounds(problems: DataFrame, moves: DataFrame) -> DataFrame:
    """Add the ``step`` that divides most prices, and bounds on the number of units that moves add.

    Items are indivisible, so the slack allows only ``most_units`` at the price of the break item
    (the first that does not fit), and any improvement needs ``fewest_units`` at that item's gain.
    """
    powers = lit([10**exponent for exponent in range(13)]).cast("array<long>")
    largest_divisor = array_max(
        F.filter(powers, lambda power: col("cents") % power == 0)
    )
    per_unit = expr(
        "struct(try_divide(cents, units) AS price, try_divide(gain, units) AS gain)"
    )
    break_items = moves.groupBy("problem").agg(
        min_by(per_unit, when(col("units") > 0, col("turn"))).alias("edge"),
        percentile_approx(largest_divisor, 1 - ROUND_SHARE).alias("step"),
        F.count("*").alias("moves"),
    )
    break_items = materialize(break_items, "edges")
    unit_totals = (
        join_lookup(moves, break_items, ["problem"], spread_by=["span"], weight="moves")
        .groupBy("problem", "edge", "step")
        .agg(
            expr("sum(greatest(units - try_divide(cents, edge.price), 0)) AS cheaper"),
            expr("sum(greatest(gain / edge.gain - units, 0)) AS richer"),
            expr("sum(abs(units)) AS all_units"),
        )
    )
    with_bounds = (
        problems.drop("step")
        .join(unit_totals, "problem")
        .selectExpr(
            *problems.columns,
            "least(floor(try_divide(slack, edge.price) + cheaper + 1e-9), all_units) AS most_units",
            "greatest(floor(margin / edge.gain - richer + 1), -all_units) AS fewest_units",
        )
    )
    return materialize(with_bounds, "hard")


def _moves_left(
    moves: DataFrame, states: DataFrame, problems: DataFrame, rivals: int
) -> DataFrame:
    """Return the moves some state has yet to try, excluding those pruned by bounds or dominance."""
    gaps = problems.selectExpr(
        *("problem", "step", "rate * slack - margin - best.gain AS lead"),
        "line.bound - margin - best.gain AS line_lead",
    )
    progress = (
        states.groupBy("problem")
        .agg(F.min("turn").alias("reached"))
        .join(gaps, "problem")
    )
    with_progress = join_lookup(
        moves, materialize(progress, "fronts"), ["problem"], spread_by=["span"]
    )
    min_loss = expr("IF(reached.step = step, reached.loss, 0)")
    max_moves = rivals * coalesce(try_divide("lead", min_loss), lit(float("inf")))
    return (
        with_progress.filter(
            "turn > reached AND turn.loss < lead AND forfeit < line_lead"
        )
        .select(*moves.columns, max_moves.alias("most"))
        .sortWithinPartitions("problem", "cents", desc("gain"), "turn")
        .mapInArrow(drop_outclassed_moves, moves.schema)
    )
