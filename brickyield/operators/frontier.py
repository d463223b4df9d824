"""Executor-side kernels of the budget search, which apply and prune moves.

A state is a set of changes to the greedy selection: the extra ``cents`` it spends, the extra
``gain`` it earns, the ``flips`` that produce it, and the ``forfeit`` by which it lowers the linear
bound. Moves with the same ``turn`` are mutually exclusive. See ``budget_search`` for an overview.
"""

from __future__ import annotations

import bisect
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# A hard problem's frontier is combined with an approximate frontier (sketch) once it reaches
# FIRST_SKETCH_AT states, and again each time it quadruples.
FIRST_SKETCH_AT, SKETCH_STATES = 256, 16_384
_AMOUNTS = ("cents", "gain", "forfeit")


@dataclass(frozen=True)
class _ParetoFrontier:
    """Non-dominated states by ascending cents, each with its ``node`` in a ``_BackpointerTree``."""

    cents: np.ndarray
    gain: np.ndarray
    forfeit: np.ndarray
    node: np.ndarray

    @classmethod
    def of(cls, records: list[dict]) -> _ParetoFrontier:
        cents, *amounts = ([record[name] for record in records] for name in _AMOUNTS)
        return cls(
            np.array(cents, np.int64), *np.array(amounts), np.arange(len(records))
        )

    def __getitem__(self, kept: np.ndarray | slice) -> _ParetoFrontier:
        return _ParetoFrontier(*(array[kept] for array in vars(self).values()))

    def united(self, other: _ParetoFrontier) -> _ParetoFrontier:
        merged = _ParetoFrontier(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )
        order = np.argsort(merged.cents, kind="stable")
        order = order[
            np.diff(np.maximum.accumulate(merged.gain[order]), prepend=-np.inf) > 0
        ]
        return merged[
            order[np.diff(merged.cents[order], append=np.iinfo(np.int64).max) != 0]
        ]

    def best_pair(self, other: _ParetoFrontier, slack: int) -> tuple[float, int, int]:
        """Return the gain and nodes of the best pair (one state per frontier) within ``slack``."""
        best_fit = np.searchsorted(self.cents, slack - other.cents, side="right") - 1
        totals = np.where(best_fit >= 0, self.gain[best_fit] + other.gain, -np.inf)
        best_index = totals.argmax()
        return (
            float(totals[best_index]),
            self.node[best_fit[best_index]],
            other.node[best_index],
        )


class _BackpointerTree:
    """Parent pointers for reconstructing the moves that produced each state.

    The first nodes are the task's initial states, whose flips are given in ``initial_flips``.
    """

    def __init__(self, initial_flips: list[list]):
        self._given = initial_flips
        self._size = len(initial_flips)
        self._starts = []
        self._parents = []
        self._spans = []

    def extend(
        self,
        states: _ParetoFrontier,
        moves: list[dict],
        state_filter: Callable[[_ParetoFrontier], np.ndarray],
    ) -> _ParetoFrontier:
        """Expand each state by at most one move and return those selected by ``state_filter``."""
        # The bound assumes every move with a negative forfeit is applied, so skipping one lowers it.
        skip_penalty = sum(max(-move["forfeit"], 0) for move in moves)
        expanded = states = replace(states, forfeit=states.forfeit + skip_penalty)
        num_states = len(states.node)
        for index, move in enumerate(moves):
            sums = (getattr(states, name) + move[name] for name in _AMOUNTS)
            expanded = expanded.united(
                _ParetoFrontier(*sums, -1 - index * num_states - np.arange(num_states))
            )
        expanded = expanded[state_filter(expanded)]
        new_indices = np.flatnonzero(expanded.node < 0)
        move_indices, parent_indices = np.divmod(
            -1 - expanded.node[new_indices], num_states
        )
        for index, move in enumerate(moves):
            parents = states.node[parent_indices[move_indices == index]]
            expanded.node[new_indices[move_indices == index]] = self._size + np.arange(
                len(parents)
            )
            self._starts.append(self._size)
            self._parents.append(parents.astype(np.int32))
            self._spans.append(move["span"])
            self._size += len(parents)
        return expanded

    def flips(self, node: int) -> list:
        spans = []
        while node >= len(self._given):
            step = bisect.bisect_right(self._starts, node) - 1
            spans.append(self._spans[step])
            node = self._parents[step].item(node - self._starts[step])
        return self._given[node] + spans


def search_shares(
    moves_per_task: int, states_per_task: int, batches: Batches
) -> Batches:
    """Apply each problem's ``moves`` to a chunk of its ``states`` until they exceed the task limit.

    A state rejoins the frontier when the search passes the ``turn`` at which it was suspended.
    """
    return _update_rows(
        batches, lambda share: _advance_search(share, moves_per_task, states_per_task)
    )


def fit_lines(batches: Batches) -> Batches:
    """Set each problem's ``line`` to the tightest linear bound for a sample of its ``moves``."""
    return _update_rows(batches, _fit_linear_bound)


def drop_outclassed_moves(batches: Batches) -> Batches:
    """Prune dominated moves. Input must be sorted by problem, ascending cents and descending gain.

    A move is only needed together with all moves that dominate it (cost no more and gain no less).
    It is dropped if a chain of those reaches length ``most``, the maximum number of moves that an
    improving selection can apply or exclude.
    """
    current_problem, chain_tails = None, []
    for batch in batches:
        keep_mask = []
        columns = (batch[name].to_pylist() for name in ("problem", "gain", "most"))
        for problem, gain, max_moves in zip(*columns, strict=True):
            if problem != current_problem:
                current_problem, chain_tails = problem, []
            chain_length = bisect.bisect_right(chain_tails, -gain)
            keep_mask.append(chain_length < max_moves)
            if chain_length < max_moves:
                chain_tails[chain_length : chain_length + 1] = [-gain]
        yield batch.filter(pa.array(keep_mask, pa.bool_())).drop_columns("most")


def _update_rows(batches: Batches, update: Callable[[dict], None]) -> Batches:
    for batch in batches:
        for index in range(len(batch)):
            (row,) = batch.slice(index, 1).to_pylist()
            update(row)
            yield pa.RecordBatch.from_pylist([row], batch.drop_columns("moves").schema)


def _turn_key(record: dict) -> tuple:
    return tuple(record["turn"].values())


def _group_moves_by_turn(moves: list[dict]) -> list[list[dict]]:
    return [list(group) for _, group in groupby(moves, _turn_key)]


def _advance_search(share: dict, moves_per_task: int, states_per_task: int) -> None:
    """Update the share's ``best`` in place and replace its ``states`` with those still open."""
    initial_states = share["states"]
    moves = share["moves"]
    line = share["line"]
    pending = _ParetoFrontier.of(initial_states)
    untried = _ParetoFrontier.of(moves)
    move_groups = _group_moves_by_turn(moves)
    tree = _BackpointerTree([state["flips"] for state in initial_states])
    turn_keys = [_turn_key(group[0]) for group in move_groups]
    resume_at = np.array(
        [bisect.bisect_right(turn_keys, _turn_key(state)) for state in initial_states]
    )

    def get_upper_bounds(states: _ParetoFrontier) -> np.ndarray:
        # A state needs another move to improve on the best solution. All remaining moves are
        # multiples of the step, and in the last phase none has a lower loss than the current one.
        remaining_cents = share["slack"] - states.cents
        unspendable = remaining_cents % turn["step"]
        loss = turn["loss"] if turn["step"] == share["step"] else 0.0
        rate_bound = (
            states.gain + share["rate"] * (remaining_cents - unspendable) - loss
        )
        return np.minimum(
            rate_bound, line["bound"] - states.forfeit - line["slope"] * unspendable
        )

    def can_improve(states: _ParetoFrontier) -> np.ndarray:
        exceeds_best = (
            get_upper_bounds(states) > share["best"]["gain"] + share["margin"]
        )
        return exceeds_best & (states.cents <= share["room"])

    def update_best(
        completions: _ParetoFrontier, get_flips: Callable[[int], list]
    ) -> None:
        gain, node, completion_node = frontier.best_pair(completions, share["slack"])
        if gain > share["best"]["gain"]:
            share["best"] = {
                "gain": gain,
                "flips": tree.flips(node) + get_flips(completion_node),
            }

    frontier, sketch_threshold = pending[:0], (
        FIRST_SKETCH_AT if line["bound"] < np.inf else np.inf
    )
    for turn_index, group in enumerate(move_groups):
        turn = group[0]["turn"]
        if (resume_mask := resume_at == turn_index).any():
            frontier = frontier.united(pending[resume_mask])
        if len(frontier.node) >= sketch_threshold:
            gap = get_upper_bounds(frontier).max() - share["best"]["gain"]
            tolerance = (
                share["margin"] if sketch_threshold == FIRST_SKETCH_AT else max(gap, 0)
            )
            remaining_cents = share["slack"] - np.median(frontier.cents)
            update_best(
                *_approximate_frontier(
                    move_groups[turn_index:],
                    remaining_cents,
                    share["rate"],
                    tolerance / 4,
                )
            )
            sketch_threshold = 4 * len(frontier.node)
        if len(frontier.node):
            update_best(untried, lambda index: [moves[index]["span"]])
            frontier = tree.extend(frontier, group, can_improve)
        untried = untried[len(group) :]
        if len(frontier.node) > states_per_task:
            break

    share["states"] = []
    if len(untried.node) or len(moves) >= moves_per_task:
        share["states"] = [
            initial_states[index] for index in np.flatnonzero(resume_at > turn_index)
        ] + [
            dict(
                turn=turn,
                cents=cents,
                gain=gain,
                forfeit=forfeit,
                flips=tree.flips(node),
            )
            for cents, gain, forfeit, node in zip(
                *(a.tolist() for a in vars(frontier).values())
            )
        ]


def _fit_linear_bound(problem: dict) -> None:
    """Set the problem's ``line`` by ternary search for the slope that minimizes the bound.

    The bound is convex in the slope, and the optimal bonus puts some move exactly on the line.
    """
    moves = [
        [move[name] for name in ("cents", "gain", "units")] for move in problem["moves"]
    ]
    cents, gain, units = np.array(moves, np.float64).T

    def fit_line(slope: float) -> dict:
        residuals = gain - slope * cents
        bonuses = np.append(0, residuals[units != 0] / units[units != 0])
        bonus_totals = bonuses * np.where(
            bonuses > 0, problem["most_units"], problem["fewest_units"]
        )
        bounds = bonus_totals + np.maximum(residuals - bonuses[:, None] * units, 0).sum(
            axis=1
        )
        bound = slope * problem["slack"] + bounds.min()
        return {"slope": slope, "bonus": bonuses[bounds.argmin()], "bound": bound}

    low, high = 0.0, 100 * problem["rate"]
    for _ in range(100):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        is_decreasing = fit_line(left)["bound"] > fit_line(right)["bound"]
        low, high = (left, high) if is_decreasing else (low, right)
    problem["line"] = fit_line(low)


def _approximate_frontier(
    move_groups: list[list[dict]],
    target_cents: float,
    rate: float,
    forfeit_tolerance: float,
) -> tuple[_ParetoFrontier, Callable[[int], list]]:
    """Return sampled states that spend about ``target_cents``, and a function to get their flips.

    This heuristic only finds good selections early. It never excludes one from the exact search.
    """
    tree = _BackpointerTree([[]])
    rng = np.random.default_rng(len(move_groups))
    radius = (
        abs(target_cents)
        + 3 * np.median([abs(group[0]["cents"]) for group in move_groups])
        + 1
    )

    def select_per_bucket(states: _ParetoFrontier) -> np.ndarray:
        candidates = np.flatnonzero(
            states.forfeit <= states.forfeit.min() + forfeit_tolerance
        )
        offsets = (states.cents[candidates] - target_cents / 2) / radius
        in_range = abs(offsets) < 1
        buckets = np.floor(offsets * SKETCH_STATES / 2 + rng.random())
        buckets = np.where(in_range, buckets, SKETCH_STATES * np.sign(offsets))
        is_bucket_start = np.diff(buckets, prepend=-np.inf) > 0
        # Perturb the rate to break near-ties between states at random. Outside the radius, bias it
        # to select the nearest state.
        rates = rate * np.where(in_range, rng.choice([0, 2]), 2 * (offsets > 0))
        scores = states.gain[candidates] - rates * states.cents[candidates]
        max_scores = np.maximum.reduceat(scores, np.flatnonzero(is_bucket_start))[
            np.cumsum(is_bucket_start) - 1
        ]
        return candidates[scores == max_scores]

    states = _ParetoFrontier.of([{"cents": 0, "gain": 0.0, "forfeit": 0.0}])
    for index in rng.permutation(len(move_groups)):
        states = tree.extend(states, move_groups[index], select_per_bucket)
    return states, tree.flips
