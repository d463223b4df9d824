"""Plan data transfers between shards by solving a minimum-cost flow problem."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass

_SOURCE = "source"
_SINK = "sink"
_BACKBONE = "backbone"


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    reverse: _Arc | None = None


_FlowNetwork = Mapping[Hashable, list[_Arc]]


def plan_min_cost_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
    cross_zone_cost: int = 4,
) -> dict[tuple[int, int], int]:
    """Return the bytes assigned to each (old shard, new shard) pair. Retained shards keep their id.

    The cost per byte is 0 within a shard and 1 between shards, plus ``cross_zone_cost`` if the
    shards are in different ``zones`` (e.g. racks). Transfers are routed through one hub per zone,
    so the network size is linear rather than quadratic in the number of shards.
    """
    total_bytes = sum(sizes.values())
    zones = zones or {}
    if total_bytes > sum(capacities):
        raise ValueError(
            f"The shards hold {sum(capacities)} bytes, but there are {total_bytes}"
        )
    network: _FlowNetwork = defaultdict(list)
    forward_arcs: _FlowNetwork = defaultdict(list)

    def add_arc(
        tail: Hashable, head: Hashable, cost: int = 0, capacity: int = total_bytes
    ) -> None:
        arc = _Arc(head, capacity, cost)
        arc.reverse = _Arc(tail, 0, -cost, arc)
        network[tail].append(arc)
        network[head].append(arc.reverse)
        forward_arcs[tail].append(arc)

    for old_shard, size in sorted(sizes.items()):
        add_arc(_SOURCE, ("old", old_shard), capacity=size)
        add_arc(("old", old_shard), ("zone", zones.get(old_shard)), cost=1)
        add_arc(("old", old_shard), ("new", old_shard))
    for new_shard, capacity in enumerate(capacities):
        add_arc(("zone", zones.get(new_shard)), ("new", new_shard))
        add_arc(("new", new_shard), _SINK, capacity=capacity)
    for zone in [None, *sorted(set(zones.values()))]:
        add_arc(("zone", zone), _BACKBONE, cost=cross_zone_cost)
        add_arc(_BACKBONE, ("zone", zone))

    while any(arc.room for arc in network[_SOURCE]):
        for path, flow in _push_blocking_flow(_find_admissible_arcs(network)):
            for arc in path:
                arc.reverse.room += flow

    flow_graph = {
        tail: [_Arc(a.head, a.reverse.room, a.cost) for a in forward_arcs[tail]]
        for tail in network
    }
    transfers: Counter = Counter()
    for path, flow in _push_blocking_flow(flow_graph):
        transfers[path[0].head[1], path[-2].head[1]] += flow
    return dict(transfers)


def _find_admissible_arcs(network: _FlowNetwork) -> _FlowNetwork:
    """Return the arcs on minimum-cost paths in the residual network, breaking ties by hop count."""
    unreachable = (math.inf, math.inf)
    distance = {_SOURCE: (0, 0)}
    queue = deque([_SOURCE])
    while queue:
        cost, hops = distance[tail := queue.popleft()]
        for arc in network[tail]:
            if arc.room and (cost + arc.cost, hops + 1) < distance.get(
                arc.head, unreachable
            ):
                distance[arc.head] = (cost + arc.cost, hops + 1)
                queue.append(arc.head)
    return {
        tail: [
            a
            for a in network[tail]
            if distance.get(a.head) == (cost + a.cost, hops + 1)
        ]
        for tail, (cost, hops) in distance.items()
    }


def _push_blocking_flow(dag: _FlowNetwork) -> Iterator[tuple[list[_Arc], int]]:
    """Saturate source-to-sink paths until none remain, yielding each path and its flow."""
    path: list[_Arc] = []
    while dag[_SOURCE]:
        node = path[-1].head if path else _SOURCE
        out_arcs = dag[node]
        if node == _SINK:
            bottleneck = min(arc.room for arc in path)
            for arc in path:
                arc.room -= bottleneck
            yield path, bottleneck
            path = []
        elif not out_arcs:
            path.pop()
        elif out_arcs[-1].room and (
            out_arcs[-1].head == _SINK or dag[out_arcs[-1].head]
        ):
            path.append(out_arcs[-1])
        else:
            out_arcs.pop()
