"""Binary labelling of a small graph by minimum s-t cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the labels that maximise the total ``gains`` of the True nodes minus the weight of the cut edges.

    A positive gain is the capacity of an arc from the source, and a negative one of an arc to the sink. Flow is
    pushed along shortest augmenting paths until none remain; nodes still reachable from the source are labelled
    True. Ties are broken in favour of the labelling with the fewest True nodes.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    # Once a node cannot reach the sink it never will again, so later searches skip it.
    is_source_side = [False] * len(gains)
    for start in range(len(gains)):
        while excess[start] > 0 and not is_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, is_source_side
            )
            if end is None:
                for node in predecessors:
                    is_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
            excess[start] -= flow
            excess[end] += flow
    return is_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    is_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not is_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None
