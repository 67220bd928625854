"""Binary labelling of a small graph by minimum s-t cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    A positive terminal is the capacity from the source to that node; a negative one is the capacity
    from the node to the sink. Edges are undirected ``(u, v, capacity)`` tuples. Flow is augmented
    along shortest paths, one BFS tree at a time, until the sink is unreachable. If several cuts
    are minimal, the one with the smallest source side is chosen.
    """
    excess = list(terminals)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    while True:
        queue = [node for node, amount in enumerate(excess) if amount > 0]
        predecessors: dict[int, int | None] = dict.fromkeys(queue)
        deficit_nodes = []
        for node in queue:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in predecessors:
                    predecessors[neighbour] = node
                    (deficit_nodes if excess[neighbour] < 0 else queue).append(
                        neighbour
                    )
        if not deficit_nodes:
            return [node in predecessors for node in range(len(excess))]
        for target in deficit_nodes:
            path, origin = [], target
            while (previous := predecessors[origin]) is not None:
                path.append((previous, origin))
                origin = previous
            flow = min(
                excess[origin], -excess[target], *(residual[u][v] for u, v in path)
            )
            excess[origin] -= flow
            excess[target] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
