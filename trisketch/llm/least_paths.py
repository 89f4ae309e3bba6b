"""Shortest paths through layered graphs, with lexicographic tie-breaking by prefix doubling.

Each arc is labeled with a letter, so a path defines a label sequence (the audit string). Once the cost from every node
to the end is known, only optimal arcs are kept. Nodes are then ranked by their smallest label sequence of length 1, 2,
4, ..., as in suffix array construction. The final ranks select each node's outgoing arc, and paths are reconstructed
by pointer jumping. Label sequences are never materialized for comparison.
"""

from typing import NamedTuple

import numpy as np

from trisketch.llm.arrays import sizes_to_offsets


class ArcTables(NamedTuple):
    """Arc attributes indexed by layer, state and slot.

    An arc leads to ``state`` in the same layer, or in the next layer if ``advances`` is set. Missing arcs have infinite
    cost. The ``letter`` label must be positive and must determine whether the arc advances.
    """

    cost: np.ndarray
    letter: np.ndarray
    state: np.ndarray
    advances: np.ndarray


class ShortestPaths:
    """Compute the ``cost`` and lexicographic ``rank`` of the best path from every node to the end of its chain.

    The layers of ``arcs`` form chains of the given ``lengths``, and each chain must end in its state in
    ``exit_states``. Ranks are comparable across chains.
    """

    def __init__(self, arcs: ArcTables, lengths: np.ndarray, exit_states: np.ndarray):
        n_layers, self._states, n_slots = arcs.cost.shape
        self._end, self._dead = n_layers * self._states, n_layers * self._states + 1
        self._first_layers = sizes_to_offsets(lengths)
        layer_idx = np.arange(n_layers)
        chain_idx = np.repeat(np.arange(len(lengths)), lengths)
        remaining_layers = self._first_layers[chain_idx + 1] - layer_idx - 1
        inner_target = (
            layer_idx[:, None, None] + arcs.advances
        ) * self._states + arcs.state
        exit_target = np.where(
            arcs.state == exit_states[chain_idx, None, None], self._end, self._dead
        )
        target = np.where(
            arcs.advances & (remaining_layers == 0)[:, None, None],
            exit_target,
            inner_target,
        ).reshape(-1, n_slots)
        arc_cost = arcs.cost.reshape(-1, n_slots)

        self.cost = self._costs(arc_cost, target, remaining_layers)
        path_cost = arc_cost + self.cost[target]
        is_optimal = np.isfinite(path_cost) & (
            path_cost == self.cost[: self._end, None]
        )
        labels = np.where(
            is_optimal, arcs.letter.reshape(-1, n_slots), arcs.letter.max() + 1
        )
        target = np.where(
            is_optimal & (labels == labels.min(axis=1, keepdims=True)),
            target,
            self._dead,
        )
        self.rank = self._ranks(labels.min(axis=1), target)
        self._slot = self.rank[target].argmin(axis=1)
        self._successor = np.append(
            target[np.arange(self._end), self._slot], [self._end, self._dead]
        )

    def first_nodes(self, chains: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the start nodes for the given chains and entry states."""
        return self._first_layers[chains] * self._states + states

    def trace(
        self, starts: np.ndarray
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return the arc count of the best path from each start, and the layer, state and slot of all arcs in path order."""
        path_idx = np.flatnonzero(np.isfinite(self.cost[starts]))
        node = starts[path_idx]
        step = np.zeros(len(path_idx), np.int64)
        pointer, stride = self._successor, 1
        while (has_next := pointer[node] < self._end).any():
            path_idx = np.append(path_idx, path_idx[has_next])
            step = np.append(step, step[has_next] + stride)
            node = np.append(node, pointer[node[has_next]])
            pointer, stride = pointer[pointer], 2 * stride
        node = node[np.argsort(path_idx * stride + step)]
        return np.bincount(path_idx, minlength=len(starts)), (
            *np.divmod(node, self._states),
            self._slot[node],
        )

    def _costs(
        self, arc_cost: np.ndarray, target: np.ndarray, remaining_layers: np.ndarray
    ) -> np.ndarray:
        """Compute each node's minimum cost to the end by relaxing arcs from the last layer back, for all chains at once."""
        cost = np.append(np.full(self._end, np.inf), [0, np.inf])
        for layers in np.split(
            np.argsort(remaining_layers),
            sizes_to_offsets(np.bincount(remaining_layers))[1:-1],
        ):
            nodes = (layers[:, None] * self._states + np.arange(self._states)).ravel()
            layer_arc_costs = arc_cost[nodes]
            layer_targets = target[nodes]
            while (
                (min_cost := (layer_arc_costs + cost[layer_targets]).min(axis=1))
                < cost[nodes]
            ).any():
                cost[nodes] = min_cost
        return cost

    def _ranks(self, labels: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Rank nodes by their lexicographically smallest label sequence using prefix doubling.

        Each node keeps one pointer per state to the nodes where its smallest prefix of the current length can end.
        """
        rank = np.append(labels, [0, labels.max() + 1]).astype(np.int64)
        pointers = np.full((len(rank), self._states), self._dead, np.int32)
        node, slot = np.nonzero(target != self._dead)
        pointers[node, target[node, slot] % self._states] = target[node, slot]
        pointers[self._end] = self._end
        while (pointers < self._end).any():
            next_ranks = rank[pointers]
            min_next_rank = next_ranks.min(axis=1)
            rank = np.unique(
                rank * (rank.max() + 1) + min_next_rank, return_inverse=True
            )[1]
            pointers = pointers[
                np.where(next_ranks == min_next_rank[:, None], pointers, self._dead)
            ].min(axis=1)
        return rank
