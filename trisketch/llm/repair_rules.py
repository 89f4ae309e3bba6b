"""Conversation grammar, edit costs and minimum-cost repair of a bounded block of messages.

A block is represented by the ``kind`` of each message: its role and its condition (sound, truncated or unusable).
Each message is one layer of a graph whose nodes are the states of the role grammar and whose arcs are edits.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trisketch.llm.arrays import to_list_array, slice_by_capacity
from trisketch.llm.least_paths import ArcTables, ShortestPaths

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
CONDITIONS = SOUND, TRUNCATED, UNUSABLE = range(3)
CLOSING_KIND = -1

EDITS_SCHEMA = "ARRAY<STRUCT<message: INT, edit: STRING, role: STRING, cost: BIGINT>>"
CROSSINGS_SCHEMA = "ARRAY<STRUCT<cost: DOUBLE, rank: BIGINT, steps: BIGINT>>"
_MESSAGE_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class RepairRules:
    """Role grammar and edit costs. The default is an optional system message followed by user/assistant pairs.

    ``transitions[n]`` maps each role allowed in state n to the next state. A conversation starts in state 0 and must
    end in state 0 or one of ``final_states``. Roles are identified by their initial. Only ``assignable`` roles can be
    inserted or assigned to a message. Retaining a truncated message adds ``truncation`` to the cost of its edit.
    """

    transitions: Sequence[Mapping[str, int]] = (
        {"system": 1, "user": 2},
        {"user": 2},
        {"assistant": 3},
        {"user": 2},
    )
    final_states: Sequence[int] = (3,)
    assignable: Sequence[str] = ("user", "assistant")
    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncation: int = 3

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncation) < 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost at least 1"
            )
        if len({role[0] for role in self.roles}) < len(self.roles):
            raise ValueError(f"the roles {self.roles} must differ in their initials")

    @property
    def roles(self) -> list[str]:
        return sorted(
            {role for next_states in self.transitions for role in next_states}
        )

    def legal_neighbors(self) -> set[str]:
        """Return every allowed pair of consecutive roles as a string of their initials."""
        edges = [
            edge for next_states in self.transitions for edge in next_states.items()
        ]
        return {
            role[0] + next_role[0]
            for role, state in edges
            for next_role in self.transitions[state]
        }


class BlockEditor:
    """Computes minimum-cost edit scripts for blocks of messages.

    A kind is encoded as ``3 * n + condition``, where n is the 1-based role index, or 0 for no role. ``CLOSING_KIND``
    is a sentinel after a conversation's last message that transitions from any final state to state 0.
    """

    def __init__(self, rules: RepairRules):
        ops = [
            (DELETE, None),
            (KEEP, None),
            *product((INSERT, REROLE), rules.assignable),
        ]
        kinds = [*product([None, *rules.roles], CONDITIONS), (None, None)]
        self._states = len(rules.transitions)
        arcs = np.array(
            [
                [
                    [_compute_transition(rules, *k, n, *op) for op in ops]
                    for n in range(self._states)
                ]
                for k in kinds
            ]
        )
        labels = np.broadcast_to([ord(edit) for edit, _ in ops], arcs.shape[:3])
        self._arcs = ArcTables(
            arcs[..., 0], labels, arcs[..., 1].astype(np.int64), labels != ord(INSERT)
        )
        self._edits, self._roles = (pa.array(names, pa.string()) for names in zip(*ops))

    def edits(
        self, kinds: pa.ListArray, entries: pa.Array, exits: pa.Array
    ) -> pa.ListArray:
        """Return each block's edit script from its entry state to its exit state, as ``EDITS_SCHEMA``.

        ``message`` is null for insertions, and ``role`` is null when it is unchanged.
        """
        batches = slice_by_capacity(
            pc.list_value_length(kinds).to_numpy(), _MESSAGE_BATCH_SIZE
        )
        return pa.concat_arrays(
            [
                self._edit(kinds[s], entries[s].to_numpy(), exits[s].to_numpy())
                for s in batches
            ]
        )

    def crossings(self, kinds: pa.ListArray) -> pa.ListArray:
        """Return the cost, rank and length of each block's optimal edit script for every (entry, exit) state pair.

        The result follows ``CROSSINGS_SCHEMA``.
        """
        num_states = self._states
        entries, exits = np.divmod(np.arange(num_states**2), num_states)
        results = []
        for block in kinds:
            tiled_arcs = self._layers(np.tile(block.values.to_numpy(), num_states))
            paths = ShortestPaths(
                tiled_arcs, np.full(num_states, len(block)), np.arange(num_states)
            )
            starts = paths.first_nodes(exits, entries)
            fields = [paths.cost[starts], paths.rank[starts], paths.trace(starts)[0]]
            results.append(
                pa.StructArray.from_arrays(fields, ["cost", "rank", "steps"])
            )
        return to_list_array(
            pa.concat_arrays(results), np.full(len(kinds), num_states**2)
        )

    def route(self, crossings: pa.ChunkedArray) -> dict[str, np.ndarray]:
        """Return each block's ``entry``, ``exit`` and ``first_step`` on the shortest path through one conversation.

        Ranks serve as arc labels for tie-breaking. A block's edit script ends with the edit of its last message, so no
        script is a prefix of another, and comparing full scripts is equivalent to comparing sequences of block ranks.
        """
        shape = (len(crossings), self._states, self._states)
        cost, rank, steps = (
            field.to_numpy().reshape(shape)
            for field in pc.list_flatten(crossings).flatten()
        )
        arcs = ArcTables(
            cost,
            rank,
            np.broadcast_to(np.arange(self._states), shape),
            np.ones(shape, bool),
        )
        initial_state = np.zeros(1, np.int64)
        _, path = ShortestPaths(arcs, np.array(shape[:1]), initial_state).trace(
            initial_state
        )
        return {
            "entry": path[1],
            "exit": path[2],
            "first_step": np.cumsum(steps[path]) - steps[path],
        }

    def _layers(self, kinds: np.ndarray) -> ArcTables:
        return ArcTables(*(table[kinds] for table in self._arcs))

    def _edit(
        self, blocks: pa.ListArray, entries: np.ndarray, exits: np.ndarray
    ) -> pa.ListArray:
        kinds = blocks.flatten().to_numpy()
        lengths = pc.list_value_length(blocks).to_numpy()
        arcs = self._layers(kinds)
        paths = ShortestPaths(arcs, lengths, exits)
        path_lengths, arc_idx = paths.trace(
            paths.first_nodes(np.arange(len(blocks)), entries)
        )
        is_edit = ~arcs.advances[arc_idx] | (kinds[arc_idx[0]] != CLOSING_KIND)
        block_idx = np.repeat(np.arange(len(blocks)), path_lengths)[is_edit]
        layer, _, op_idx = arc_idx = tuple(index[is_edit] for index in arc_idx)
        message = pa.array(
            layer - (np.cumsum(lengths) - lengths)[block_idx],
            pa.int32(),
            mask=~arcs.advances[arc_idx],
        )
        fields = [
            message,
            self._edits.take(op_idx),
            self._roles.take(op_idx),
            arcs.cost[arc_idx].astype(np.int64),
        ]
        edits = pa.StructArray.from_arrays(fields, ["message", "edit", "role", "cost"])
        return to_list_array(edits, np.bincount(block_idx, minlength=len(blocks)))


def _compute_transition(
    rules: RepairRules,
    role: str | None,
    condition: int | None,
    state: int,
    edit: str,
    new_role: str | None,
) -> tuple[float, int]:
    """Return the cost of applying ``edit`` in ``state``, and the next state. The closing kind has no ``condition``."""
    next_states = rules.transitions[state]
    infeasible = (np.inf, 0)
    if edit == INSERT:
        return (
            (rules.insert, next_states[new_role])
            if new_role in next_states
            else infeasible
        )
    if condition is None:
        return (
            (0, 0) if edit == KEEP and state in (0, *rules.final_states) else infeasible
        )
    if edit == DELETE:
        return rules.delete, state
    if condition == UNUSABLE or (new_role or role) not in next_states:
        return infeasible
    return (
        rules.rerole * (edit == REROLE) + rules.truncation * (condition == TRUNCATED),
        next_states[new_role or role],
    )
