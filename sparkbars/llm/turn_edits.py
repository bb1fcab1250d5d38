"""Edit lattice for repairing a conversation into an optional system turn followed by user/assistant pairs.

Each layer represents a turn, and its nodes are the states of that grammar. Each turn is encoded as two letters: the
role's initial (s, u, a, or x for any other role) and a fault code (see `FAULT_LETTERS`, or - for none).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from sparkbars.llm.auction import Arc, Auction

FAULT_LETTERS = {"blank": "b", "duplicate": "d", "truncated": "t"}

# Grammar states: before any turn, and after a system, user or assistant turn. Two of them are accepting states.
START, INSTRUCTED, ASKED, ANSWERED = STATES = range(4)
_ACCEPTING_STATES = (START, ANSWERED)
_STATE_TRANSITIONS = {(START, "s"): INSTRUCTED, (ASKED, "a"): ANSWERED} | {
    (state, "u"): ASKED for state in (START, INSTRUCTED, ANSWERED)
}

# Sentinel exit state for the last segment of a conversation.
END = -1


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, and `truncated` is a penalty for each truncated turn retained."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class Edit(NamedTuple):
    """An edit operation (the initial of Delete, Insert, Keep or Rerole) and the role it assigns, if any."""

    letter: str
    role: str | None = None


class SegmentPath(NamedTuple):
    """The minimum cost of traversing a segment of turns from an entry state to an exit state."""

    entry: int
    exit: int
    cost: int


def find_min_cost_edits(
    turns: str, costs: EditCosts, entry_state: int = START, exit_state: int = END
) -> tuple[int, list[Edit]]:
    """Return the cost and edits of the cheapest repair between two states, breaking ties by edit letter order."""
    solver = _build_path_solver(turns, costs, exit_state)
    return solver.prices[entry_state], solver.trace(entry_state)[:-1]


def find_segment_paths(
    turns: str, costs: EditCosts, is_last: bool
) -> list[SegmentPath]:
    """Return a segment's cheapest path for each feasible entry and exit state, sorted by edit letters.

    Each path ends with the edit of the segment's last turn, so none is a prefix of another from the same state.
    Complete repairs therefore sort in the same order as their first differing segments.
    """
    paths = []
    for exit_state in [END] if is_last else STATES:
        solver = _build_path_solver(turns, costs, exit_state)
        for entry_state, cost in zip(STATES, solver.prices):
            if cost < float("inf"):
                paths.append(
                    (
                        "".join(edit.letter for edit in solver.trace(entry_state)),
                        SegmentPath(entry_state, exit_state, cost),
                    )
                )
    return [path for _, path in sorted(paths)]


def select_min_cost_paths(
    segments: Sequence[Sequence[SegmentPath]],
) -> list[SegmentPath]:
    """Select one `find_segment_paths` result per segment, matching `find_min_cost_edits` on the whole conversation."""
    num_states = len(STATES)
    arcs = [
        [
            Arc(path, path.cost, num_states + max(path.exit, 0) - state)
            for path in paths
            if path.entry == state
        ]
        for paths in segments
        for state in STATES
    ]
    return Auction(arcs, num_states).trace(START)


def _build_path_solver(turns: str, costs: EditCosts, exit_state: int) -> Auction:
    turn_codes = list(zip(turns[::2], turns[1::2]))
    layers = {
        code: [_candidate_edit_arcs(*code, state, costs) for state in STATES]
        for code in set(turn_codes)
    }
    arcs = [node_arcs for code in turn_codes for node_arcs in layers[code]]
    for state in STATES:
        can_exit = (
            state in _ACCEPTING_STATES if exit_state == END else state == exit_state
        )
        arcs.append(
            [Arc(Edit(""), 0, len(STATES) - state)] * can_exit
            + [_insertion_arc(state, costs)] * (exit_state == END)
        )
    return Auction(arcs, len(STATES))


def _candidate_edit_arcs(
    role_initial: str, fault: str, state: int, costs: EditCosts
) -> list[Arc]:
    """Return the arcs that edit a turn or insert one before it, sorted by edit letter."""
    insertion = _insertion_arc(state, costs)
    layer_stride = len(STATES)
    arcs = [Arc(Edit("D"), costs.delete, layer_stride), insertion]
    if fault in (FAULT_LETTERS["blank"], FAULT_LETTERS["duplicate"]):
        return arcs
    penalty = costs.truncated if fault == FAULT_LETTERS["truncated"] else 0
    if (state, role_initial) in _STATE_TRANSITIONS:
        arcs.append(
            Arc(
                Edit("K"),
                penalty,
                layer_stride + _STATE_TRANSITIONS[state, role_initial] - state,
            )
        )
    return [
        *arcs,
        Arc(
            Edit("R", insertion.label.role),
            costs.rerole + penalty,
            layer_stride + insertion.step,
        ),
    ]


def _insertion_arc(state: int, costs: EditCosts) -> Arc:
    role = "assistant" if state == ASKED else "user"
    return Arc(
        Edit("I", role), costs.insert, _STATE_TRANSITIONS[state, role[0]] - state
    )
