"""Pure Python reference implementation of conversation repair, used as a test oracle."""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict

from sparkbars.llm.turn_edits import EditCosts
from tests.llm.samples import sha256

WELL_FORMED = re.compile("(s?(ua)+)?")
COMPLETABLE = re.compile("s?(ua)*u?")


def find_min_cost_repair(rows, costs=EditCosts()):
    """Return (cost, audit, messages) for (role, text, fault) rows, using uniform-cost search with ties broken by audit."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, initials, messages = heapq.heappop(heap)
        if position == len(rows) and WELL_FORMED.fullmatch(initials):
            return cost, audit, list(messages)
        if (position, initials[-1:]) in visited:
            continue
        visited.add((position, initials[-1:]))
        candidates = [("I", costs.insert, (role, "")) for role in ("user", "assistant")]
        if position < len(rows):
            role, text, fault = rows[position]
            candidates.append(("D", costs.delete, None))
            if fault not in ("blank", "duplicate"):
                penalty = costs.truncated * (fault == "truncated")
                candidates.append(("K", penalty, (role, text)))
                candidates += [
                    ("R", costs.rerole + penalty, (new_role, text))
                    for new_role in ("user", "assistant")
                ]
        for edit_code, edit_cost, message in candidates:
            next_initials, added = (
                (initials + (message[0] + "?")[0], (message,))
                if message
                else (initials, ())
            )
            if COMPLETABLE.fullmatch(next_initials):
                next_state = (
                    cost + edit_cost,
                    audit + edit_code,
                    position + (edit_code != "I"),
                    next_initials,
                    messages + added,
                )
                heapq.heappush(heap, next_state)


def reference_repair_report(turns):
    """Yield the expected `build_repair_report` rows for (conv_id, turn, role, text) input rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, rows in conversations.items():
        labeled, seen = [], set()
        for _, _, role, text in sorted(rows):
            stripped = text.strip(" \t\n\v\f\r")
            checks = {
                "blank": not stripped,
                "duplicate": (role, text) in seen,
                "truncated": stripped[-1:] not in ".!?",
            }
            labeled.append(
                (
                    role,
                    text,
                    next((fault for fault, applies in checks.items() if applies), None),
                )
            )
            seen.add((role, text))
        turn_numbers = {turn for is_numbered, turn, *_ in rows if is_numbered}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        faults = Counter(fault for *_, fault in labeled)
        illegal = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in zip(labeled, labeled[1:])
        )
        cost, audit, messages = find_min_cost_repair(labeled)
        counts = (
            gaps if gaps < 2**63 else None,
            faults["blank"],
            faults["duplicate"],
            faults["truncated"],
            illegal,
        )
        yield conv_id, *counts, cost, audit, sha256(
            "\n".join(f"{role}:{text}" for role, text in messages)
        )
