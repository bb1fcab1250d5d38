"""All chat turns here are made up for the tests."""

from __future__ import annotations

from itertools import pairwise, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkbars.llm.auction import Arc, Auction
from sparkbars.llm.conversations import repair_conversations, build_repair_report
from sparkbars.llm.turn_edits import (
    FAULT_LETTERS,
    EditCosts,
    find_min_cost_edits,
    select_min_cost_paths,
    find_segment_paths,
)
from tests.llm.plain_repair import find_min_cost_repair, reference_repair_report
from tests.llm.samples import sort_rows, with_conflicting_columns

FAULTS = {letter: name for name, letter in FAULT_LETTERS.items()}
KINDS = [initial + fault for initial in "suax" for fault in "-td"]

edit_costs_strategy = st.builds(
    EditCosts,
    st.integers(0, 9),
    st.integers(0, 9),
    st.integers(1, 9),
    st.integers(0, 9),
)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def repair_by_auction(kinds, costs, *states):
    cost, edits = find_min_cost_edits("".join(kinds), costs, *states)
    return cost, "".join(edit.letter for edit in edits)


def repair_by_brute_force(kinds, costs):
    return find_min_cost_repair(
        [(initial, "", FAULTS.get(fault)) for initial, fault in kinds], costs
    )[:2]


def random_turns(rng, conv_id, count):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    for _ in range(count):
        turn = rng.choice([None, *[rng.randrange(2 * count)] * 12])
        text = f"Line {rng.randrange(2 * count)}" + rng.choice(
            [".", "?", "! \n", ".", "", ".\u00a0"]
        )
        yield conv_id, turn, rng.choice(roles), rng.choice(
            [None, "", " \t\v", *[text] * 20]
        )


def test_auction_matches_brute_force_for_all_short_conversations():
    for length in range(4):
        for kinds in product(KINDS, repeat=length):
            assert repair_by_auction(kinds, EditCosts()) == repair_by_brute_force(
                kinds, EditCosts()
            )


@settings(deadline=None, max_examples=150)
@given(st.lists(st.sampled_from(KINDS), max_size=40), edit_costs_strategy)
def test_auction_matches_brute_force_for_arbitrary_costs(kinds, costs):
    assert repair_by_auction(kinds, costs) == repair_by_brute_force(kinds, costs)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(KINDS), min_size=1, max_size=4),
        min_size=1,
        max_size=12,
    ),
    edit_costs_strategy,
)
def test_combined_segment_repairs_match_full_repair(segments, costs):
    candidate_paths = [
        find_segment_paths("".join(kinds), costs, index == len(segments))
        for index, kinds in enumerate(segments, 1)
    ]
    best_paths = select_min_cost_paths(candidate_paths)
    repairs = [
        repair_by_auction(kinds, costs, path.entry, path.exit)
        for kinds, path in zip(segments, best_paths)
    ]
    assert all(prev.exit == curr.entry for prev, curr in pairwise(best_paths))
    combined = sum(cost for cost, _ in repairs), "".join(audit for _, audit in repairs)
    assert combined == repair_by_auction(sum(segments, []), costs)


def test_trace_skips_zero_cost_arc_to_dead_end():
    arcs = [[Arc("a", 0, 2), Arc("b", 5, 3)], [], [Arc("loop", 1, 0)], [Arc("c", 2, 1)]]
    auction = Auction(arcs, width=2)
    assert (auction.prices[:2], auction.trace(0)) == ([7, float("inf")], ["b", "c"])


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Well?"),
        ("assistant", "Hello."),
    ]
    rows = [(1, turn, *message) for turn, message in zip((0, 1, 2, 5, 6), messages)]
    (row,) = repair_conversations(make_turns_df(spark, rows)).collect()
    assert (row.gaps, row.duplicate, row.illegal, row.cost, row.audit) == (
        2,
        1,
        2,
        7,
        "KKDIKK",
    )
    assert row.messages == [
        (0, *messages[0]),
        (1, *messages[1]),
        (None, "assistant", ""),
        (5, *messages[3]),
        (6, *messages[4]),
    ]


def test_edge_cases_match_reference_implementation(spark):
    rng = Random(5)
    rows = [
        row
        for conv_id in [None, *range(150)]
        for row in random_turns(rng, conv_id, rng.randrange(1, 14))
    ]
    rows += rng.sample(rows, 80)
    rows += [
        (-1, None, None, None),
        (-2, -(2**63), "user", "long " * 200_000),
        (-2, 2**63 - 1, "assistant", "Yes."),
    ]
    report = build_repair_report(repair_conversations(make_turns_df(spark, rows)))
    assert sort_rows(report.collect()) == sort_rows(reference_repair_report(rows))


def test_splitting_long_conversations_preserves_results(spark):
    rng = Random(6)
    sizes = {None: 300, 1: 700} | dict.fromkeys(range(2, 100), 8)
    rows = [
        row
        for conv_id, size in sizes.items()
        for row in random_turns(rng, conv_id, size)
    ]
    rows += [(0, turn, "user", "Again?") for turn in range(300)]
    repaired = repair_conversations(make_turns_df(spark, rows), min_part_rows=20)
    assert repaired.where("conv_id = 1").count() > 5
    assert sort_rows(build_repair_report(repaired).collect()) == sort_rows(
        reference_repair_report(rows)
    )


def test_empty_input_returns_empty_report(spark):
    assert (
        build_repair_report(repair_conversations(make_turns_df(spark, []))).collect()
        == []
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)
