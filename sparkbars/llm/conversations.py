"""Audit chat transcripts and repair their structure with minimum-cost edits.

Turns are shuffled once, by conversation. Fault detection and assembly of the repaired turns run in the JVM; only a
two-letter code per turn is sent to the Python edit solver. A conversation too long for one task is split into parts.
Each part then computes the cost of every transition between grammar states, and a small minimum-cost path search over
those costs selects the transition for each part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sparkbars.llm.batches import make_text_udf
from sparkbars.llm.corpus import null_as_empty
from sparkbars.llm.turn_edits import (
    END,
    FAULT_LETTERS,
    START,
    SegmentPath,
    EditCosts,
    find_min_cost_edits,
    select_min_cost_paths,
    find_segment_paths,
)
from sparkbars.operators.joins import salted_join
from sparkbars.operators.series import Series
from sparkbars.operators.slicing import MIN_SLICE_ROWS, Slices
from sparkbars.sources.scratch import write_scratch_table

REPAIR_METRICS = ("gaps", *FAULT_LETTERS, "illegal", "cost")

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")

# Slice boundaries are broadcast, so they identify a turn by only a prefix of its text. The conversation id is wrapped
# in a struct so that null ids compare equal.
_PREFIX_CHARS = 32
_SLICE_ORDER = Series(("conversation",), ("turn", "role", "opening"))
_PART_KEY = ("conversation", "slice")
_TRANSITIONS_SCHEMA = "array<struct<entry: int, exit: int, cost: long>>"


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    min_part_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Repair rows of (conv_id, turn, role, text), returning (conv_id, part, is_whole, `REPAIR_METRICS`, audit, messages).

    Each conversation produces one row unless it has around `min_part_rows` turns or more. It may then be split into
    consecutive parts; summing their metrics and concatenating their audits and messages gives the unsplit result.

    Rows are ordered by turn, nulls first, then by role and text. A null role or text is treated as empty, and all rows
    with a null conv_id form one conversation. Each row is counted under its first matching fault: `blank` (only ASCII
    whitespace), `duplicate` (same role and text as an earlier row, including exact duplicate rows) or `truncated` (does
    not end in one of `.!?`). `gaps` counts the missing turn numbers between the minimum and maximum, and is null on
    64-bit overflow. `illegal` counts adjacent turns whose role initials are not su, ua or au.

    The repair deletes blank and duplicate rows, and makes the role initials match `(s?(ua)+)?` at minimum `cost`.
    `audit` has one letter per edit: D (delete), I (insert an empty turn), K (keep) or R (change the role). Ties go to
    the lexicographically smallest audit. `messages` holds the repaired (turn, role, text); inserted messages have a
    null turn.
    """
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        *(null_as_empty(name).alias(name) for name in ("role", "text")),
    ).withColumn("opening", F.left("text", F.lit(_PREFIX_CHARS)))
    slices = Slices.plan(rows.drop("text"), _SLICE_ORDER, min_part_rows)
    if slices.cuts.isEmpty():
        parts = _collect_parts(
            rows.repartition("conversation").withColumns(
                {"slice": F.lit(0), "first_slice": F.lit(0)}
            )
        )
        boundary_types = {
            "entry": "int",
            "exit": "int",
            "turn_before": "long",
            "initial_before": "string",
        }
        parts = parts.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in boundary_types.items()}
        )
    else:
        parts = write_scratch_table(
            _collect_parts(_assign_slices(rows, slices).repartition(*_PART_KEY)),
            "conversations",
        )
        parts = slices.attach(
            parts,
            _resolve_part_boundaries(slices.only_cut_series(parts), slices, costs),
            "left",
        )
    return _repair_parts(parts, costs)


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Return one row per conversation: conv_id, `REPAIR_METRICS`, audit and `repaired_sha256` of its `role:text` lines.

    SHA-256 must be computed sequentially, so the parts of a long conversation stream through one task in small batches.
    """
    lines = F.transform(
        "messages",
        lambda message: F.concat(message["role"], F.lit(":"), message["text"]),
    )
    parts = repaired.withColumn("transcript", F.array_join(lines, "\n")).drop(
        "messages"
    )
    digest = F.sha2("transcript", 256).alias("repaired_sha256")
    unsplit_df = parts.where("is_whole").select(
        "conv_id", *REPAIR_METRICS, "audit", digest
    )
    names = unsplit_df.columns
    types = [to_arrow_type(field.dataType) for field in unsplit_df.schema]

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            sha256, separator, summaries = hashlib.sha256(), b"", []
            for part in conv_parts:
                if transcript := part.pop("transcript"):
                    sha256.update(separator + transcript.encode())
                    separator = b"\n"
                summaries.append(part)
            totals = [
                _checked_sum([part[name] for part in summaries])
                for name in REPAIR_METRICS
            ]
            values = [
                conv_id,
                *totals,
                "".join(part["audit"] for part in summaries),
                sha256.hexdigest(),
            ]
            yield pa.record_batch(
                [pa.array([value], dtype) for value, dtype in zip(values, types)], names
            )

    split_df = (
        parts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return unsplit_df.union(
        split_df.mapInArrow(merge_parts, unsplit_df.schema.toNullable())
    )


def _checked_sum(counts: list[int | None]) -> int | None:
    return None if None in counts or sum(counts) >= 1 << 63 else sum(counts)


def _assign_slices(rows: DataFrame, slices: Slices) -> DataFrame:
    """Add each row's `slice` and `first_slice`, the earliest slice of its conversation with the same role and text."""
    dedup_keys = ["conversation", "role", "digest"]
    split_df = slices.assign(slices.only_cut_series(rows)).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    split_df = write_scratch_table(split_df, "long-conversations")
    first_slices = split_df.groupBy(dedup_keys).agg(F.min("slice").alias("first_slice"))
    unsplit_df = rows.join(F.broadcast(slices.cuts), "conversation", "left_anti")
    unsplit_df = unsplit_df.withColumns({"slice": F.lit(0), "first_slice": F.lit(0)})
    return (
        salted_join(split_df, first_slices, dedup_keys, ["turn"])
        .drop("digest")
        .unionByName(unsplit_df)
    )


def _collect_parts(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per part, with its ordered `turns` and their `letters` codes for the edit solver.

    The text of blank and duplicate turns is set to null, since the repair always deletes them.
    """
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    occurrence = F.row_number().over(
        Window.partitionBy(*_PART_KEY, "role", "text").orderBy("turn")
    )
    fault = (
        F.when(last_char == "", FAULT_LETTERS["blank"])
        .when(
            (occurrence > 1) | (F.col("first_slice") < F.col("slice")),
            FAULT_LETTERS["duplicate"],
        )
        .when(~last_char.isin(*_SENTENCE_ENDS), FAULT_LETTERS["truncated"])
        .otherwise("-")
    )
    initial = F.left("role", F.lit(1))
    letters = F.concat(
        F.when(initial.isin(*"sua"), initial).otherwise("x"), "fault"
    ).alias("letters")
    flagged_df = rows.withColumns({"fault": fault, "repeat_no": occurrence})
    position = F.row_number().over(
        Window.partitionBy(*_PART_KEY).orderBy("turn", "role", "text", "repeat_no")
    )
    text = F.when(
        F.col("fault").isin("-", FAULT_LETTERS["truncated"]), F.col("text")
    ).alias("text")
    turns = F.sort_array(
        F.collect_list(F.struct("place", "turn", "role", text, letters))
    ).alias("turns")
    parts = flagged_df.withColumn("place", position).groupBy(*_PART_KEY).agg(turns)
    return parts.withColumns(
        {
            "letters": F.array_join("turns.letters", ""),
            "last_turn": F.array_max("turns.turn"),
        }
    )


def _resolve_part_boundaries(
    parts: DataFrame, slices: Slices, costs: EditCosts
) -> DataFrame:
    """Return the entry state, exit state and preceding turn for each part of a split conversation."""

    def select_paths(segments: list[list[dict]]) -> list[SegmentPath]:
        return select_min_cost_paths(
            [[SegmentPath(**path) for path in paths] for paths in segments]
        )

    order = slices.across_slices
    arrow_type = to_arrow_type(DataType.fromDDL(_TRANSITIONS_SCHEMA))
    context_df = parts.select(
        *_PART_KEY,
        F.isnull(order.previous("slice", -1)).alias("is_last"),
        order.previous("last_turn").alias("turn_before"),
        order.previous(F.substring("letters", -2, 1)).alias("initial_before"),
    )
    paths_udf = _make_memoized_udf(
        lambda letters, is_last: find_segment_paths(letters, costs, is_last),
        _TRANSITIONS_SCHEMA,
    )
    candidates_df = slices.attach(parts, context_df, "inner").withColumn(
        "ways", paths_udf("letters", "is_last")
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("slice", "turn_before", "initial_before", "ways"))
    ).alias("part")
    select_udf = F.arrow_udf(
        lambda paths: pa.array(map(select_paths, paths.to_pylist()), arrow_type),
        _TRANSITIONS_SCHEMA,
    )
    selected_df = (
        candidates_df.groupBy("conversation")
        .agg(sorted_parts)
        .withColumn("way", select_udf("part.ways"))
    )
    exploded_df = selected_df.select(
        "conversation", F.inline(F.arrays_zip("part", "way"))
    )
    return exploded_df.select("conversation", "part.*", "way.entry", "way.exit").drop(
        "ways"
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def solve_part(letters: str, entry_state: int, exit_state: int) -> tuple:
        cost, edits = find_min_cost_edits(letters, costs, entry_state, exit_state)
        positions = accumulate(edit.letter != "I" for edit in edits)
        steps = [
            (position * (letter != "I"), role)
            for position, (letter, role) in zip(positions, edits)
            if letter != "D"
        ]
        return cost, "".join(edit.letter for edit in edits), steps

    def build_message(step: Column) -> Column:
        source = F.get("turns", step["place"] - 1)
        role = F.coalesce(step["role"], source["role"])
        return F.struct(
            source["turn"].alias("turn"),
            role.alias("role"),
            null_as_empty(source["text"]).alias("text"),
        )

    def count_matches(letters: Column | str, pattern: str) -> Column:
        return F.regexp_count(letters, F.lit(pattern)).cast("long")

    repair_udf = _make_memoized_udf(
        solve_part,
        "struct<cost: long, audit: string, steps: array<struct<place: int, role: string>>>",
    )
    states = F.coalesce("entry", F.lit(START)), F.coalesce("exit", F.lit(END))
    turn_numbers = F.array_distinct(
        F.array_compact(F.array_append("turns.turn", F.col("turn_before")))
    )
    solved_df = parts.withColumns(
        {"repair": repair_udf("letters", *states), "numbers": turn_numbers}
    )

    gaps = reduce(
        F.try_subtract,
        (F.array_max("numbers"), F.array_size("numbers") - 1, F.array_min("numbers")),
    )
    initials = F.concat(
        null_as_empty("initial_before"), F.regexp_replace("letters", "(.).", "$1")
    )
    return solved_df.select(
        "conversation.conv_id",
        F.col("slice").alias("part"),
        F.isnull("entry").alias("is_whole"),
        F.when(F.array_size("numbers") > 0, gaps).otherwise(0).alias("gaps"),
        *(
            count_matches("letters", letter).alias(name)
            for name, letter in FAULT_LETTERS.items()
        ),
        count_matches(initials, "(?!su|ua|au).(?=.)").alias("illegal"),
        "repair.cost",
        "repair.audit",
        F.transform("repair.steps", build_message).alias("messages"),
    )


def _make_memoized_udf(
    func: Callable[..., object], schema: str
) -> Callable[..., Column]:
    """Wrap `func` in a UDF that caches results per batch, since most conversations share the same letter codes."""
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def kernel(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(cache(func), *(column.to_pylist() for column in columns))),
            arrow_type,
        )

    return make_text_udf(kernel, schema)
