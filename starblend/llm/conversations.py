"""Repair conversations with the minimum-cost edits that make user and assistant turns alternate.

A valid conversation is either empty or has an optional system turn followed by user/assistant pairs. Roles are
identified by their first letter. Each turn is **K**ept, **R**elabelled with a new role or **D**eleted, and empty turns
may be **I**nserted. The *audit* string lists the edits in order. Cost ties are broken by choosing the lexicographically
smallest audit string; see `edit_paths`.

Conversations are processed in *segments* of bounded size, and nearly all fit in one. A longer conversation is never
collected in a single task. Instead, each segment is reduced to the best transition for each pair of states, the results
are combined by a tree reduction, and the chosen states are propagated back down the tree. Python workers see only each
turn's role initial and defect code.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    lag,
    lit,
    rand,
    right,
    row_number,
    rpad,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starblend.llm.documents import clean_text
from starblend.llm.edit_paths import Transition, collapse_steps, find_best_transitions
from starblend.llm.workers import Batches, map_batches, map_column
from starblend.operators.joins import lookup_join
from starblend.operators.ordering import balanced_running_totals
from starblend.sources.scratch import materialize

SEGMENT_TURNS = 1_024
# When sizing segments, every TURN_BYTES bytes of a turn's text count as one extra turn.
TURN_BYTES = 16_384
DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_LEGAL_PAIRS = ("su", "ua", "au")
_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, _END = range(5)
# Maps each state to (expected role, next state).
_ROLE_TRANSITIONS = {
    _START: ("user", _AFTER_USER),
    _AFTER_SYSTEM: ("user", _AFTER_USER),
    _AFTER_USER: ("assistant", _AFTER_ASSISTANT),
    _AFTER_ASSISTANT: ("user", _AFTER_USER),
}
# A segment's shape encodes each turn as two characters: the initials of its role and defect type (_SOUND if none).
# _CLOSING terminates the last segment of a conversation.
_SOUND, _CLOSING = "-", "$"

_TRANSITIONS_SCHEMA = "array<struct<entry:int,exit:int,cost:long,letters:string>>"
_REPAIR_PLAN_SCHEMA = (
    "struct<cost:long,audit:string,kept:array<struct<source:int,role:string>>>"
)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; a truncated turn adds the `truncated` penalty unless it is deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insertion must cost something, and no cost may be negative"
            )


@lru_cache(maxsize=1_024)
def _get_best_transitions(turn: str, costs: EditCosts) -> tuple[Transition, ...]:
    """Return the best transition per state pair for a turn or the closing marker, allowing insertions before it."""
    candidates, role_initial, defect = [], turn[0], turn[1:]
    for entry in _ROLE_TRANSITIONS:
        state = entry
        for insertions in ("", "I", "II"):
            (role, next_state), penalty = _ROLE_TRANSITIONS[state], costs.truncated * (
                defect == "t"
            )
            edits = [(state, costs.delete, "D")]
            if turn == _CLOSING:
                edits = [(_END, 0, "")] if state in (_START, _AFTER_ASSISTANT) else []
            elif defect in (_SOUND, "t"):
                edits.append(
                    (next_state, penalty, "K")
                    if role_initial == role[0]
                    else (next_state, costs.rerole + penalty, "R")
                )
                if (state, role_initial) == (_START, "s"):
                    edits.append((_AFTER_SYSTEM, penalty, "K"))
            candidates += [
                Transition(
                    entry,
                    target,
                    cost + costs.insert * len(insertions),
                    insertions + edit,
                )
                for target, cost, edit in edits
            ]
            state = next_state
    return tuple(
        next(group) for _, group in groupby(sorted(candidates), itemgetter(0, 1))
    )


def _build_steps(shape: str, costs: EditCosts) -> list[tuple[Transition, ...]]:
    return [
        _get_best_transitions(shape[i : i + 2], costs) for i in range(0, len(shape), 2)
    ]


@lru_cache(maxsize=256)
def plan_edits(
    costs: EditCosts, shape: str, entry: int = _START, exit_state: int = _END
) -> tuple[int, str, list[tuple]]:
    """Return a segment's repair cost, its audit string and a (source index, new role) pair per output turn.

    The source index is None for an inserted turn, and the new role is None for an unchanged one.
    """
    transitions = find_best_transitions(_build_steps(shape, costs), entry, exit_state)
    output_turns = []
    for index, transition in enumerate(transitions):
        state = transition.entry
        for edit in transition.letters.removesuffix("D"):
            role, state = _ROLE_TRANSITIONS[state]
            output_turns.append(
                (None if edit == "I" else index, None if edit == "K" else role)
            )
    return (
        sum(t.cost for t in transitions),
        "".join(t.letters for t in transitions),
        output_turns,
    )


def _map_rows(function: Callable, data_type: str, *columns: Column | str) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def apply(rows: pa.Array) -> pa.Array:
        return pa.array(
            [function(*row.values()) for row in rows.to_pylist()], arrow_type
        )

    return map_column(struct(*columns), apply, data_type)


def _parse_steps(members: list[dict]) -> list[list[Transition]]:
    return [[Transition(**fields) for fields in member["moves"]] for member in members]


def _route(steps_df: DataFrame, n_steps: int, fan_in: int) -> DataFrame:
    """Compute each segment's `entry` and `exit` states from its `moves`. Segment numbers must be below `n_steps`."""
    members = sort_array(collect_list(struct("segment", "moves"))).alias("members")
    groups_df = steps_df.groupBy(
        "key", expr(f"segment div {fan_in}").alias("group")
    ).agg(members)
    if n_steps <= fan_in:
        groups_df = groups_df.withColumns({"entry": lit(_START), "exit": lit(_END)})
    else:
        groups_df = materialize(groups_df, "segment-groups")
        transitions = _map_rows(
            lambda group: collapse_steps(_parse_steps(group)),
            _TRANSITIONS_SCHEMA,
            "members",
        )
        parent_df = _route(
            groups_df.select("key", "group", transitions).toDF(*steps_df.columns),
            ceil(n_steps / fan_in),
            fan_in,
        )
        groups_df = groups_df.join(
            parent_df.withColumnRenamed("segment", "group"), ["key", "group"]
        )
    best_transitions = _map_rows(
        lambda group, *states: find_best_transitions(_parse_steps(group), *states),
        _TRANSITIONS_SCHEMA,
        "members",
        "entry",
        "exit",
    )
    routed_df = groups_df.select(
        "key", "members.segment", best_transitions.alias("move")
    )
    return routed_df.select("key", inline(arrays_zip("segment", "move"))).select(
        "key", "segment", "move.entry", "move.exit"
    )


def _role_initial(role: Column | str) -> Column:
    return rpad(role, 1, " ")


def _aggregate_segments(turns_df: DataFrame) -> DataFrame:
    """Group turns by segment and count defects. Turns must already have `segment`, `place`, `previous` and `is_repeat`."""
    trimmed_text = rtrim("text", lit(_WHITE_SPACE))
    is_truncated = ~right(trimmed_text, lit(1)).isin(*_SENTENCE_ENDS)
    defect = (
        when(trimmed_text == "", "b")
        .when(col("is_repeat"), "d")
        .when(is_truncated, "t")
        .otherwise(_SOUND)
    )
    gap_size = greatest(
        col("turn").cast("decimal(20)") - col("previous.turn") - 1, lit(0)
    )
    role_pair = concat(_role_initial("previous.role"), _role_initial("role"))
    turn = struct(
        "place",
        "turn",
        "role",
        "text",
        concat(_role_initial("role"), "fault").alias("shape"),
    )
    return (
        turns_df.withColumn("fault", defect)
        .groupBy("key", "segment")
        .agg(
            F.sum(gap_size).alias("gaps"),
            *(count_if(col("fault") == name[0]).alias(name) for name in DEFECT_TYPES),
            count_if(~role_pair.isin(*_LEGAL_PAIRS)).alias("illegal"),
            sort_array(collect_list(turn)).alias("turns"),
            F.max(when(col("place") == col("n_turns"), _CLOSING)).alias("closing"),
        )
        .withColumn("shape", concat_ws("", "turns.shape", "closing"))
    )


def _build_single_segments(turns_df: DataFrame) -> DataFrame:
    """Build one segment per conversation using a single shuffle."""
    conversation_window = Window.partitionBy("key")
    ordered_window = conversation_window.orderBy("turn", "role", "text")
    content = struct("role", "text")
    numbered_df = turns_df.select(
        "*",
        lit(0).cast("long").alias("segment"),
        count("*").over(conversation_window).alias("n_turns"),
        row_number().over(ordered_window).cast("long").alias("place"),
        lag(struct("turn", "role")).over(ordered_window).alias("previous"),
    )
    is_duplicate = (
        lag(content).over(conversation_window.orderBy("role", "text", "place"))
        == content
    )
    return _aggregate_segments(
        numbered_df.withColumn("is_repeat", is_duplicate)
    ).withColumns({"entry": lit(_START), "exit": lit(_END)})


def _split_long_conversations(
    turns_df: DataFrame, max_size: int, segment_size: int, costs: EditCosts
) -> DataFrame:
    """Split long conversations into segments, each with its entry and exit states in the optimal repair."""
    # Identical turns are interchangeable, so salt the sort key to keep large runs of them from skewing one task.
    sort_cols = ["turn", "role", "text", "lot"]
    increments = {"place": lit(1), "through": col("size")}
    numbered_df = materialize(
        balanced_running_totals(
            turns_df.withColumn("lot", rand(0)), ["key"], sort_cols, increments
        ),
        "placed-turns",
    )
    first_seen_df = numbered_df.groupBy("key", "role", "text").agg(
        F.min("place").alias("place"), lit(True).alias("is_first")
    )
    previous_df = numbered_df.select(
        "key",
        (col("place") + 1).alias("place"),
        struct("turn", "role").alias("previous"),
    )
    annotated_df = numbered_df.join(
        first_seen_df.drop("role", "text"), ["key", "place"], "left"
    ).join(previous_df, ["key", "place"], "left")
    derived_cols = {
        "is_repeat": col("is_first").isNull(),
        "segment": expr(f"(through - size) div {segment_size}"),
    }
    segments_df = materialize(
        _aggregate_segments(annotated_df.withColumns(derived_cols)), "segments"
    )
    transitions = _map_rows(
        lambda shape: collapse_steps(_build_steps(shape, costs)),
        _TRANSITIONS_SCHEMA,
        "shape",
    ).alias("moves")
    return segments_df.join(
        _route(
            segments_df.select("key", "segment", transitions),
            ceil(max_size / segment_size),
            segment_size,
        ),
        ["key", "segment"],
    )


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Repair conversations and return a materialized DataFrame with one row per `conv_id` and `segment`.

    Each row has the `COUNT_COLUMNS`, the `audit` string, the repaired `turns` and an `is_whole` flag.

    Only `conv_id`, `turn`, `role` and `text` are read from `turns_df`. Rows are ordered by `turn` (nulls first), then
    by role and text. A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    Only the first matching defect is counted for each turn: `blank` if it is all whitespace, `duplicate` if an earlier
    turn has the same role and text (including duplicate rows), or `truncated` if it doesn't end in `.`, `!` or `?`.
    Blank and duplicate turns are always deleted. `gaps` counts skipped turn numbers and `illegal` counts invalid pairs
    of adjacent roles. Inserted turns have a null turn number.

    A conversation's segments are numbered in order. Each holds up to `segment_turns` turns, or fewer if the texts are
    very long. Empty input produces empty output.
    """
    if segment_turns < 2:
        raise ValueError("a segment needs room for two turns")
    content_cols = (clean_text(name).alias(name) for name in ("role", "text"))
    cleaned_df = turns_df.select(
        struct("conv_id").alias("key"), col("turn").cast("long"), *content_cols
    )
    cleaned_df = cleaned_df.withColumn(
        "size", expr(f"1 + octet_length(text) div {TURN_BYTES}")
    )
    sizes_df = cleaned_df.groupBy("key").agg(
        count("*").alias("n_turns"), F.sum("size").alias("total")
    )
    oversized_df = materialize(
        sizes_df.where(col("total") > segment_turns), "long-conversations"
    )
    if max_size := oversized_df.agg(F.max("total")).first()[0]:
        joined_df = lookup_join(cleaned_df, oversized_df, ["key"])
        is_long = col("total").isNotNull()
        split_df = _split_long_conversations(
            joined_df.where(is_long), max_size, segment_turns, costs
        )
        segments_df = split_df.unionByName(
            _build_single_segments(
                joined_df.where(~is_long).select(*cleaned_df.columns)
            )
        )
    else:
        segments_df = _build_single_segments(cleaned_df)

    def build_repaired_turn(planned_turn: Column) -> Column:
        source = get("turns", planned_turn["source"])
        role = coalesce(planned_turn["role"], source["role"])
        text = coalesce(source["text"], lit(""))
        return struct(
            source["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    planned_df = segments_df.withColumn(
        "plan",
        _map_rows(
            partial(plan_edits, costs), _REPAIR_PLAN_SCHEMA, "shape", "entry", "exit"
        ),
    )
    is_whole = ((col("segment") == 0) & (col("exit") == _END)).alias("is_whole")
    result_cols = (
        "plan.cost",
        "plan.audit",
        transform("plan.kept", build_repaired_turn).alias("turns"),
        is_whole,
    )
    return materialize(
        planned_df.select("key.conv_id", "segment", *COUNT_COLUMNS[:-1], *result_cols),
        "repaired",
    )


def _hash_transcripts(batches: Batches) -> Batches:
    rows = (
        row
        for batch in batches
        for row in zip(batch["conv_id"], batch["transcript"].to_pylist())
    )
    for conv_id, group in groupby(rows, itemgetter(0)):
        digest, separator = hashlib.sha256(), ""
        for transcript in filter(None, map(itemgetter(1), group)):
            digest.update(f"{separator}{transcript}".encode())
            separator = "\n"
        yield pa.record_batch(
            {"conv_id": pa.repeat(conv_id, 1), "repaired_sha256": [digest.hexdigest()]}
        )


def repair_report(repaired_df: DataFrame) -> DataFrame:
    """Summarize `repair_conversations` output per `conv_id` with the `COUNT_COLUMNS`, full `audit` and `repaired_sha256`.

    The digest is computed over the repaired turns formatted as `role:text` lines. SHA-256 can't be parallelized, so a
    long conversation's segments are streamed sequentially through one task. `gaps` is null if it overflows 64 bits.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    transcripts_df = repaired_df.withColumn("transcript", array_join(lines, "\n"))
    report_df = transcripts_df.where("is_whole").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        sha2("transcript", 256).alias("repaired_sha256"),
    )
    if not (split_df := transcripts_df.where("NOT is_whole")).isEmpty():
        audit = array_join(
            sort_array(collect_list(struct("segment", "audit")))["audit"], ""
        ).alias("audit")
        totals_df = split_df.groupBy("conv_id").agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS), audit
        )
        sorted_df = (
            split_df.select("conv_id", "segment", "transcript")
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "segment")
        )
        digests_df = map_batches(
            sorted_df,
            _hash_transcripts,
            report_df.select("conv_id", "repaired_sha256").schema,
        )
        joined_df = totals_df.join(
            digests_df.withColumnRenamed("conv_id", "hashed"),
            col("conv_id").eqNullSafe(col("hashed")),
        )
        report_df = report_df.unionByName(joined_df.drop("hashed"))
    return report_df.withColumn("gaps", col("gaps").try_cast("long"))
