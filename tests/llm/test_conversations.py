"""Tests for conversation repair against a reference search over full edit scripts. All turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starblend.llm import edit_paths
from starblend.llm.conversations import (
    TURN_BYTES,
    EditCosts,
    plan_edits,
    repair_conversations,
    repair_report,
)
from starblend.llm.edit_paths import Path
from tests.llm.dialogues import (
    find_min_cost_repair,
    build_expected_report,
    find_violations,
)
from tests.support import (
    assert_same_rows,
    make_df,
    capture_write_row_counts,
    collect_tuples,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant"] * 5 + ["system", "admin", "User", "$", " ", "", None]


@pytest.mark.parametrize("modulus", [edit_paths.HASH_MODULUS, 3, 1])
def test_paths_sort_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(edit_paths, "HASH_MODULUS", modulus)
    rng, paths = random.Random(0), [Path()]
    for _ in range(150):
        paths.append(
            rng.choice(paths[-9:]).extended(
                "".join(rng.choices("DK", k=rng.randint(1, 4)))
            )
        )
    path_strings = [(path, str(path)) for path in paths]
    assert all(
        (left < right) == (left_str < right_str)
        for (left, left_str), (right, right_str) in product(path_strings, repeat=2)
    )


def test_short_conversations_get_min_cost_plan_with_lexicographic_tie_break():
    turn_types = [
        (role, suffix)
        for role in ("system", "user", "assistant")
        for suffix in (".", "")
    ] + [("tool", "."), ("user", None)]
    for sequence in (
        sequence for size in range(5) for sequence in product(turn_types, repeat=size)
    ):
        turns = [
            (role, "" if suffix is None else f"{i}{suffix}")
            for i, (role, suffix) in enumerate(sequence)
        ]
        signature = "".join(
            role[0] + violation
            for (role, _), violation in zip(turns, find_violations(turns))
        )
        assert (
            plan_edits(EditCosts(), f"{signature}$")[:2]
            == find_min_cost_repair(turns)[:2]
        )


def make_edge_case_rows():
    rng, rows = random.Random(3), []
    for conv_id, n_turns in [
        (None, 9),
        (-1, 130),
        (-2, 40),
        *((n, rng.randint(1, 12)) for n in range(80)),
    ]:
        for i in range(n_turns):
            text = rng.choice(
                [f"Turn {i}{suffix}" for suffix in (".", "?", "! \n", ".", "", ".\xa0")]
                + ["Again.", " \x0b", "", None]
            )
            rows.append(
                (conv_id, rng.choice([i] * 8 + [i + 5, None]), rng.choice(ROLES), text)
            )
    boundary_rows = [
        (100, -(2**63), "user", "First."),
        (100, 2**63 - 1, "assistant", "Last."),
        (101, None, "user", None),
    ]
    return [
        *rows,
        *rows[::17],
        *boundary_rows,
        *[(102, 1, "user", "é" * 3 * TURN_BYTES)] * 2,
        (103, 0, "user", "x" * 99_000),
    ]


@pytest.mark.parametrize("segment_turns", [6, 1_024])
def test_report_is_independent_of_segment_size(spark, segment_turns):
    conflicting_columns = dict.fromkeys(
        ["key", "segment", "size", "place", "cost", "audit"], lit("x")
    )
    repaired_df = repair_conversations(
        make_df(spark, make_edge_case_rows(), TURNS_SCHEMA).withColumns(
            conflicting_columns
        ),
        segment_turns=segment_turns,
    )
    assert repaired_df.filter("NOT is_whole").isEmpty() == (segment_turns == 1_024)
    assert_same_rows(
        repair_report(repaired_df), build_expected_report(make_edge_case_rows())
    )


def test_repair_preserves_turn_numbers_and_accepts_custom_costs(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello?"),
        (7, 4, "user", "Anyone?"),
    ]
    repaired = repair_conversations(
        make_df(spark, rows, TURNS_SCHEMA), EditCosts(insert=1)
    ).first()
    assert (repaired.gaps, repaired.illegal, repaired.cost, repaired.audit) == (
        2,
        1,
        2,
        "KKIKI",
    )
    assert repaired.turns == [
        rows[0][1:],
        rows[1][1:],
        (None, "assistant", ""),
        rows[2][1:],
        (None, "assistant", ""),
    ]
    assert not collect_tuples(
        repair_report(repair_conversations(make_df(spark, [], TURNS_SCHEMA)))
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_skewed_conversation_is_distributed_across_tasks(spark, no_coalescing):
    role_expr = "if(id % 2 = 0 OR id = 9001, 'user', 'assistant') AS role"
    text_expr = "id || '.' AS text"
    turns_df = spark.range(60_000).selectExpr(
        "if(id < 20000, -1, id div 4) AS conv_id", "id AS turn", role_expr, text_expr
    )
    with capture_write_row_counts() as row_counts:
        repaired_df = repair_conversations(turns_df)
    assert (
        max(dict(row_counts)["ranges"]) < 20_000 / 4
        and repaired_df.agg(F.max(F.size("turns"))).first()[0] == 1_024
    )
    assert collect_tuples(
        repair_report(repaired_df).filter("cost > 0").select("cost", "audit")
    ) == [(3, f"{'K' * 9_001}R{'K' * 10_998}")]
