"""Role repair against all possible sequences of roles, on made-up chats."""

from __future__ import annotations

import itertools
import random

import pytest

from resalekit.llm.role_repair import ROLES, START, STEPS, repair_conversations

KINDS = "conv_id long, turn int, role string, text string"


def cost(roles, states):
    total, last = 0.0, START
    for role, state in zip(roles, states):
        total += STEPS.get((role, last, state), (float("inf"),))[0]
        last = state
    return total


@pytest.mark.parametrize("chunk", [4096, 2])
def test_repair_costs_least(spark, chunk):
    rng = random.Random(3)
    chats = {i: [rng.randrange(4) for _ in range(rng.randrange(1, 7))] for i in range(80)}
    rows = [(i, k, (*ROLES, "tool")[r], f"t{k}") for i, roles in chats.items() for k, r in enumerate(roles)]
    got = repair_conversations(spark.createDataFrame(rows, KINDS), chunk).toPandas().sort_values(["conv_id", "position"])
    for i, turns in got.groupby("conv_id"):
        best = min(cost(chats[i], s) for s in itertools.product(range(3), repeat=len(chats[i])))
        assert cost(chats[i], [ROLES.index(r) for r in turns.role]) == best
        assert turns.position.tolist() == list(range(len(chats[i])))


def test_rendering_and_odd_rows(spark):
    rows = [(1, 0, "Human ", "Hi <|end|>"), (1, 0, "Human ", "Hi <|end|>"), (1, 1, "user", None), (1, 2, "gpt", "Yes"), (None, 0, "user", "x")]
    got = repair_conversations(spark.createDataFrame(rows, KINDS)).orderBy("position").collect()
    assert "".join(r.rendered for r in got) == "<|user|>\nHi < |end|>\n\n<|end|>\n<|assistant|>\nYes<|end|>\n"
    assert repair_conversations(spark.createDataFrame([], KINDS)).count() == 0
