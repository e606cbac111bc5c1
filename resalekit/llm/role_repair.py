"""Repair the roles of chat turns at the least cost, then render the conversation.

Legal conversations open with a system or a user turn, and user and assistant turns then
alternate. Dynamic programming over that automaton decides for every turn whether it keeps
its role, takes another one, joins the turn before it, or needs an empty turn first.

Long conversations are cut into chunks of turns. What a chunk costs from each state to each
other one is a small table, so the states at the cuts follow from the tables alone, and the
chunks are then repaired apart from each other. The result is the one for the whole
conversation, and no task holds more than a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.llm.grouping import key_runs
from resalekit.sources.tables import read_table

ROLES = ("system", "user", "assistant")
# Other names for the roles in chat exports.
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
START = 3  # the state before the first turn; the others are the role of the last turn
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
UNKNOWN = 3
MERGE, RELABEL, INSERT, NAME = 1.0, 3.0, 2.0, 0.5
CHUNK = 4096


def _inserts(state: int, role: int) -> tuple[int, ...] | None:
    """The fewest empty turns after which ``role`` may follow ``state``."""
    paths = [((), state)]
    for _ in range(4):
        for path, last in paths:
            if role in FOLLOWS[last]:
                return path
        paths = [((*path, nxt), nxt) for path, last in paths for nxt in FOLLOWS[last]]
    return None


def _steps() -> dict[tuple[int, int, int], tuple[float, bool, tuple[int, ...]]]:
    """The cheapest way from a state over a turn to a state: cost, merged or not, inserts."""
    steps = {}
    for role in range(4):
        for state in range(4):
            for to in range(3):
                rename = 0.0 if to == role else NAME if role == UNKNOWN else RELABEL
                ways = []
                if to == state:
                    ways.append((MERGE + rename, True, ()))
                inserts = _inserts(state, to)
                if inserts is not None:
                    ways.append((rename + INSERT * len(inserts), False, inserts))
                if ways:
                    steps[role, state, to] = min(ways)
    return steps


STEPS = _steps()
COSTS = np.full((4, 4, 4), np.inf)
for (_role, _state, _to), (_cost, _, _) in STEPS.items():
    COSTS[_role, _state, _to] = _cost


@lru_cache(maxsize=50_000)
def cost_table(roles: tuple[int, ...]) -> tuple[float, ...]:
    """Cost of the turns from each state (rows) to each state (columns)."""
    table = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        table = (table[:, :, None] + COSTS[role][None]).min(axis=1)
    return tuple(table.ravel().tolist())


@lru_cache(maxsize=50_000)
def repair(roles: tuple[int, ...], entry: int, leave: int) -> tuple[int, ...]:
    """The state after each turn on the cheapest way from ``entry`` to ``leave``."""
    costs, back = np.full(4, np.inf), []
    costs[entry] = 0.0
    for role in roles:
        ways = costs[:, None] + COSTS[role]
        back.append(ways.argmin(axis=0))
        costs = ways.min(axis=0)
    states = [leave]
    for step in reversed(back[1:]):
        states.append(int(step[states[-1]]))
    return tuple(states[::-1])


def _cuts(tables: list[list[float]]) -> list[tuple[int, int]]:
    """The states at the start and the end of each chunk on the cheapest way."""
    costs, back = np.where(np.arange(4) == START, 0.0, np.inf), []
    for table in tables:
        ways = costs[:, None] + np.asarray(table).reshape(4, 4)
        back.append(ways.argmin(axis=0))
        costs = ways.min(axis=0)
    states = [int(costs.argmin())]
    for step in reversed(back):
        states.append(int(step[states[-1]]))
    states.reverse()
    return list(zip(states[:-1], states[1:]))


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in key_runs(batches, ["conv_id", "chunk"]):
        row = {
            "conv_id": run["conv_id"][0].as_py(),
            "chunk": run["chunk"][0].as_py(),
            "n": run.num_rows,
            "costs": list(cost_table(tuple(run["code"].to_pylist()))),
        }
        yield pa.RecordBatch.from_pylist(
            [row], pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("n", pa.int64()), ("costs", pa.list_(pa.float64()))])
        )


PLAN = "array<struct<chunk: long, entry: int, leave: int, before: long, final: boolean>>"


def _plan(chunks: pd.Series) -> pd.Series:
    plans = []
    for rows in chunks:
        before = np.cumsum([0, *(r["n"] for r in rows)])
        cuts = _cuts([r["costs"] for r in rows])
        plans.append(
            [
                {"chunk": r["chunk"], "entry": a, "leave": b, "before": int(n), "final": k == len(rows) - 1}
                for k, (r, (a, b), n) in enumerate(zip(rows, cuts, before))
            ]
        )
    return pd.Series(plans)


def _opening(role: int) -> str:
    return f"<|{ROLES[role]}|>\n"


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in key_runs(batches, ["conv_id", "chunk"]):
        roles = run["code"].to_pylist()
        plan = {c: run[c][0].as_py() for c in ("entry", "leave", "before", "final")}
        states = repair(tuple(roles), plan["entry"], plan["leave"])
        actions, rendered, last = [], [], plan["entry"]
        for k, (role, state, text) in enumerate(zip(roles, states, run["text"].to_pylist())):
            _, merged, inserts = STEPS[role, last, state]
            # A text can't open or close a turn of its own.
            body = (text or "").replace("<|", "< |")
            closing = "" if last == START else "<|end|>\n"
            empty = "".join(_opening(r) + "<|end|>\n" for r in inserts)
            piece = f"\n\n{body}" if merged else f"{closing}{empty}{_opening(state)}{body}"
            rendered.append(piece + ("<|end|>\n" if plan["final"] and k == len(roles) - 1 else ""))
            done = ["merged"] * merged + ["relabelled"] * (state != role) + ["inserted"] * bool(inserts)
            actions.append("+".join(done) or "kept")
            last = state
        yield pa.RecordBatch.from_arrays(
            [
                run["conv_id"].combine_chunks(),
                pa.array(np.arange(run.num_rows) + plan["before"]),
                run["turn"].cast(pa.int64()).combine_chunks(),
                pa.array([ROLES[s] for s in states]),
                pa.array(actions),
                pa.array(rendered, pa.string()),
            ],
            ["conv_id", "position", "turn", "role", "action", "rendered"],
        )


def repair_conversations(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row per turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), repaired and rendered.

    Columns: ``conv_id``, ``position`` (0, 1, ... in the conversation), ``turn``, the repaired
    ``role``, the ``action`` taken, and ``rendered``; joined by position, the latter are the
    conversation's text. Turns are ordered by ``turn`` (null last), then role and text.
    Repeated rows count once, rows without a ``conv_id`` are left out, a null or unknown role
    may become any role, and a null text is empty.
    """
    name = F.lower(F.trim("role"))
    for alias, role in ALIASES.items():
        name = F.when(F.lower(F.trim("role")) == alias, role).otherwise(name)
    code = F.coalesce(*[F.when(name == role, k) for k, role in enumerate(ROLES)], F.lit(UNKNOWN))
    last = (1 << 62) // chunk
    rows = (
        turns.where("conv_id is not null")
        .select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .distinct()
        .select("conv_id", F.coalesce(F.floor(F.col("turn") / chunk), F.lit(last)).cast("long").alias("chunk"), "turn", "text", code.alias("code"))
    )
    order = ["conv_id", "chunk", F.col("turn").asc_nulls_last(), "code", "text"]
    slim = rows.repartition("conv_id", "chunk").sortWithinPartitions(*order)
    tables = slim.select("conv_id", "chunk", "code").mapInArrow(_tables, "conv_id long, chunk long, n long, costs array<double>")
    chunks = tables.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "n", "costs"))).alias("chunks"))
    plans = chunks.select("conv_id", F.inline(F.pandas_udf(_plan, PLAN)("chunks")))
    return (
        rows.join(plans, ["conv_id", "chunk"])
        .repartition("conv_id", "chunk")
        .sortWithinPartitions(*order)
        .mapInArrow(_render, "conv_id long, position long, turn long, role string, action string, rendered string")
    )


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired and rendered turns of the table ``conversations``."""
    return repair_conversations(read_table(spark, tables_dir, "conversations", ["conv_id", "turn", "role", "text"]))
