"""Chat formatting: repair the roles of a conversation at least cost, then render it.

A legal conversation has at most one system turn, at its start, and then user and
assistant turns in alternation, beginning with the user.  Each stored turn may
keep its role, take another, join the turn before it, or be preceded by an empty
turn, at a cost.  Dynamic programming over the role of the last turn finds the
cheapest legal reading.

Costs of a run of turns form a small matrix (last role before it x last role
after it), and matrices of neighbouring runs combine.  So a very long
conversation is worked on in parts, each of which only needs the best roles at
its two ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.llm.staging import map_frames, read_table, staged
from chronoline.shipping import ship_by_value

ship_by_value(__name__)

START, SYSTEM, USER, ASSISTANT = range(4)  # role of the last turn so far
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = ("", "system", "user", "assistant")
LEGAL_NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}

MERGE, RELABEL, NAME_UNKNOWN, INSERT = 1.0, 2.0, 1.0, 3.0
PART_TURNS = 1024  # span of turn numbers worked on at once
PART = ["conv", "part", "cut"]  # conversation, range of turn numbers, piece of a crowded range
NEVER = 1e12


def _moves(role: int | None) -> list[list[tuple[float, str, tuple[int, ...]]]]:
    """Cheapest way to read one turn of ``role``, from each last role (row) to each other (column).

    A way is its cost, ``keep``, ``relabel`` or ``merge``, and the empty turns put before it.
    """
    table = [[(NEVER, "", ()) for _ in NAMES] for _ in NAMES]

    def offer(a: int, b: int, cost: float, action: str, inserted: tuple[int, ...]) -> None:
        if cost < table[a][b][0]:
            table[a][b] = (cost, action, inserted)

    for last in range(4):
        for new in (SYSTEM, USER, ASSISTANT):
            change = 0.0 if role == new else NAME_UNKNOWN if role is None else RELABEL
            action = "relabel" if change else "keep"
            if last == new:
                offer(last, new, MERGE + change, "merge", ())
            if new in LEGAL_NEXT[last]:
                offer(last, new, change, action, ())
            for between in LEGAL_NEXT[last]:
                if new in LEGAL_NEXT[between]:
                    offer(last, new, INSERT + change, action, (between,))
    return table


MOVES = {role: _moves(role) for role in (None, SYSTEM, USER, ASSISTANT)}
COSTS = {role: np.array([[way[0] for way in row] for row in table]) for role, table in MOVES.items()}


def _role(name: object) -> int | None:
    return ROLES.get(name.strip().lower()) if isinstance(name, str) else None


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Cost matrix of two runs of turns, one after the other."""
    return np.minimum((first[:, :, None] + second[None, :, :]).min(1), NEVER)


def run_costs(roles: list[int | None]) -> np.ndarray:
    total = np.where(np.eye(4, dtype=bool), 0.0, NEVER)
    for role in roles:
        total = combine(total, COSTS[role])
    return total


def cheapest_roles(roles: list[int | None], first: int = START, last: int | None = None) -> list[tuple[int, str, tuple[int, ...]]]:
    """For each turn: its role, what was done, and the roles of empty turns before it.

    ``first`` is the role before the run and ``last`` the one it must end with, if any.
    Ties go to the smaller role number.
    """
    cost = np.full(4, NEVER)
    cost[first] = 0
    back = []
    for role in roles:
        ways = cost[:, None] + COSTS[role]
        back.append(ways.argmin(0))
        cost = ways.min(0)
    at = int(cost.argmin()) if last is None else last
    out = []
    for role, before in zip(reversed(roles), reversed(back)):
        _, action, inserted = MOVES[role][before[at]][at]
        out.append((at, action, inserted))
        at = int(before[at])
    return out[::-1]


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole parts of conversations out of rows sorted by ``PART``, many groups at a time."""
    held = []
    for frame in frames:
        if not len(frame):
            continue
        key = frame[PART].to_numpy()
        changes = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        if held and (held[-1][PART].iloc[-1].to_numpy() != key[0]).any():
            yield pd.concat(held, ignore_index=True)
            held = []
        if len(changes):
            yield pd.concat([*held, frame.iloc[: changes[-1]]], ignore_index=True)
            held = [frame.iloc[changes[-1] :]]
        else:
            held.append(frame)
    if held:
        yield pd.concat(held, ignore_index=True)


def _bounds(frame: pd.DataFrame) -> np.ndarray:
    key = frame[PART].to_numpy()
    return np.concatenate(([0], np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1, [len(frame)]))


def _part_costs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in _runs(frames):
        roles = [_role(name) for name in frame["role"]]
        cuts = _bounds(frame)
        yield pd.DataFrame(
            {
                "conv": frame["conv"].to_numpy()[cuts[:-1]], "part": frame["part"].to_numpy()[cuts[:-1]],
                "cut": frame["cut"].to_numpy()[cuts[:-1]],
                "costs": [run_costs(roles[a:b]).ravel() for a, b in zip(cuts[:-1], cuts[1:])],
            }
        )


def _part_ends(frame: pd.DataFrame) -> pd.DataFrame:
    """Best roles before and after each part of one conversation."""
    frame = frame.sort_values(["part", "cut"], ignore_index=True)
    cost, back = np.array([0.0, NEVER, NEVER, NEVER]), []
    for costs in frame["costs"]:
        ways = cost[:, None] + np.asarray(costs).reshape(4, 4)
        back.append(ways.argmin(0))
        cost = ways.min(0)
    ends = [int(cost.argmin())]
    for before in reversed(back):
        ends.append(int(before[ends[-1]]))
    ends.reverse()
    return frame[PART].assign(first=ends[:-1], last=ends[1:])


def _render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in _runs(frames):
        names = [_role(name) for name in frame["role"]]
        firsts, lasts = frame["first"].to_numpy(), frame["last"].to_numpy()
        roles, actions, inserted, rendered = [], [], [], []
        cuts = _bounds(frame)
        for a, b in zip(cuts[:-1], cuts[1:]):
            known = not np.isnan(firsts[a])
            first = int(firsts[a]) if known else START
            before = first
            for text, (role, action, empty) in zip(
                frame["text"].iloc[a:b], cheapest_roles(names[a:b], first, int(lasts[a]) if known else None)
            ):
                text = text.strip() if isinstance(text, str) else ""
                opened = "".join(f"<|{NAMES[r]}|>\n<|end|>\n" for r in empty)
                close = "" if before == START else "<|end|>\n"
                rendered.append(f"\n{text}" if action == "merge" else f"{close}{opened}<|{NAMES[role]}|>\n{text}")
                roles.append(NAMES[role])
                actions.append(action)
                inserted.append([NAMES[r] for r in empty])
                before = role
        yield pd.DataFrame(
            {
                "conv_id": frame["conv_id"], "turn": frame["turn"], "role": frame["role"], "repaired_role": roles,
                "action": actions, "inserted": inserted, "rendered": rendered,
            }
        )


def _cut_crowded(rows: DataFrame, part_turns: int) -> DataFrame:
    """``rows`` with parts of bounded size, also where turn numbers repeat or are missing.

    Rows of crowded parts are sorted over all tasks and cut by their place in
    that order, so that no task has to hold or number a whole part.
    """
    sizes = rows.groupBy("conv", "part").count().filter(F.col("count") > 2 * part_turns)
    crowded = staged(sizes.select("conv", "part"), "crowded-parts")
    if crowded.isEmpty():
        return rows
    # The last key spreads rows that are equal in all others.
    order = ["conv", "part", "turn", "role", "text", "spread"]
    # Row numbers start at a multiple of 2**33 in every task, and go up with the order.
    tight = (
        rows.join(F.broadcast(crowded), ["conv", "part"], "left_semi")
        .withColumn("spread", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("cut", F.floor(F.monotonically_increasing_id() / part_turns).cast("long"))
        .select(*rows.columns)
    )
    return rows.join(F.broadcast(crowded), ["conv", "part"], "left_anti").select(*rows.columns).union(
        staged(tight, "crowded-turns")
    )


def repair_roles(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Every row of ``turns`` (``conv_id, turn, role, text``) with its repaired role and rendered text.

    Returns ``conv_id, turn, role, repaired_role, action`` (``keep``, ``relabel``
    or ``merge``), ``inserted`` (roles of empty turns put before it) and
    ``rendered``.  The rendered texts of a conversation, put together in order of
    turn and closed by ``<|end|>``, are its training text.

    Unknown and null roles take whichever role is cheapest; null texts are
    empty.  Turns with the same number follow each other by role and text, and
    null turn numbers come first.  Rows with a null conv_id are one conversation.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", "text",
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-(1 << 62))).cast("long").alias("part"),
        F.lit(0).cast("long").alias("cut"),
    )
    rows = _cut_crowded(rows, part_turns)
    # Conversations within one part need no second look.
    long_ones = staged(
        rows.groupBy("conv").agg(F.min(F.struct("part", "cut")).alias("a"), F.max(F.struct("part", "cut")).alias("b")).filter("a < b").select("conv"),
        "long-conversations",
    )
    order = [*PART, "turn", "role", "text"]
    costs = (
        rows.join(long_ones, "conv", "left_semi")
        .repartition(*PART)
        .sortWithinPartitions(*order)
        .mapInPandas(_part_costs, "conv string, part long, cut long, costs array<double>")
    )
    ends = staged(
        costs.groupBy("conv").applyInPandas(_part_ends, "conv string, part long, cut long, first long, last long"),
        "conversation-parts",
    )
    return map_frames(
        rows.join(ends, PART, "left").repartition(*PART).sortWithinPartitions(*order),
        _render,
        "conv_id long, turn long, role string, repaired_role string, action string, inserted array<string>, rendered string",
        ["conv_id", "turn"],
    )


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``conversations`` with repaired roles, rendered turn by turn."""
    return repair_roles(read_table(spark, tables_dir, "conversations"))
