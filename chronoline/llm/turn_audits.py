"""Repair of damaged conversations at least cost, with an audit of every edit.

A repaired conversation starts with at most one system turn and goes on with
user and assistant in turn, or is empty.  Each turn is kept, given another
role or deleted, and empty turns may be inserted.  Of the cheapest repairs, the
one whose edits come first in the alphabet (D, I, K, R) is taken.

The repair is found turn by turn for the few roles that may come last.  What
was decided so far is a linked list whose front many candidates share.  When
two candidates cost the same, a search over ancestors 1, 2, 4, ... steps back
and the hashes of their prefixes finds where they part, so ties in long
conversations take few comparisons.  Long conversations are cut into parts that
are solved apart, from every role that may come before them, and then chained
in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoline.llm.staging import attach_groups, staged
from chronoline.operators.ordering import positions
from chronoline.shipping import ship_by_value

ship_by_value(__name__)

PART_TURNS = 2048  # turns solved in one piece
TURN_SPANS = (2**16, 2**32)  # blocks of turn numbers that are counted together
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1  # costs; CUT_OFF is for each truncated turn that stays
BLANK = r"\A[\x20\x09-\x0D]*\z"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"

# The role that came last: n for none yet, then s, u and a as in the turns themselves.
FOLLOWS = {"n": "su", "s": "u", "u": "a", "a": "u"}
CLOSING = {"n": "", "a": "", "s": "ua", "u": "a"}  # turns that complete a conversation


def _moves() -> dict[int, dict[str, list[tuple[str, int, str, str]]]]:
    """By turn and last role: every next role with cost, edits and the roles that they leave.

    A turn is its place in "sua-" times 4, plus 2 if it has to go and 1 if it
    is truncated.  Turns are inserted before one that stays: before a deleted
    one they would cost the same and come later in the alphabet.
    """
    moves: dict[int, dict[str, list[tuple[str, int, str, str]]]] = {}
    for code in range(16):
        own, must_go, cut_off = "sua-"[code // 4], code & 2, code & 1
        moves[code] = {}
        for last in FOLLOWS:
            moves[code][last] = [(last, DELETE, "D", "-")]
            ahead = last
            for inserted in ("", "u", "ua") if last in "ns" else ("", FOLLOWS[last]):
                ahead = inserted[-1:] or last
                if must_go:
                    continue
                price, edits = INSERT * len(inserted) + cut_off * CUT_OFF, "I" * len(inserted)
                if own in FOLLOWS[ahead]:
                    moves[code][last].append((own, price, edits + "K", inserted + own))
                role = FOLLOWS[ahead][-1]
                moves[code][last].append((role, price + REROLE, edits + "R", inserted + role))
    return moves


MOVES = _moves()


class Prefixes:
    """Sequences of edits that share their fronts: each node adds one step to another.

    The steps that may follow a node never begin with one another, so two
    sequences of as many steps compare as their first different steps do.
    """

    def __init__(self) -> None:
        self.steps: list[tuple[str, str]] = [("", "")]
        self.above: list[list[int]] = [[]]  # ancestors 1, 2, 4, ... steps back
        self.hashes = [0]

    def add(self, node: int, step: tuple[str, str]) -> int:
        jumps, k = [node], 0
        while k < len(self.above[jumps[k]]):
            jumps.append(self.above[jumps[k]][k])
            k += 1
        self.steps.append(step)
        self.above.append(jumps)
        self.hashes.append(hash((self.hashes[node], step[0])))
        return len(self.steps) - 1

    def path(self, node: int) -> list[int]:
        nodes = []
        while node:
            nodes.append(node)
            node = self.above[node][0]
        return nodes[::-1]

    def before(self, one: int, other: int) -> bool:
        """Whether the edits of ``one`` come first in the alphabet; both have as many steps."""
        a, b = one, other
        for k in reversed(range(len(self.above[a]))):
            if k < len(self.above[a]) and self.hashes[self.above[a][k]] != self.hashes[self.above[b][k]]:
                a, b = self.above[a][k], self.above[b][k]
        if self.above[a][0] != self.above[b][0]:
            # Equal hashes of different nodes prove nothing, so all steps are compared.
            pairs = zip(self.path(one), self.path(other))
            a, b = next(((x, y) for x, y in pairs if self.steps[x][0] != self.steps[y][0]), (a, b))
        return self.steps[a][0] < self.steps[b][0]

    def spelled(self, node: int) -> tuple[str, str]:
        """All edits up to a node, and the roles that they leave."""
        steps = [self.steps[k] for k in self.path(node)]
        return "".join(edits for edits, _ in steps), "".join(roles for _, roles in steps)


Reached = dict[str, tuple[int, int]]  # last role -> cost and node


def advance(prefixes: Prefixes, reached: Reached, moves: dict[str, Iterable[tuple[str, int, str, str]]]) -> Reached:
    """The cheapest way to each role that may come next."""
    found: dict[str, tuple[int, int, tuple[str, str]]] = {}
    for last, (cost, node) in reached.items():
        for role, price, edits, roles in moves[last]:
            held = found.get(role)
            if held is not None and held[0] == cost + price:
                if held[1] == node:
                    wins = edits < held[2][0]
                else:
                    wins = prefixes.before(node, held[1])
            else:
                wins = held is None or cost + price < held[0]
            if wins:
                found[role] = cost + price, node, (edits, roles)
    return {role: (cost, prefixes.add(node, step)) for role, (cost, node, step) in found.items()}


def solve_part(codes: list[int], first: bool) -> list[tuple[str, str, int, str, str]]:
    """``entry, exit, cost, edits, roles`` of the cheapest repair of some turns between any two roles."""
    found = []
    for entry in "n" if first else FOLLOWS:
        prefixes = Prefixes()
        reached: Reached = {entry: (0, 0)}
        for code in codes:
            reached = advance(prefixes, reached, MOVES[code])
        found += [(entry, last, cost, *prefixes.spelled(node)) for last, (cost, node) in reached.items()]
    return found


def chain_parts(parts: Iterable[list[tuple[str, str, int, str, str]]]) -> tuple[int, list[tuple[str, str]]]:
    """Cost, and edits and roles by part, of the cheapest repair of a whole conversation."""
    prefixes = Prefixes()
    reached: Reached = {"n": (0, 0)}
    for part in parts:
        moves: dict[str, list] = {last: [] for last in FOLLOWS}
        for entry, *way in part:
            moves[entry].append(way)
        reached = advance(prefixes, reached, moves)
    best = None
    for last, (cost, node) in reached.items():
        total = cost + INSERT * len(CLOSING[last])
        if best is None or total < best[0] or total == best[0] and prefixes.before(node, best[1]):
            best = total, node, CLOSING[last]
    total, node, closing = best
    steps = [prefixes.steps[k] for k in prefixes.path(node)]
    steps[-1] = steps[-1][0] + "I" * len(closing), steps[-1][1] + closing
    return total, steps


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


WAY = pa.struct([("entry", pa.string()), ("exit", pa.string()), ("cost", pa.int64()), ("edits", pa.string()), ("roles", pa.string())])
SOLVED = pa.schema([
    ("conversation", pa.string()), ("part", pa.int64()), ("illegal", pa.int64()), ("first", pa.string()),
    ("last", pa.string()), ("ways", pa.list_(WAY)),
])
CHAINED = pa.schema([
    ("conversation", pa.string()), ("illegal", pa.int64()), ("cost", pa.int64()), ("part", pa.int64()), ("edits", pa.string()),
    ("roles", pa.string()),
])
EDITED = pa.schema([
    ("conversation", pa.string()), ("place", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
])
LEGAL = ("su", "ua", "au")


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part of a conversation; its turns come in order."""

    def solved() -> Iterator[dict]:
        for (conversation, part), turns in groupby(_rows(batches), lambda r: (r["conversation"], r["part"])):
            codes = [turn["code"] for turn in turns]
            initials = ["sua-"[code // 4] for code in codes]
            ways = solve_part(codes, part == 0)
            yield {
                "conversation": conversation, "part": part, "first": initials[0], "last": initials[-1],
                "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
                "ways": [dict(zip(("entry", "exit", "cost", "edits", "roles"), way)) for way in ways],
            }

    yield from _batches(solved(), SOLVED, 50)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each part in the repair of its whole conversation; parts come in order."""

    def chained() -> Iterator[dict]:
        for conversation, parts in groupby(_rows(batches), lambda r: r["conversation"]):
            illegal, last = 0, ""

            def ways() -> Iterator[list[tuple]]:
                nonlocal illegal, last
                for part in parts:
                    illegal += part["illegal"] + (bool(last) and last + part["first"] not in LEGAL)
                    last = part["last"]
                    yield [tuple(way.values()) for way in part["ways"]]

            cost, steps = chain_parts(ways())
            for part, (edits, roles) in enumerate(steps):
                yield {
                    "conversation": conversation, "illegal": illegal, "cost": cost, "part": part, "edits": edits, "roles": roles
                }

    yield from _batches(chained(), CHAINED, 200)


def _spread(batches: Iterator[pa.RecordBatch], part_turns: int) -> Iterator[pa.RecordBatch]:
    """One row for each turn of the repaired conversation; ``position`` is null for inserted ones."""

    def turns() -> Iterator[dict]:
        for part in _rows(batches):
            position, ahead = part["part"] * part_turns, 0
            for edit, role in zip(part["edits"], part["roles"]):
                row = {"conversation": part["conversation"], "edit": edit, "role": {"u": "user", "a": "assistant"}.get(role)}
                if edit == "I":
                    yield row | {"place": 4 * position + ahead, "position": None}
                    ahead += 1
                    continue
                if edit != "D":
                    yield row | {"place": 4 * position + 3, "position": position}
                position, ahead = position + 1, 0

    yield from _batches(turns(), EDITED)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, read one after another."""

    def digests() -> Iterator[dict]:
        for conversation, turns in groupby(_rows(batches), lambda r: r["conversation"]):
            digest = hashlib.sha256()
            for k, turn in enumerate(turns):
                digest.update(("\n" * (k > 0) + turn["role"] + ":" + turn["text"]).encode("utf-8", "surrogatepass"))
            yield {"conversation": conversation, "digest": digest.hexdigest()}

    yield from _batches(digests(), pa.schema([("conversation", pa.string()), ("digest", pa.string())]))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns of ``turns``, stored, with their ``position`` in the conversation and their first fault.

    ``fault`` is ``blank``, ``duplicate`` (role and text were there before),
    ``truncated`` (the last character that is no white space is none of ``.!?``)
    or null.  Turns are in order of ``turn``, nulls first, ties by role and text.
    """
    rows = turns.select(
        F.coalesce(F.concat(F.lit("c"), F.col("conv_id").cast("string")), F.lit("")).alias("conversation"),
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", "text",
    )
    placed = positions(rows, ["conversation"], F.coalesce("turn", F.lit(-(2**63))), ["turn", "role", "text"], "position", TURN_SPANS)
    said = F.sha2(F.concat(F.coalesce(F.length("role"), F.lit(-1)), F.lit(":"), F.coalesce("role", F.lit("")), "text"), 256)
    blank = F.coalesce(F.col("text").rlike(BLANK), F.lit(True))
    stored = staged(placed.withColumn("said", F.when(~blank, said)), "audit-turns")
    spoken = stored.filter("said IS NOT NULL")
    first = staged(
        spoken.groupBy("conversation", "said").agg(F.min("position").alias("first_said"), F.count(F.lit(1)).alias("times"))
        .filter("times > 1"),
        "audit-repeats",
    )
    repeats = attach_groups(spoken.select("conversation", "said", "position"), first, ["conversation", "said"], "times")
    again = repeats.filter("position > first_said").select("conversation", "position", F.lit(True).alias("again"))
    fault = (
        F.when(F.col("said").isNull(), "blank").when(F.col("again"), "duplicate").when(~F.col("text").rlike(ENDED), "truncated")
    )
    return staged(
        stored.join(again, ["conversation", "position"], "left").withColumn("fault", fault).drop("said", "again"), "audit-faults"
    )


def repair_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> tuple[DataFrame, DataFrame]:
    """An audit of every conversation in ``turns``, and the turns of the repaired ones.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.

    The audit has ``conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit``: missing turn numbers between the least and the greatest, turns by
    their first fault, neighbours whose roles may not follow each other, and
    cost and initials of the edits (Keep, Rerole, Delete, Insert).  The repaired
    turns are ``conv_id, place, edit, role, text`` in order of ``place``; deleted
    ones are left out.

    Blank turns (null, empty, white space) and repeated ones are always deleted.
    A null role never fits and is replaced or deleted.  All turns with a null
    conv_id are one conversation.
    """
    stored = numbered_turns(turns)
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    must_go = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).cast("int")
    cut_off = F.coalesce(F.col("fault") == "truncated", F.lit(False)).cast("int")
    coded = stored.select(
        "conversation", F.floor(F.col("position") / part_turns).cast("long").alias("part"), "position",
        (4 * kind + 2 * must_go + cut_off).alias("code"),
    )
    solved = staged(
        coded.repartition("conversation", "part").sortWithinPartitions("conversation", "part", "position").mapInArrow(
            _solve,
            "conversation string, part long, illegal long, first string, last string,"
            " ways array<struct<entry string, exit string, cost long, edits string, roles string>>",
        ),
        "audit-parts",
    )
    chained = staged(
        solved.repartition("conversation").sortWithinPartitions("conversation", "part").mapInArrow(
            _chain, "conversation string, illegal long, cost long, part long, edits string, roles string"
        ),
        "audit-edits",
    )
    edits = F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("part", "edits"))), lambda x: x["edits"]))
    audits = chained.groupBy("conversation").agg(
        F.first("illegal").alias("illegal"), F.first("cost").alias("cost"), edits.alias("audit")
    )
    number = lambda name: F.col(name).cast("decimal(20,0)")
    span = (F.max(number("turn")) - F.min(number("turn")) + 1 - F.count_distinct("turn")).cast("decimal(20,0)")
    counts = stored.groupBy("conversation").agg(
        F.first("conv_id").alias("conv_id"),
        F.least(F.coalesce(span, F.lit(0)), F.lit(2**63 - 1)).cast("long").alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    audit = counts.join(audits, "conversation").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    spread = chained.mapInArrow(
        lambda batches: _spread(batches, part_turns), "conversation string, place long, position long, edit string, role string"
    )
    kept = spread.filter("position IS NOT NULL").join(
        stored.select("conversation", "position", "conv_id", "text", F.col("role").alias("own")), ["conversation", "position"]
    ).select("conv_id", "place", "edit", F.when(F.col("edit") == "K", F.col("own")).otherwise(F.col("role")).alias("role"), "text")
    inserted = spread.filter("position IS NULL").join(counts.select("conversation", "conv_id"), "conversation").select(
        "conv_id", "place", "edit", "role", F.lit("").alias("text")
    )
    return audit, kept.union(inserted)


def with_digests(audit: DataFrame, repaired: DataFrame) -> DataFrame:
    """``audit`` with ``repaired_sha256``, the digest of each repaired conversation's lines ``role:text``.

    A conversation that is left empty has the digest of an empty text.  Its
    lines are hashed one after another, so one task reads all of a conversation
    but never holds it.
    """
    key = F.coalesce(F.concat(F.lit("c"), F.col("conv_id").cast("string")), F.lit("")).alias("conversation")
    digests = (
        repaired.select(key, "place", "role", "text").repartition("conversation")
        .sortWithinPartitions("conversation", "place").select("conversation", "role", "text")
        .mapInArrow(_digests, "conversation string, digest string")
    )
    nothing = F.lit(hashlib.sha256().hexdigest())
    return audit.withColumn("conversation", key).join(digests, "conversation", "left").select(
        *audit.columns, F.coalesce("digest", nothing).alias("repaired_sha256")
    )
