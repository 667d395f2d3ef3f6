"""Repaired conversations against every possible repair. The turns are made up for the test."""

import hashlib
import re
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from chronoline.llm import turn_audits
from chronoline.llm.turn_audits import repair_conversations, with_digests

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn int, role string, text string"


def faults_of(turns):
    found, seen = [], set()
    for role, text in turns:
        said = (text or "").strip(SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        found.append(fault)
    return found


def all_repairs(turns):
    """The cheapest repair among all ways to edit each turn and to insert up to two turns anywhere."""
    best = None
    faults = faults_of(turns)
    gaps = ["", "u", "a", "ua", "au"]
    edits = [["D"] if fault in ("blank", "duplicate") else ["K", "Ru", "Ra", "D"] for fault in faults]
    for chosen in product(*edits):
        cost = sum({"D": 3, "K": 0}.get(e, 2) + (e != "D" and f == "truncated") for e, f in zip(chosen, faults))
        for inserted in product(gaps, repeat=len(turns) + 1):
            total = cost + 2 * sum(map(len, inserted))
            if best and total > best[0]:
                continue
            audit, roles, lines = "I" * len(inserted[0]), inserted[0], [(x, "") for x in inserted[0]]
            for edit, more, (role, text) in zip(chosen, inserted[1:], turns):
                audit += edit[0] + "I" * len(more)
                if edit != "D":
                    own = (role or "-")[0] if edit == "K" else edit[1]
                    roles += own if own in "sua" else "-"
                    lines.append((role if edit == "K" else edit[1], text))
                roles += more
                lines += [(x, "") for x in more]
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (total, audit) < best[:2]):
                best = total, audit, "\n".join(f"{ {'u': 'user', 'a': 'assistant'}.get(r, r)}:{t}" for r, t in lines)
    return best


def made_up_conversations(count, longest):
    rng = np.random.default_rng(4)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None]
    texts = ["Hello.", "Why?", "cut off", " \t", "", None, "Yes! \n", "and then, ", "Fine."]
    return {
        c: [(roles[rng.integers(0, 7)], texts[rng.integers(0, 9)]) for _ in range(rng.integers(1, longest + 1))]
        for c in range(count)
    }


def as_rows(spark, conversations):
    rows = [(c, 2 * t, role, text) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


def test_audits_match_the_best_of_all_repairs(spark):
    conversations = made_up_conversations(60, 3)
    turns = as_rows(spark, conversations).withColumn("position", F.lit("clash")).withColumn("fault", F.lit("clash"))
    for part_turns in (turn_audits.PART_TURNS, 1):
        found = {r.conv_id: r for r in with_digests(*repair_conversations(turns, part_turns)).collect()}
        assert len(found) == 60
        for c, rows in conversations.items():
            cost, audit, text = all_repairs(rows)
            faults = faults_of(rows)
            initials = [(role or "-")[0] for role, _ in rows]
            assert (found[c].cost, found[c].audit) == (cost, audit), rows
            assert found[c].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
            assert [found[c][f] for f in ("blank", "duplicate", "truncated")] == [
                faults.count(f) for f in ("blank", "duplicate", "truncated")
            ]
            assert found[c].gaps == len(rows) - 1
            assert found[c].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_parts_of_long_conversations_chain_to_the_same_repair(spark):
    turns = as_rows(spark, made_up_conversations(20, 90)).withColumn("text", F.concat(F.coalesce("turn", F.lit(0)), F.lit(":"), "text"))
    whole, pieces = (
        {r.conv_id: r for r in with_digests(*repair_conversations(turns, part_turns)).collect()} for part_turns in (10_000, 7)
    )
    assert whole == pieces
    assert max(len(r.audit) for r in whole.values()) > 50


def test_ties_are_told_apart_when_hashes_collide():
    prefixes = turn_audits.Prefixes()

    def chain(steps, node=0):
        for step in steps:
            node = prefixes.add(node, (step, ""))
        return node

    front = chain("KD" * 40)
    one, other = chain("RKKDD", front), chain("KRRRR", front)
    assert prefixes.before(other, one) and not prefixes.before(one, other)
    prefixes.hashes = [0] * len(prefixes.hashes)
    assert prefixes.before(other, one) and not prefixes.before(one, other)


def test_missing_ids_and_turn_numbers(spark):
    rows = [(None, 5, "user", "Hi."), (None, None, "system", "Rules."), (2**60 + 1, None, "user", None)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in with_digests(*repair_conversations(df)).collect()}
    assert (found[None].audit, found[None].gaps, found[None].cost) == ("KKI", 0, 2)
    assert (found[2**60 + 1].audit, found[2**60 + 1].gaps) == ("D", 0)
    assert found[2**60 + 1].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert with_digests(*repair_conversations(df.limit(0))).count() == 0
