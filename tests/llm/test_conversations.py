"""Conversation repair against all possible edits, and over odd turns. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from surveyspark.llm.conversations import cheapest_edits, insertions, joined, judge_conversations, repair_conversations, transcript_hashes, turn_cell

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def all_edits(kinds: str) -> tuple[int, str]:
    """The cheapest of all edits with at most two insertions in a row."""
    found = []
    inserted = [(3 * n, "I" * n, roles) for n in range(3) for roles in map("".join, product("ua", repeat=n))]

    def ways(kind):
        more = 3 if kind.isupper() else 0
        own = [(4, "D", "")]
        return own if kind == "x" else own + [(more, "K", kind.lower())] + [(3 + more, "R", role) for role in "ua"]

    for parts in product(inserted, *[w for kind in kinds for w in (ways(kind), inserted)]):
        if re.fullmatch("(s?(ua)+)?", "".join(part[2] for part in parts)):
            found.append((sum(part[0] for part in parts), "".join(part[1] for part in parts)))
    return min(found)


@pytest.mark.parametrize("n", [0, 1, 2])
def test_cheapest_of_all_edits(n):
    for kinds in map("".join, product("suaoSUAOx", repeat=n)):
        assert cheapest_edits(kinds) == all_edits(kinds)


def test_cheapest_of_all_edits_of_three_turns():
    draw = random.Random(3)
    for _ in range(12):
        kinds = "".join(draw.choice("suaoSUAx") for _ in range(3))
        assert cheapest_edits(kinds) == all_edits(kinds)


def test_every_split_gives_the_same_cell():
    draw = random.Random(4)
    for _ in range(20):
        kinds = "".join(draw.choice("suauauauUAox") for _ in range(draw.randint(2, 12)))
        chart = {(i, i + 1): turn_cell(kind) for i, kind in enumerate(kinds)}
        for size in range(2, len(kinds) + 1):
            for i in range(len(kinds) - size + 1):
                cells = [joined(chart[i, k], chart[k, i + size]) for k in range(i + 1, i + size)]
                assert all(cell == cells[0] for cell in cells)
                chart[i, i + size] = cells[0]
        whole = chart[0, len(kinds)]
        assert cheapest_edits(kinds) == min(whole[0, end] for end in (0, 3) if (0, end) in whole)
    assert insertions()[0, 3] == (6, "II")


def repaired_of(df):
    found = judge_conversations(df)
    left = repair_conversations(df, found)
    return {r["conv_id"]: r for r in found.collect()}, left


def test_odd_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."),
        (2, 5, "assistant", "First."), (2, 8, "user", "no end"), (2, None, None, None), (2, 8, "user", "no end"),
        (3, 1, "user", " \t"), (3, 2, "", "."),
        (None, 1, "user", "Who?"), (None, 1, "assistant", "Me "),
        (4, 3, "user", "b." * 50_000), (4, 3, "user", "a." * 50_000),
    ]
    df = spark.createDataFrame([(*row, 7) for row in rows], SCHEMA).repartition(3)
    found, left = repaired_of(df)
    counts = {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for k, r in found.items()}
    assert counts[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert counts[2] == (2, 1, 1, 1, 2, 15, "DIKDD")
    assert counts[3][:6] == (0, 1, 0, 0, 1, 8) and counts[3][6] == "DD"
    assert counts[None][3:5] == (1, 0) and counts[None][6] == "DKI"
    turns = {k: [(r["role"], r["text"][:2], r["edit"]) for r in left.orderBy("place").collect() if r["conv_id"] == k] for k in found}
    assert turns[3] == [] and turns[4] == [("user", "a.", "K"), ("assistant", "b.", "R")]
    hashes = {r["conv_id"]: r["sha256"] for r in transcript_hashes(left).collect()}
    assert hashes[1] == sha256(b"system:Be kind.\nuser:Hello?\nassistant:Yes.").hexdigest() and 3 not in hashes


def test_one_long_conversation_and_none(spark):
    turns = spark.range(20_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.format_string("%d.", "id").alias("text")
    )
    found, left = repaired_of(turns.where("id != 10001"))
    assert found[1]["gaps"] == 1 and found[1]["cost"] == 3 and found[1]["audit"].count("I") == 1
    assert left.count() == 20_000 and left.groupBy("role").count().where("count = 10000").count() == 2
    found, left = repaired_of(turns.limit(0))
    assert found == {} and left.count() == 0 and transcript_hashes(left).count() == 0
