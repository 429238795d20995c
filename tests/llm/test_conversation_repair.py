"""Repair of conversations against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from crease.llm.conversation_repair import KINDS, audit_conversations, edits, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?\Z")
SCHEMA = "conv_id long, turn long, role string, text string, part string"


def cheapest(kinds):
    """The least (cost, edits) of all edits with at most two inserted turns in a row."""
    found = []

    def search(at, cost, letters, roles):
        if found and cost > found[0][0]:
            return
        for inserts in range(3):
            for more in itertools.product("ua", repeat=inserts):
                c, l, r = cost + 2 * inserts, letters + "I" * inserts, roles + "".join(more)
                if at == len(kinds):
                    if SOUND.match(r):
                        found[:] = [min([*found, (c, l)])]
                    continue
                search(at + 1, c + 3, l + "D", r)
                if kinds[at] != "-":
                    cut = kinds[at].isupper()
                    search(at + 1, c + cut, l + "K", r + kinds[at].lower())
                    for role in "ua":
                        search(at + 1, c + cut + 2, l + "R", r + role)
    search(0, 0, "", "")
    return found[0][1]


def test_edits_are_the_cheapest_and_first_in_order():
    random.seed(2)
    for size in (0, 1, 2, 3, 4):
        for _ in range(40):
            kinds = "".join(random.choice(KINDS) for _ in range(size))
            assert edits(kinds)[0] == cheapest(kinds), kinds


def test_audit_of_one_conversation(spark):
    turns = [(1, 0, "system", "Be brief.", "x"), (1, 1, "user", "How are you?", "x"), (1, 1, "user", "How are you?", "x"),
             (1, 4, "assistant", "Fine, but", "x"), (1, 5, "user", " \n", "x"), (2, None, None, None, "x"), (None, 3, "user", "Hello!", "x")]
    rows = {r.conv_id: tuple(r)[1:] for r in audit_conversations(spark.createDataFrame(turns, SCHEMA)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows == {
        1: (2, 1, 1, 1, 1, 7, "KKDKD", digest("system:Be brief.\nuser:How are you?\nassistant:Fine, but")),
        2: (0, 1, 0, 0, 0, 3, "D", digest("")),
        None: (0, 0, 0, 0, 0, 2, "KI", digest("user:Hello!\nassistant:"))}


def test_a_conversation_over_many_tasks_is_repaired_alike(spark):
    random.seed(3)
    turns = [(7, i, random.choice(["user", "assistant", "system", "tool"]), random.choice(["Yes.", "No", "", f"Number {i}."]), "x")
             for i in range(600)] + [(i, 0, "user", "Hi.", "x") for i in range(20)]
    table = spark.createDataFrame(turns, SCHEMA)
    one_task = {r.conv_id: r for r in audit_conversations(table).collect()}
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        edited = repair_conversations(table)
        assert edited.where("conv_id = 7").select("part").distinct().count() > 5
        assert {r.conv_id: r for r in audit_conversations(table).collect()} == one_task
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_no_turns_need_no_repair(spark):
    assert audit_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
