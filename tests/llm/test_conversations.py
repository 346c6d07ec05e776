"""Repair of conversations against a search of all edits (made-up turns)."""

import hashlib
import random
import re

from loglex.llm.conversations import cheapest_repair, conversation_digests, repair_conversations, repaired_turns

ORDER = re.compile(r"(s?(ua)+)?")


def every_repair(turns):
    """All edit sequences with at most two insertions in a row, as (cost, letters, roles)."""
    found = [(0, "", "")]
    for turn in [*turns, None]:
        for _ in range(2):
            found += [(c + 2, a + "I", r + x) for c, a, r in found for x in "ua" if not a.endswith("II")]
        found = list(set(found))
        if turn:
            initial, fault = turn
            more = [(c + 3, a + "D", r) for c, a, r in found]
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                more += [(c + late, a + "K", r + initial) for c, a, r in found]
                more += [(c + 2 + late, a + "R", r + x) for c, a, r in found for x in "ua"]
            found = more
    return min((c, a) for c, a, r in found if ORDER.fullmatch(r))


def test_cheapest_repair_equals_a_full_search():
    pick = random.Random(5)
    for _ in range(150):
        turns = [
            (pick.choice("ssuuuaaax"), pick.choice([None, None, None, "truncated", "blank", "duplicate"]))
            for _ in range(pick.randrange(4))
        ]
        assert cheapest_repair(turns) == every_repair(turns), turns


def test_long_conversations_are_repaired_in_order():
    pick = random.Random(6)
    turns = [(pick.choice("sua"), pick.choice([None, "truncated", "blank"])) for _ in range(20_000)]
    cost, audit = cheapest_repair(turns)
    assert 0 < cost < 60_000 and audit.count("I") + 20_000 == len(audit)
    roles = [t["role"] or turns[t["turn_no"]][0] for t in repaired_turns(turns, audit)]
    assert ORDER.fullmatch("".join(r[0] for r in roles))


def test_faults_gaps_and_repaired_texts(spark):
    # made-up turns with each fault, a gap, nulls in every column and a clashing column
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."),
        (1, 5, "user", "And then"), (1, 6, "user", " \t"), (1, 7, "assistant", "Done!"),
        (2, None, None, "No role."), (2, 3, "user", None),
        (3, 0, "assistant", "Only an answer."),
        (None, 0, "user", "Lost?"), (None, 1, "assistant", "Found."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "c int, t int, r string, x string, cost string")
    reports, repaired = repair_conversations(table, "c", "t", "r", "x")
    got = {r.c: tuple(r)[1:] for r in reports.collect()}
    assert got == {
        1: (2, 1, 1, 1, 2, 7, "KKKDKDK"),
        2: (0, 1, 0, 0, 1, 6, "DD"),
        3: (0, 0, 0, 0, 0, 2, "IK"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    texts = {1: "system:Be brief.\nuser:Hello?\nassistant:Hi.\nuser:And then\nassistant:Done!",
             3: "user:\nassistant:Only an answer.", None: "user:Lost?\nassistant:Found."}
    digests = {r.c: r.repaired_sha256 for r in conversation_digests(repaired, "c").collect()}
    assert digests == {c: hashlib.sha256(t.encode()).hexdigest() for c, t in texts.items()}


def test_no_conversations(spark):
    reports, repaired = repair_conversations(spark.createDataFrame([], "c int, t int, r string, x string"), "c", "t", "r", "x")
    assert reports.collect() == [] and conversation_digests(repaired, "c").collect() == []
