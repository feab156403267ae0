"""Conversation repair against a search through all repairs, and on odd tables. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from immostat.llm import turn_repair
from immostat.llm.turn_repair import BLANK, INITIALS, TRUNCATED


def _cheapest(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Try every way to keep, rerole and delete turns with up to two inserted ones at each place."""
    gaps = [(0, "", ""), *((5, "I", r) for r in "ua"), *((10, "II", a + b) for a, b in itertools.product("ua", repeat=2))]
    options = []
    for initial, fault in turns:
        extra = 5 if fault == TRUNCATED else 0
        stay = [] if fault in (1, 2) else [(extra, "K", initial), (extra + 1, "R", "u"), (extra + 1, "R", "a")]
        options += [gaps, [(2, "D", ""), *stay]]
    ways = ([sum(p) if k == 0 else "".join(p) for k, p in enumerate(zip(*way))] for way in itertools.product(*options, gaps))
    return min((cost, audit) for cost, audit, roles in ways if re.fullmatch("(s?(ua)+)?", roles))


def test_cheapest_repair_equals_search():
    choose = random.Random(6)
    cases = [[(i, f)] for i in INITIALS for f in range(4)] + [[(choose.choice("suau?"), choose.choice((0, 0, 1, 2, 3))) for _ in range(3)] for _ in range(60)]
    for turns in cases:
        assert turn_repair.cheapest_repair(bytes(4 * INITIALS.index(i) + f for i, f in turns)) == _cheapest(turns), turns


def test_long_conversation_takes_linear_time():
    cost, audit = turn_repair.cheapest_repair(bytes([4, 8, 8 + BLANK]) * 100_000)
    assert cost == 200_000 and audit == "KKD" * 100_000


SCHEMA = "conv_id int, turn int, role string, text string, audit int"


def _table(spark, turns):
    return spark.createDataFrame([(*t, 1) for t in turns], SCHEMA).repartition(3)


def test_report_and_turns(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", " "), (1, 5, "assistant", "Hi!"), (1, 6, "user", "And then"),
        (2, 3, "assistant", "Yes."), (3, None, "user", None), (3, None, None, "So."), (None, 0, "user", "A."), (None, 1, "assistant", "B."),
    ]
    table = _table(spark, turns)
    report = {r.conv_id: r for r in turn_repair.repair_report(table).collect()}
    expected = {
        1: ((2, 1, 1, 1, 2, 6, "KKDDKD"), "system:Be kind.\nuser:Hello?\nassistant:Hi!"), 2: ((0, 0, 0, 0, 0, 2, "D"), ""),
        3: ((0, 1, 0, 0, 1, 4, "DD"), ""), None: ((0, 0, 0, 0, 0, 0, "KK"), "user:A.\nassistant:B."),
    }
    assert {k: (tuple(r)[1:8], r.repaired_sha256) for k, r in report.items()} == {k: (row, hashlib.sha256(t.encode()).hexdigest()) for k, (row, t) in expected.items()}
    rows = turn_repair.repaired_turns(table, turn_repair.judge(table)).where("conv_id = 1").orderBy("turn").collect()
    assert [(r.turn, r.role, r.text) for r in rows] == [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi!")]


def test_inserted_and_reroled_turns(spark):
    turns = [(7, k, "user", f"{'x' * 1000} {k}.") for k in range(2001)]
    table = _table(spark, turns)
    judged = turn_repair.judge(table)
    row = judged.first()
    assert row.cost == 1002 and row.audit == "D" + "KR" * 1000
    repaired = turn_repair.repaired_turns(table, judged).orderBy("turn").collect()
    assert [r.role for r in repaired] == ["user", "assistant"] * 1000 and repaired[0].text == turns[1][3]
    assert turn_repair.repair_report(table.limit(0)).count() == 0
