"""Repair conversations whose turns are lost, doubled, cut off or given to the wrong role, at the least cost.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn. A generalised LR parser reads each conversation's turns against that
grammar and tries all repairs side by side: keep a turn, give it another role, delete it, or
insert an empty one. Its stacks share their lower parts, and of those with the same state on
top only the cheapest goes on, so a conversation takes time in proportion to its length.

Faults are found and turns are put in order by Spark. The parser sees one byte for each
turn, and texts pass by once more, one batch at a time, when the repairs are applied. A very
long conversation thus needs memory for its repairs only, not for its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from immostat.llm.text import stored

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\v\f\r"

# Parser states: nothing read, a system turn, a question after either, pairs, a question after pairs; and complete pairs to be reduced.
START, SYSTEM, ASKED, PAIRS, ASKED_AGAIN, PAIR, ONE_MORE = range(7)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): PAIR, (PAIRS, "u"): ASKED_AGAIN, (ASKED_AGAIN, "a"): ONE_MORE}
#: How many symbols a complete pair takes from the stack; "pairs" then follow whatever is below.
REDUCE = {PAIR: 2, ONE_MORE: 3}
ACCEPTED = (START, PAIRS)

INITIALS = "sua?"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


def _shift(stack: tuple, initial: str) -> tuple | None:
    """The stack after a turn of that role, or None where the grammar has no place for it. Stacks are nested (state, rest)."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack[1]
        stack = (PAIRS, stack)
    return stack


def _offer(found: dict, cost: int, source: int, edits: str, stack: tuple | None) -> bool:
    """Merge equal stack tops: keep the offer if it is cheaper than what its top has, or as cheap and first by its audit."""
    if stack is None or (stack[0] in found and found[stack[0]][:3] <= (cost, source, edits)):
        return False
    found[stack[0]] = (cost, source, edits, stack)
    return True


def _with_inserts(front: tuple) -> dict:
    """Everything that inserted turns lead to from the stacks of a front."""
    found: dict = {}
    waiting = [(cost, source, "", stack) for source, (stack, cost) in enumerate(front)]
    while waiting:
        cost, source, edits, stack = waiting.pop()
        if _offer(found, cost, source, edits, stack):
            waiting += [(cost + INSERT_COST, source, edits + "I", onward) for onward in (_shift(stack, i) for i in ROLES) if onward]
    return found


@lru_cache(maxsize=None)
def _step(front: tuple, turn: int) -> tuple[tuple, int, tuple]:
    """Read one turn: the next front, the cost that all of it has in common, and how each stack came about.

    A front is a tuple of (stack, extra cost) in the order of their audits. Audits of one
    front never begin with each other, so the order of longer ones follows from it. Few
    different fronts exist, so most steps are a look into the cache.
    """
    initial, fault = INITIALS[turn // 4], turn % 4
    extra, found = TRUNCATED_COST if fault == TRUNCATED else 0, {}
    for cost, source, edits, stack in _with_inserts(front).values():
        _offer(found, cost + DELETE_COST, source, edits + "D", stack)
        if fault not in (BLANK, DUPLICATE):
            _offer(found, cost + extra, source, edits + "K", _shift(stack, initial))
            for role in ROLES:
                _offer(found, cost + extra + REROLE_COST, source, edits + "R", _shift(stack, role))
    ordered = sorted(found.values(), key=lambda offer: offer[1:3])
    least = min(offer[0] for offer in ordered)
    return tuple((stack, cost - least) for cost, _, _, stack in ordered), least, tuple((source, edits) for _, source, edits, _ in ordered)


def cheapest_repair(turns: bytes) -> tuple[int, str]:
    """Cost and audit (the initials of all edits in order) of the cheapest repair, the first in ASCII order of equal ones.

    Each turn is a byte: four times its role's place in ``INITIALS``, and its fault.
    """
    front, total, history = (((START, None), 0),), 0, []
    for turn in turns:
        front, least, moves = _step(front, turn)
        total += least
        history.append(moves)
    cost, source, edits, _ = min(offer for state, offer in _with_inserts(front).items() if state in ACCEPTED)
    parts = [edits]
    for moves in reversed(history):
        source, edits = moves[source]
        parts.append(edits)
    return total + cost, "".join(reversed(parts))


@lru_cache(maxsize=1 << 16)
def _judged(turns: bytes) -> tuple:
    """Turns that are blank, duplicate and truncated, adjacent roles that can't follow each other, cost and audit."""
    faults = [sum(turns.count(4 * role + fault) for role in range(len(INITIALS))) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    initials = np.frombuffer(turns, np.uint8) // 4
    s, u, a = range(3)
    legal = np.isin(initials[:-1] * 4 + initials[1:], [4 * s + u, 4 * u + a, 4 * a + u])
    return *faults, int((~legal).sum()), *cheapest_repair(turns)


class _Held:
    """What is known of the conversation that is being read."""

    def __init__(self, key):
        self.key, self.turns, self.first, self.last, self.distinct = key, bytearray(), None, None, 0

    def add(self, turns: bytes, numbers: np.ndarray) -> None:
        self.turns += turns
        if len(numbers):
            self.distinct += int((np.diff(numbers) != 0).sum()) + (self.last != numbers[0])
            self.first, self.last = numbers[0] if self.first is None else self.first, numbers[-1]

    def row(self) -> tuple:
        gaps = 0 if self.first is None else int(self.last) - int(self.first) + 1 - self.distinct
        judged = _judged(bytes(self.turns)) if len(self.turns) <= 64 else _judged.__wrapped__(bytes(self.turns))
        return self.key, gaps, *judged


def _packed(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _in_order(text: Column) -> list[Column]:
    """Order of a conversation's turns; those with the same number go by role, then by text."""
    return [F.asc_nulls_first("turn"), F.asc("role"), F.substr(text, F.lit(1), F.lit(32)), F.md5(text)]


def _read(conversations: DataFrame) -> DataFrame:
    blank = lambda column: F.coalesce(column, F.lit(" "))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), blank("role").alias("role"), blank("text").alias("text"))


def judge(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    ``gaps`` counts missing numbers between the first and the last turn. A turn's first fault
    counts: it is ``blank``, a ``duplicate`` of an earlier one in role and text, or ``truncated``,
    which is to say that its last character is none of ``.!?``. ``illegal`` counts neighbours
    whose roles can't follow each other. ``cost`` and ``audit`` are those of the cheapest repair, with
    one letter for each edit: Keep, Rerole, Delete, Insert. Blank and duplicate turns must
    go, and a truncated one costs extra if it stays. NULL roles and texts count as a space,
    NULL turn numbers come first, and turns without a conv_id make one conversation.
    """
    text = F.col("text")
    body = F.btrim(text, F.lit(SPACE))
    same = Window.partitionBy("conv_id", "role", "text_digest").orderBy(F.asc_nulls_first("turn"))
    slim = _read(conversations).select(
        "conv_id", "turn", "role", F.substr(text, F.lit(1), F.lit(32)).alias("beginning"), F.md5(text).alias("text_digest"),
        (body == "").alias("blank"), F.right(body, F.lit(1)).isin(".", "!", "?").alias("ended"),
    ).withColumn("copy", F.row_number().over(same))
    fault = F.when(F.col("blank"), BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(SOUND)
    place = F.instr(F.lit(INITIALS[:3]), F.left("role", F.lit(1)))
    known = (F.col("role") != "") & (place > 0)
    slim = slim.withColumn("code", (F.when(known, place - 1).otherwise(3) * 4 + fault).cast("byte"))
    ordered = slim.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "beginning", "text_digest", "copy").select("conv_id", "turn", "code")

    schema = T.StructType([
        slim.schema["conv_id"], *(T.StructField(name, T.LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), T.StructField("audit", T.StringType()),
    ])

    arrow = to_arrow_schema(schema)

    def judge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        for batch in batches:
            start, done = 0, []
            turns, codes = batch.column("turn"), batch.column("code").to_numpy().tobytes()
            valid, numbers = turns.is_valid().to_numpy(zero_copy_only=False), turns.fill_null(0).to_numpy()
            for key, own in groupby(batch.column("conv_id").to_pylist()):
                end = start + sum(1 for _ in own)
                if held is None or held.key != key:
                    done += [held.row()] if held else []
                    held = _Held(key)
                held.add(codes[start:end], numbers[start:end][valid[start:end]])
                start = end
            if done:
                yield _packed(done, arrow)
        if held:
            yield _packed([held.row()], arrow)

    return ordered.mapInArrow(judge_batches, schema)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Apply audits to the turns behind them: (conv_id, None, None) where a conversation begins, then (conv_id, role, text) for each turn."""
    audit, at, key, last = "", 0, None, ""

    def inserted() -> Iterator[tuple]:
        nonlocal at, last
        while audit[at : at + 1] == "I":
            at, last = at + 1, "a" if last == "u" else "u"
            yield key, ROLES[last], ""

    for batch in batches:
        for conv_id, judged, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "audit", "role", "text"))):
            if judged is not None:
                yield from inserted()
                audit, at, key, last = judged, 0, conv_id, ""
                yield key, None, None
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit != "D":
                role = ROLES["a" if last == "u" else "u"] if edit == "R" else role
                last = role[:1]
                yield key, role, text
    yield from inserted()


def _with_audits(conversations: DataFrame, judged: DataFrame) -> DataFrame:
    """All turns in order, each conversation's audit before them."""
    turns = _read(conversations).withColumn("audit", F.lit(None).cast("string"))
    audits = judged.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "audit")
    order = ["conv_id", F.col("audit").isNull(), *_in_order(F.col("text"))]
    return turns.union(audits).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text")


def repaired_turns(conversations: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) that ``judge``'s repairs leave, numbered anew from 0."""
    schema = T.StructType([conversations.schema["conv_id"], T.StructField("turn", T.LongType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])

    arrow = to_arrow_schema(schema)

    def turn_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, number = [], 0, 0
        for key, role, text in _repaired(batches):
            if role is None:
                number = 0
                continue
            rows.append((key, number, role, text))
            number, size = number + 1, size + len(text)
            if len(rows) >= 10_000 or size > 1 << 20:
                yield _packed(rows, arrow)
                rows, size = [], 0
        if rows:
            yield _packed(rows, arrow)

    return _with_audits(conversations, judged).mapInArrow(turn_batches, schema)


def repaired_digests(conversations: DataFrame, judged: DataFrame) -> DataFrame:
    """Rows (conv_id, repaired_sha256): a digest of each repaired conversation's lines ``role:text``, to tell changed ones.

    Turns pass through the digest one after another, so no conversation is held whole.
    """
    schema = T.StructType([conversations.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])

    arrow = to_arrow_schema(schema)

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, separator, done, current = hashlib.sha256(), b"", [], None
        for key, role, text in _repaired(batches):
            if role is None:
                done += [(*current, digest.hexdigest())] if current else []
                if len(done) >= 10_000:
                    yield _packed(done, arrow)
                    done = []
                digest, separator, current = hashlib.sha256(), b"", (key,)
            else:
                digest.update(separator + f"{role}:{text}".encode())
                separator = b"\n"
        if current:
            yield _packed([*done, (*current, digest.hexdigest())], arrow)

    return _with_audits(conversations, judged).mapInArrow(digest_batches, schema)


def repair_report(conversations: DataFrame) -> DataFrame:
    """``judge``'s row for every conversation, with the digest of what its repair leaves."""
    judged = stored(conversations.sparkSession, judge(conversations), "repairs")
    digests = repaired_digests(conversations, judged).withColumnRenamed("conv_id", "of")
    return judged.join(digests, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
