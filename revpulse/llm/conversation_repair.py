"""Cheapest repair of broken conversations, by a parallel Viterbi search (Maleki et al., 2014).

A whole conversation is an optional system turn followed by pairs of a user and an assistant turn, or
nothing at all. A turn may be kept (K, costs 0), given the role that fits (R, 3) or deleted (D, 4), and
an empty turn with the role that fits may be inserted anywhere (I, 3). Blank and repeated turns have to
go; a turn that breaks off costs 3 more unless it is deleted. Of the cheapest repairs, that with the
alphabetically least sequence of letters is taken.

Long conversations are cut into chunks by turn number, so that many tasks share one. Each chunk works
out backwards what finishing the conversation costs from every state, starting from a guess of the costs
at its end. Where the next chunk finds other costs than guessed, it is run again, only until its old and
new costs differ by a constant; from there on, all decisions are the same. Once no guess changes, the
repairs are read off from front to back.

Rows without a conversation id are left out. NULL roles and texts are empty, NULL turn numbers come
first, and turns of one number are ordered by a digest of their content. A chunk's rows must fit in memory
as one letter and one digest each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir
from .common import arrow_type

CHUNK = 256
REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
WHITE = " \t\n\x0b\x0c\r"

# What may follow: states are 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
_NEXT_ROLE = ("user", "user", "assistant", "user")
_NEXT = (2, 2, 3, 2)
_KEEP = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
# Costs of finishing after the last turn: an assistant's answer or a whole pair may be missing.
_END = (0, 2 * INSERT, INSERT, 0)
_LEGAL_PAIRS = ("su", "ua", "au")

_KEY = {"conv_id": "bigint", "chunk": "bigint"}
_ENCODED = _KEY | {
    "turns": "string", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint",
    "first_initial": "string", "last_initial": "string", "first_turn": "bigint", "last_turn": "bigint", "distinct_turns": "bigint",
}
_SOLVED = _KEY | {"turns": "string", "tail": "array<bigint>", "head": "array<bigint>", "cost": "bigint"}
_TRACED = _KEY | {"audit": "string", "state": "bigint", "cost": "bigint"}
_REPAIRED = _KEY | {"place": "bigint", "role": "string", "text": "string"}


def _placed(turns: DataFrame, chunk: int) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.coalesce(F.floor(F.col("turn") / chunk), F.lit(-(2**63))).cast("bigint").alias("chunk"),
        F.col("turn").cast("bigint").alias("turn"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("content"),
        role.alias("role"), text.alias("text"),
    )


def plan_repairs(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """How to repair ``turns`` (``conv_id, turn, role, text``), one row for each chunk of a conversation.

    ``audit`` holds the letters of the chunk's repairs and ``state`` where they start from. The other
    columns are sums that ``repair_report`` puts together. The result is stored, so using it twice is cheap.
    """
    checkpoint_dir(turns.sparkSession)
    bare = F.rtrim("text", F.lit(WHITE))
    fault = F.when(bare == "", "b").when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "t").otherwise("")
    rows = _placed(turns, chunk).select("conv_id", "chunk", "turn", "content", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    # Contents that several chunks of a conversation hold are repeats in all but the first of them.
    spread = (
        rows.groupBy("conv_id", "content").agg(F.min("chunk").alias("first_chunk"), F.max("chunk").alias("last_chunk"))
        .where("first_chunk < last_chunk").drop("last_chunk")
    )
    repeat = F.coalesce(F.col("chunk") > F.col("first_chunk"), F.lit(False))
    turn = F.struct("turn", "content", "initial", "fault", repeat.alias("repeat"))
    chunks = rows.join(spread, ["conv_id", "content"], "left").groupBy("conv_id", "chunk").agg(
        F.array_sort(F.collect_list(turn)).alias("rows")
    )
    found = chunks.mapInArrow(_encode, _struct(_ENCODED)).checkpoint()
    solved = _solve(found.select("conv_id", "chunk", "turns"))
    audits = solved.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(_trace, _struct(_TRACED))
    return found.drop("turns").join(audits, ["conv_id", "chunk"]).checkpoint()


def repair_report(plan: DataFrame) -> DataFrame:
    """One row per conversation of ``plan_repairs``: its faults, the cost of its repair and all its letters.

    ``gaps`` counts the missing turn numbers between the first and the last. A turn counts as ``blank``,
    ``duplicate`` (of an earlier turn) or ``truncated``, whichever comes first. ``illegal`` counts
    neighbours whose roles may not follow each other.
    """
    across = F.concat(F.lag("last_initial").over(Window.partitionBy("conv_id").orderBy("chunk")), "first_initial")
    whole = plan.withColumn("across", F.coalesce(~across.isin(*_LEGAL_PAIRS), F.lit(False)).cast("bigint"))
    letters = F.array_sort(F.collect_list(F.struct("chunk", "audit")))
    return whole.groupBy("conv_id").agg(
        F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("distinct_turns"), F.lit(0)).alias("gaps"),
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")),
        F.sum(F.col("illegal") + F.col("across")).alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(letters["audit"], "").alias("audit"),
    )


def repair_turns(turns: DataFrame, plan: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The repaired conversations: ``conv_id, chunk, place, role, text``, in the order of the first three.

    ``chunk`` must be that of the plan. Conversations of which nothing is left have no rows.
    """
    rows = _placed(turns, chunk).select("*", F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("state"))
    plans = plan.select("conv_id", "chunk", F.col("audit").alias("text"), "state", F.lit(0).alias("kind"))
    both = rows.unionByName(plans, allowMissingColumns=True)
    return (
        both.repartition("conv_id", "chunk").sortWithinPartitions("conv_id", "chunk", "kind", F.col("turn").asc_nulls_first(), "content")
        .select("conv_id", "chunk", "kind", "state", "role", "text").mapInArrow(_apply, _struct(_REPAIRED))
    )


def _struct(fields: dict[str, str]) -> T.StructType:
    kinds = {"bigint": T.LongType(), "string": T.StringType(), "array<bigint>": T.ArrayType(T.LongType())}
    return T.StructType([T.StructField(name, kinds[kind]) for name, kind in fields.items()])


def _batches(rows: Iterator[tuple], fields: dict[str, str], most: int = 2000) -> Iterator[pa.RecordBatch]:
    kinds = [arrow_type(f.dataType) for f in _struct(fields)]
    for some in batched(rows, most):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds)], list(fields))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One letter for each turn: that of its role, upper-case if it breaks off, or x if it has to go."""

    def encode(conv_id: int, chunk: int, rows: list[dict]) -> tuple:
        seen, letters, faults = set(), [], {"b": 0, "d": 0, "t": 0, "": 0}
        for row in rows:
            fault = row["fault"]
            if fault != "b" and (row["repeat"] or row["content"] in seen):
                fault = "d"
            seen.add(row["content"])
            faults[fault] += 1
            role = row["initial"] if row["initial"] in _KEEP else "o"
            letters.append("x" if fault in ("b", "d") else role.upper() if fault else role)
        initials = [row["initial"] for row in rows]
        illegal = sum(a + b not in _LEGAL_PAIRS for a, b in pairwise(initials))
        numbers = {row["turn"] for row in rows} - {None}
        return (
            conv_id, chunk, "".join(letters), faults["b"], faults["d"], faults["t"], illegal, initials[0], initials[-1],
            min(numbers, default=None), max(numbers, default=None), len(numbers),
        )

    yield from _batches((encode(*row) for row in _rows(batches)), _ENCODED)


@lru_cache(maxsize=None)
def _before(letter: str, after: tuple) -> tuple[tuple, int]:
    """What finishing costs from each state before a turn, given the costs after it.

    The smallest cost is taken out and returned beside the rest. Few such vectors exist, so all are kept.
    """
    more = BROKEN_OFF * letter.isupper()
    kept = _KEEP.get(letter.lower(), (None,) * 4)
    costs = []
    for state in range(4):
        ways = [DELETE + after[state]]
        if letter != "x":
            ways.append(REROLE + more + after[_NEXT[state]])
        if kept[state] is not None:
            ways.append(more + after[kept[state]])
        costs.append(min(ways))
    for _ in range(3):
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    least = min(costs)
    return tuple(c - least for c in costs), least


def _solve(chunks: DataFrame) -> DataFrame:
    """The true costs at both ends of each chunk, up to a constant, and what the chunk adds to them."""
    guess = F.array(*(F.lit(c).cast("bigint") for c in _END))
    none = F.lit(None).cast("array<bigint>")
    solved = chunks.select("*", none.alias("tail"), none.alias("head"), F.lit(0).cast("bigint").alias("cost"), guess.alias("next_head"))
    while True:
        solved = solved.mapInArrow(_run_backwards, _struct(_SOLVED)).checkpoint()
        next_head = F.lead("head").over(Window.partitionBy("conv_id").orderBy("chunk"))
        solved = solved.withColumn("next_head", F.coalesce(next_head, guess))
        if solved.where("next_head != tail").isEmpty():
            return solved.drop("next_head")


def _run_backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run each chunk whose costs at the end have changed, until they change nothing more."""

    def run(conv_id: int, chunk: int, turns: str, tail: list | None, head: list | None, cost: int, end: list) -> tuple:
        if tail == end:
            return conv_id, chunk, turns, tail, head, cost
        new, old = tuple(end), tail and tuple(tail)
        new_cost = old_cost = 0
        for letter in reversed(turns):
            if new == old:  # equal up to the constant that the costs hold
                return conv_id, chunk, turns, end, head, cost + new_cost - old_cost
            new, more = _before(letter, new)
            new_cost += more
            if old:
                old, more = _before(letter, old)
                old_cost += more
        return conv_id, chunk, turns, end, list(new), new_cost

    yield from _batches((run(*row) for row in _rows(batches)), _SOLVED)


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The alphabetically least of the cheapest repairs of each chunk, in the order of the chunks."""

    def trace() -> Iterator[tuple]:
        state, conversation = 0, None
        for row, following in pairwise(chain(_rows(batches), [None])):
            conv_id, chunk, turns, tail = row[:4]
            state = state if conv_id == conversation else 0
            conversation, start = conv_id, state
            after = [(tuple(tail), 0)]
            for letter in reversed(turns):
                after.append(_before(letter, after[-1][0]))
            after.reverse()
            audit, cost = [], 0
            for place, letter in enumerate(turns):
                (costs, taken), then = after[place], after[place + 1][0]
                more = BROKEN_OFF * letter.isupper()
                while costs[state] + taken != DELETE + then[state] and costs[state] == INSERT + costs[_NEXT[state]]:
                    audit.append("I")
                    cost, state = cost + INSERT, _NEXT[state]
                kept = _KEEP.get(letter.lower(), (None,) * 4)[state]
                if costs[state] + taken == DELETE + then[state]:
                    audit.append("D")
                    cost += DELETE
                elif kept is not None and costs[state] + taken == more + then[kept]:
                    audit.append("K")
                    cost, state = cost + more, kept
                else:
                    audit.append("R")
                    cost, state = cost + REROLE + more, _NEXT[state]
            if following is None or following[0] != conv_id:
                while _END[state]:
                    audit.append("I")
                    cost, state = cost + INSERT, _NEXT[state]
            yield conv_id, chunk, "".join(audit), start, cost

    yield from _batches(trace(), _TRACED)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's plan comes first and then its turns; the plan's letters are carried out on them."""

    def apply() -> Iterator[tuple]:
        letters, state, place = iter(""), 0, 0
        key = None
        for row, following in pairwise(chain(_rows(batches), [None])):
            conv_id, chunk, kind, start, role, text = row
            if not kind:
                letters, state, place, key = iter(text), start, 0, (conv_id, chunk)
            for letter in letters if kind else ():
                if letter == "D":
                    break
                if letter == "K":
                    yield *key, place, role, text
                    state, place = _KEEP[role[0]][state], place + 1
                    break
                yield *key, place, _NEXT_ROLE[state], "" if letter == "I" else text
                state, place = _NEXT[state], place + 1
                if letter == "R":
                    break
            if following is None or following[:2] != key:
                for _ in letters:  # only insertions are left after the last turn
                    yield *key, place, _NEXT_ROLE[state], ""
                    state, place = _NEXT[state], place + 1

    yield from _batches(apply(), _REPAIRED)
