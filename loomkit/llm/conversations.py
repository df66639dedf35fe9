"""Repair of damaged conversations with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn, as :data:`GRAMMAR` says.  An LR parser reads the turns, but where a
plain one would fail, this one also tries edits: delete a turn, give it another role,
or insert an empty one.  All attempts share one graph-structured stack.  Where two
have the same state on top, every continuation suits both, so only the one with the
smaller (cost, audit) stays; the audit names an attempt's edits in order.  At most
one attempt per parser state is ever open, however long the conversation.

The repair is planned on narrow rows, without the texts, and then applied: a
conversation's plan is sorted before its turns, and both stream through a task in
order.  As one audit and one order span a whole conversation, one task reads it; it
holds the plan, a character or so per turn, and never the texts.

Defined results: turns come in order of ``turn``, nulls first, then ``role`` and text;
a null role or text counts as one space.  Equal rows are copies, of which the later ones are
duplicates.  A turn with an empty role is never kept as it is.  Rows without a ``conv_id`` belong to no conversation and are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import shared_work_dir

USER, ASSISTANT = "user", "assistant"

# A sound conversation in initials of roles; its parts have longer names.
GRAMMAR = [
    ("whole", ()),
    ("whole", ("pairs",)),
    ("whole", ("s", "pairs")),
    ("pairs", ("u", "a")),
    ("pairs", ("pairs", "u", "a")),
]

# What edits cost, and what a turn that stays cut short adds.
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5

# Two insertions lead from any state of the parser to one as good as any other, so an
# attempt that costs more than that above the cheapest can never win.
MOST_BEHIND = 2 * INSERT

SPACE = " \t\n\v\f\r"

PLAN = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


class Parser:
    """States and moves of an LR(0) parser for a grammar.  A state is the set of rules
    that may be under way, each with the number of its symbols read."""

    def __init__(self, grammar: list[tuple[str, tuple[str, ...]]]):
        self.grammar = grammar
        self.start = self._closed({(i, 0) for i, (name, _) in enumerate(grammar) if name == grammar[0][0]})

    def _closed(self, items: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        while more := {
            (i, 0)
            for rule, read in items
            for i, (name, _) in enumerate(self.grammar)
            if self.grammar[rule][1][read : read + 1] == (name,)
        } - items:
            items = items | more
        return frozenset(items)

    @lru_cache(maxsize=None)
    def _after(self, state: frozenset, symbol: str) -> frozenset | None:
        moved = {(rule, read + 1) for rule, read in state if self.grammar[rule][1][read : read + 1] == (symbol,)}
        return self._closed(moved) if moved else None

    def read(self, stack: tuple, symbol: str) -> tuple | None:
        """The stack, as (state, rest below), after one more symbol and all reductions
        due; None where the grammar has no such symbol here."""
        state = self._after(stack[0], symbol)
        if state is None:
            return None
        stack = (state, stack)
        for rule, read in state:
            name, symbols = self.grammar[rule]
            if read == len(symbols) and len(state) == 1 and name != self.grammar[0][0]:
                for _ in symbols:
                    stack = stack[1]
                return self.read(stack, name)
        return stack

    def accepts(self, stack: tuple) -> bool:
        """Whether the conversation may end here."""
        whole = self.grammar[0][0]
        return any(self.grammar[rule][0] == whole and read == len(self.grammar[rule][1]) for rule, read in stack[0])


@lru_cache(maxsize=1)
def role_parser() -> Parser:
    return Parser(GRAMMAR)


def _with_insertions(stack: tuple) -> Iterator[tuple[tuple, int, str]]:
    """The stack after no, one or two inserted turns, with their cost and letters."""
    parser, found = role_parser(), [stack]
    for n in range(3):
        yield from ((s, n * INSERT, "I" * n) for s in found)
        found = [after for s in found for role in "ua" if (after := parser.read(s, role))]


@lru_cache(maxsize=100_000)
def advance(tops: tuple, role: str, fault: str) -> tuple[tuple, tuple, int]:
    """One more turn with a role's initial and a fault.

    ``tops`` are the open attempts as (stack, cost above the cheapest), by ascending
    audit.  Returns the new ones, for each of them the attempt that it continues and
    the letters it adds, and what the cheapest has added.  Letters of different
    attempts end in the edit of the same turn, so no audit begins with another and
    their order stays whatever follows."""
    parser, merged = role_parser(), {}
    extra = TRUNCATED if fault == "truncated" else 0
    for place, (top, before) in enumerate(tops):
        for stack, cost, letters in _with_insertions(top):
            moves = [(stack, DELETE, "D")]
            if fault not in ("blank", "duplicate"):
                moves.append((parser.read(stack, role), extra, "K"))
                moves += [(parser.read(stack, new), extra + REROLE, "R") for new in "ua"]
            for after, price, letter in moves:
                if after:
                    attempt = (before + cost + price, place, letters + letter, after)
                    held = merged.get(after[0])
                    if held is None or attempt[:3] < held[:3]:
                        merged[after[0]] = attempt
    least = min(cost for cost, *_ in merged.values())
    kept = sorted((a for a in merged.values() if a[0] <= least + MOST_BEHIND), key=lambda a: a[1:3])
    return tuple((stack, cost - least) for cost, _, _, stack in kept), tuple(a[1:3] for a in kept), least


class Repair:
    """The cheapest edits for one conversation, whose turns are read in order."""

    def __init__(self) -> None:
        self.tops, self.cost, self.moves = (((role_parser().start, None), 0),), 0, []

    def read(self, role: str, fault: str) -> None:
        self.tops, moves, added = advance(self.tops, role, fault)
        self.cost += added
        self.moves.append(moves)

    def finish(self) -> tuple[int, str]:
        """Least cost, and the least audit of that cost."""
        cost, place, last = min(
            (before + cost, place, letters)
            for place, (top, before) in enumerate(self.tops)
            for stack, cost, letters in _with_insertions(top)
            if role_parser().accepts(stack)
        )
        audit = [last]
        for moves in reversed(self.moves):
            place, letters = moves[place]
            audit.append(letters)
        return self.cost + cost, "".join(reversed(audit))


def _turns(turns: DataFrame) -> DataFrame:
    """Turns with nulls as spaces, and with the columns that order them."""
    plain = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return plain.withColumn("_text", F.sha2("text", 256))


ORDER = ["conv_id", "turn", "role", "_text"]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``(conv_id, turn, role, text)``.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal``
    neighbours whose roles do not follow each other.  A turn counts once, as ``blank``,
    a ``duplicate`` of an earlier one, or ``truncated`` before its last sentence ends.
    ``audit`` has one letter per edit: Keep, Rerole, Delete, Insert."""
    visible = F.rtrim("text", F.lit(SPACE))
    narrow = _turns(turns).select(
        *ORDER, (visible == "").alias("blank"), (~F.substring(visible, -1, 1).isin(".", "!", "?")).alias("cut"), F.substring("role", 1, 1).alias("initial")
    )
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "_text").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), "blank").when(F.col("earlier"), "duplicate").when(F.col("cut"), "truncated")
    # The window needs no shuffle of its own: its rows already lie together.
    faulty = narrow.repartition("conv_id").withColumn("earlier", earlier)
    ordered = faulty.select(*ORDER, "initial", F.coalesce(fault, F.lit("")).alias("fault"), "earlier")
    # Of equal rows, the first comes before its duplicates.
    ordered = ordered.sortWithinPartitions(*ORDER, "earlier")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(p.split()[0], pa.string() if p.endswith("string") else pa.int64()) for p in PLAN.split(", ")])
        current, repair, done = None, None, []

        def finish() -> None:
            span = last - first + 1 - distinct if first is not None else 0
            counts = [faults[name] for name in ("blank", "duplicate", "truncated")]
            done.append((current[0], span, *counts, illegal, *repair.finish()))

        for batch in batches:
            for conv, turn, role, fault in zip(*[batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "fault")]):
                if current != (conv,):
                    if current:
                        finish()
                    current, repair, faults = (conv,), Repair(), dict.fromkeys(["", "blank", "duplicate", "truncated"], 0)
                    first, last, distinct, illegal, before = None, None, 0, 0, None
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                illegal += before is not None and before + role not in ("su", "ua", "au")
                faults[fault] += 1
                before = role
                repair.read(role, fault)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
            done.clear()
        if current:
            finish()
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)

    return ordered.select("conv_id", "turn", "initial", "fault").mapInArrow(run, PLAN)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations as ``(conv_id, position, role, text)``, all turns of one
    in order in one partition."""
    rows = _turns(turns).select(F.lit(1).alias("_kind"), *ORDER, "text")
    heads = plans.select(
        F.lit(0).alias("_kind"), "conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit("").alias("_text"), F.col("audit").alias("text")
    )
    ordered = heads.unionByName(rows.withColumn("turn", F.col("turn").cast("bigint"))).repartition("conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, position, before = "", 0, 0, ""
        for batch in batches:
            found = []

            def put(role: str, text: str) -> None:
                nonlocal position, before
                found.append({"conv_id": conv, "position": position, "role": role, "text": text})
                position, before = position + 1, role[:1]

            for kind, conv, role, text in zip(*[batch[c].to_pylist() for c in ("_kind", "conv_id", "role", "text")]):
                if not kind:
                    audit, at, position, before = text, 0, 0, ""
                else:
                    letter, at = audit[at], at + 1
                    if letter == "K":
                        put(role, text)
                    elif letter == "R":
                        put(ASSISTANT if before == "u" else USER, text)
                while audit[at : at + 1] == "I":
                    put(ASSISTANT if before == "u" else USER, "")
                    at += 1
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    ordered = ordered.sortWithinPartitions("conv_id", "_kind", *ORDER[1:]).select("_kind", "conv_id", "role", "text")
    return ordered.mapInArrow(run, "conv_id bigint, position bigint, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation in the result of :func:`apply_repairs`, written as
    ``role:text`` lines, as ``(conv_id, sha256)``; one without turns has no row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*[batch[c].to_pylist() for c in ("conv_id", "role", "text")]):
                if current != (conv,):
                    if current:
                        done.append((current[0], digest.hexdigest()))
                    current, digest = (conv,), hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _digests(done)
        if current:
            yield _digests([(current[0], digest.hexdigest())])

    return repaired.mapInArrow(run, "conv_id bigint, sha256 string")


def _digests(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    conv, digest = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(digest, pa.string())], ["conv_id", "sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and the digest of the repaired text for every ``conv_id`` in
    ``conversations``; those without turns count as empty ones."""
    shared_work_dir(turns.sparkSession)
    plans = plan_repairs(turns).checkpoint()
    digests = conversation_digests(apply_repairs(turns, plans))
    counts = [c for c, kind in plans.dtypes if kind == "bigint" and c != "conv_id"]
    found = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(plans, "conv_id", "left").join(digests, "conv_id", "left")
    empty = F.lit(hashlib.sha256().hexdigest())
    return found.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", empty).alias("repaired_sha256"),
    )
