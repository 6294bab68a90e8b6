"""Repair conversations whose turns are missing, repeated, blank, cut off or out of order.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Each turn is kept, given another role, or deleted, and empty turns may be
inserted; the cheapest edits win. What they cost depends only on a conversation's signature,
one symbol a turn for its role and fault. So the signatures of all conversations go into one
automaton that shares their endings: read from the end, each node stands for one ending, and
its cost and best edits are found once for each state of the grammar, however many
conversations end that way.

Turns are ordered by ``turn``, nulls first, then by role and a digest of role and text. A null
role or text counts as empty. Repeated rows are separate turns, all but the first of them
duplicates. A null ``conv_id`` is a conversation like any other. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.session import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 3, 4, 3, 3
MUST_GO = "x"  # symbol of a blank or repeated turn

# The grammar: from each state, which role initials may follow and where they lead.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
# The role that an inserted or changed turn gets in each state.
NEW_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
NEVER = float("inf")

SPACE = " \t\n\x0b\x0c\r"


class Ending:
    """A node of the automaton: the cheapest edits of one ending from each grammar state.

    ``best`` holds ``(cost, edit, next node, next state)``. Edits that start with different
    letters never tie further on, so the least letter decides between equal costs.
    """

    __slots__ = ("best",)

    def __init__(self, symbol: str | None = None, rest: "Ending | None" = None):
        options = [self._own(state, symbol, rest) for state in FOLLOWS]
        costs = [min((o[0] for o in own), default=NEVER) for own in options]
        for _ in FOLLOWS:  # inserted turns lead from state to state within the node
            costs = [min(c, INSERT_COST + costs[self._new(state)]) for state, c in enumerate(costs)]
        for state, own in enumerate(options):
            own.append((INSERT_COST + costs[self._new(state)], INSERT, self, self._new(state)))
        self.best = [min((o for o in own if o[0] == cost), key=lambda o: o[1]) for own, cost in zip(options, costs)]

    @staticmethod
    def _new(state: int) -> int:
        return FOLLOWS[state][NEW_ROLE[state][0]]

    @classmethod
    def _own(cls, state: int, symbol: str | None, rest: "Ending | None") -> list[tuple]:
        """What may be done with the first turn of the ending."""
        if rest is None:
            return [(0, "", None, state)] if state in COMPLETE else []
        found = [(DELETE_COST + rest.best[state][0], DELETE, rest, state)]
        if symbol != MUST_GO:
            cut = CUT_COST if symbol.isupper() else 0
            kept = FOLLOWS[state].get(symbol.lower())
            if kept is not None:
                found.append((cut + rest.best[kept][0], KEEP, rest, kept))
            found.append((cut + REROLE_COST + rest.best[cls._new(state)][0], REROLE, rest, cls._new(state)))
        return found

    def audit(self) -> tuple[int, str]:
        """The cost of a whole conversation and its edits in order."""
        edits, node, state = [], self, START
        while node is not None:
            _, edit, node, state = node.best[state]
            edits.append(edit)
        return self.best[START][0], "".join(edits)


class SharedEndings:
    """The part of the automaton that the last signature runs through.

    Where signatures come in the order of their reversed text, those that end alike follow
    each other. Each node is then made once, and no more than one path is kept.
    """

    def __init__(self):
        self._path, self._backwards = [Ending()], ""

    def cheapest_edits(self, signature: str) -> tuple[int, str]:
        backwards, shared = signature[::-1], 0
        for one, other in zip(backwards, self._backwards):
            if one != other:
                break
            shared += 1
        del self._path[shared + 1:]
        for symbol in backwards[shared:]:
            self._path.append(Ending(symbol, self._path[-1]))
        self._backwards = backwards
        return self._path[-1].audit()


def _plain(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _turns(turns: DataFrame) -> DataFrame:
    """The turns with a digest of role and text, which orders those of one number."""
    plain = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), _plain("role").alias("role"), _plain("text").alias("text"))
    return plain.withColumn("digest", F.md5(F.concat(F.length("role"), F.lit(" "), "role", "text").cast("binary")))


def _summaries(turns: DataFrame) -> DataFrame:
    """Per conversation: its counts and its signature. No text is shuffled."""
    end = F.rtrim("text", F.lit(SPACE))
    narrow = _turns(turns).select(
        "conv_id", "turn", "role", "digest", (end == "").alias("blank"), F.right(end, F.lit(1)).isin(".", "!", "?").alias("whole"))
    same = Window.partitionBy("conv_id", "digest").orderBy("turn")
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    fault = F.when(F.col("blank"), "b").when(F.col("copy") > 1, "d").when(~F.col("whole"), "t").otherwise("")
    marked = narrow.withColumn("copy", F.row_number().over(same)).select(
        "conv_id", "turn", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "digest", "copy",
                                    fault.alias("fault"), initial.alias("initial"), known.alias("known")).alias("row"))
    grouped = marked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("row")).alias("rows"), F.max("turn").alias("top"), F.min("turn").alias("low"),
        F.size(F.collect_set("turn")).alias("numbers"))
    count = lambda letter: F.size(F.filter("rows", lambda r: r["fault"] == letter)).cast("long")
    symbols = F.transform("rows", lambda r: F.when(r["fault"].isin("b", "d"), MUST_GO).when(r["fault"] == "t", F.upper(r["known"]))
                          .otherwise(r["known"]))
    n = F.size("rows")
    pairs = F.zip_with(F.slice("rows", F.lit(1), n - 1), F.slice("rows", F.lit(2), n - 1), lambda a, b: F.concat(a["initial"], b["initial"]))
    return grouped.select(
        "conv_id", F.coalesce(F.col("top") - F.col("low") + 1 - F.col("numbers"), F.lit(0)).cast("long").alias("gaps"),
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.array_join(symbols, "").alias("signature"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``).

    ``gaps`` are the numbers missing between its first and last turn. Each turn has one
    fault at most: ``blank`` (nothing but white space), ``duplicate`` (role and text seen
    before) or ``truncated`` (no full stop, question or exclamation mark at the end).
    ``illegal`` counts neighbours whose roles may not follow each other. ``cost`` is that of
    the cheapest repair and ``audit`` its edits: K keep, R other role, D delete, I insert.
    """
    found = materialize(_summaries(turns), "conversation-signatures")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SharedEndings()
        for batch in batches:
            signatures = batch.column("signature").to_pylist()
            costs, edits = zip(*map(path.cheapest_edits, signatures)) if signatures else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(signatures, pa.string()), pa.array(costs, pa.int64()), pa.array(edits, pa.string())], ["signature", "cost", "audit"])

    backwards = F.reverse("signature")
    distinct = found.select("signature").distinct()
    edits = distinct.repartitionByRange(backwards).sortWithinPartitions(backwards).mapInArrow(
        solve, "signature string, cost long, audit string")
    return found.join(edits, "signature").drop("signature")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that the edits of ``audits`` leave: ``conv_id, position, edit, turn, role, text``.

    Inserted turns have a null number and an empty text. All turns of a conversation follow
    each other, in order, in one partition. They stream past the edits, so a task holds one
    batch of turns and the edits of one conversation, however long that is.
    """
    nothing = lambda kind: F.lit(None).cast(kind)
    rows = _turns(turns).withColumn("audit", nothing("string"))
    heads = audits.select("conv_id", nothing("long").alias("turn"), nothing("string").alias("role"), nothing("string").alias("text"),
                          nothing("string").alias("digest"), "audit")
    order = ["conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "digest"]
    stream = heads.unionByName(rows).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", "audit")

    id_type = turns.schema["conv_id"].dataType
    names = ["conv_id", "position", "edit", "turn", "role", "text"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
        conv_id, edits, at, state, position, out = None, "", 0, START, 0, []

        def write(edit, turn, role, text):
            nonlocal state, position
            state, position = FOLLOWS[state][role[0]], position + 1
            out.append((conv_id, position, edit, turn, role, text))

        def insert():
            nonlocal at
            while edits[at:at + 1] == INSERT:
                at += 1
                write(INSERT, None, NEW_ROLE[state], "")

        def packed() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * len(names)
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            types[0] = batch.schema.field("conv_id").type
            for one, turn, role, text, audit in zip(*(c.to_pylist() for c in batch.columns)):
                insert()
                if audit is not None:
                    conv_id, edits, at, state, position = one, audit, 0, START, 0
                    continue
                edit, at = edits[at], at + 1
                if edit != DELETE:
                    write(edit, turn, role if edit == KEEP else NEW_ROLE[state], text)
            yield packed()
        insert()
        if out:
            yield packed()

    return stream.mapInArrow(apply, f"conv_id {id_type.simpleString()}, position long, edit string, turn long, role string, text string")
