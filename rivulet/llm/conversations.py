"""Repair of conversation structure at the least cost.

A well-formed conversation has an optional system turn and then user and assistant turns
in alternation. Each damaged one is mended by the cheapest edits that make it so: keep a
turn, give it another role, delete it, or insert an empty one.

What the edits cost depends only on each turn's role and fault, so a conversation is
first reduced to a signature of one letter per turn. Signatures are minimised from the
end: they are sorted by their reversed letters, equal endings share the nodes of one
automaton, and each node's cost-to-go and best next edit are worked out once for every
grammar state, whichever conversations end that way.

Turns reach a task sorted by conversation and are read as a stream, so a conversation
that holds a large part of all rows needs memory for its signature only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rivulet.llm.storage import written

#: White space at which ASCII text is split.
BLANK = " \t\n\x0b\f\r"

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: The grammar: from each state, the state that a role's initial leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The next state by a new or changed turn, which is always a user's or an assistant's.
FORCED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

#: Cost-to-go, next edit and the state after it, for each grammar state.
Node = list[tuple[int, str, int]]


def with_inserts(best: dict[int, tuple[int, str, int]]) -> Node:
    """Let every state insert turns before it goes on with its best edit so far."""
    found = dict(best)
    for _ in range(len(STEPS)):
        for state, to in FORCED.items():
            if to in found:
                option = (INSERT + found[to][0], "I", to)
                found[state] = min(found.get(state, option), option)
    return [found[state] for state in STEPS]


#: Nothing is left: a conversation may end empty or after an assistant's turn.
END: Node = with_inserts({START: (0, "", START), ASSISTANT: (0, "", ASSISTANT)})


def node(letter: str, rest: Node) -> Node:
    """The costs before a turn, from those after it.

    ``letter`` is the initial of the turn's role, upper-case if its text is truncated, or
    ``-`` if the turn must go. Equal costs take the edit whose initial comes first.
    """
    best = {}
    for state in STEPS:
        options = [(DELETE + rest[state][0], "D", state)]
        if letter != "-":
            penalty = TRUNCATED if letter.isupper() else 0
            to = FORCED[state]
            options.append((REROLE + penalty + rest[to][0], "R", to))
            if letter.lower() in STEPS[state]:
                to = STEPS[state][letter.lower()]
                options.append((penalty + rest[to][0], "K", to))
        best[state] = min(options)
    return with_inserts(best)


def cheapest_edits(signatures: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """(signature, cost, audit) of signatures that come sorted by their reversed letters.

    The audit holds the edits' initials in order. Only the nodes of the latest signature
    are held; the next one keeps those of the ending that both share.
    """
    path, letters = [END], ""
    for signature in signatures:
        ending = signature[::-1]
        shared = 0
        while shared < min(len(ending), len(letters)) and ending[shared] == letters[shared]:
            shared += 1
        del path[shared + 1 :]
        for letter in ending[shared:]:
            path.append(node(letter, path[-1]))
        letters = ending
        audit, state, left = [], START, len(ending)
        while path[left][state][1]:
            _, edit, state_after = path[left][state]
            audit.append(edit)
            state = state_after
            left -= edit != "I"
        yield signature, path[-1][START][0], "".join(audit)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 512) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def _streamed(df: DataFrame, function, schema: StructType) -> DataFrame:
    """``df`` through a function from an iterator of row tuples to another."""
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: _batches(function(_rows(batches)), arrow), schema)


def summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation: its faults, counted, and its signature."""
    for conversation, turns in groupby(rows, itemgetter(0)):
        low = high = last = None
        distinct = illegal = 0
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        previous, signature = None, []
        for _, turn, role, fault in turns:
            if turn is not None and turn != last:
                low = turn if low is None else low
                high = last = turn
                distinct += 1
            initial = role[:1]
            illegal += previous is not None and previous + initial not in ("su", "ua", "au")
            previous = initial
            if fault:
                faults[fault] += 1
            letter = initial if initial in ("s", "u", "a") else "o"
            signature.append("-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        gaps = 0 if low is None else high - low + 1 - distinct
        yield conversation, gaps, *faults.values(), illegal, "".join(signature)


def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The repaired turns of each conversation, whose first row holds its audit."""
    for conversation, turns in groupby(rows, itemgetter(0)):
        audit = next(turns)[-1]
        state, position = START, 0
        for edit in audit:
            role, text = (None, "") if edit == "I" else next(turns)[1:3]
            if edit == "D":
                continue
            state = STEPS[state][role[:1]] if edit == "K" else FORCED[state]
            yield conversation, position, role if edit == "K" else ROLES[state], text, edit
            position += 1


def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    """SHA-256 of each conversation's ``role:text`` turns, joined by line breaks."""
    for conversation, turns in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256()
        for position, (_, _, role, text, _) in enumerate(turns):
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        yield conversation, digest.hexdigest()


def fault(role: Column, text: Column, seen: Column) -> Column:
    """The first fault that a turn has: blank, duplicate or truncated; null if none."""
    last = F.substring(F.rtrim(text, F.lit(BLANK)), -1, 1)
    return F.when(last == "", "blank").when(seen, "duplicate").when(~last.isin(".", "!", "?"), "truncated")


class Repair:
    """The repair of a table of conversations: ``reports`` and ``turns``.

    ``conversations`` has conv_id, turn, role and text. Turns are taken in order of
    ``turn``, nulls first, then of role and text. A null role or text counts as one
    space. A turn is a duplicate if its role and text came earlier in its conversation;
    repeated rows are such. Rows without a conv_id form a conversation of their own.
    Other columns are left out. An empty table gives empty results.
    """

    def __init__(self, conversations: DataFrame):
        filled = conversations.select(
            "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
        )
        same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        seen = filled.withColumn("seen", F.row_number().over(same) > 1)
        self._turns = written(seen.withColumn("fault", fault(F.col("role"), F.col("text"), F.col("seen"))), "turns")
        self._key = self._turns.schema["conv_id"]
        ordered = self._ordered(self._turns, "turn", "role", "text", "seen").select("conv_id", "turn", "role", "fault")
        counts = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, signature string"
        found = written(_streamed(ordered, summaries, self._schema(counts)), "signatures")
        endings = found.select("signature").distinct().withColumn("ending", F.reverse("signature"))
        endings = endings.repartitionByRange("ending").sortWithinPartitions("ending").select("signature")
        edits = _streamed(
            endings, lambda rows: cheapest_edits(map(itemgetter(0), rows)),
            StructType.fromDDL("signature string, cost bigint, audit string"),
        )
        #: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit of each conversation.
        self.reports = written(found.join(edits, "signature").drop("signature"), "repair-reports")

    def _schema(self, fields: str) -> StructType:
        return StructType([self._key, *StructType.fromDDL(fields)])

    @staticmethod
    def _ordered(turns: DataFrame, *order: str) -> DataFrame:
        return turns.repartition("conv_id").sortWithinPartitions("conv_id", *order)

    @property
    def turns(self) -> DataFrame:
        """The repaired turns: conv_id, position (from 0), role, text and the edit that made each."""
        rows = self._turns.select("conv_id", F.lit(1).alias("after"), "turn", "role", "text", "seen", F.lit("").alias("audit"))
        audits = self.reports.select("conv_id", F.lit(0).alias("after"), "audit")
        both = self._ordered(rows.unionByName(audits, allowMissingColumns=True), "after", "turn", "role", "text", "seen")
        fields = self._schema("position bigint, role string, text string, edit string")
        return _streamed(both.select("conv_id", "role", "text", "audit"), edited, fields)

    @property
    def hashes(self) -> DataFrame:
        """(conv_id, repaired_sha256) of each conversation that keeps a turn."""
        return _streamed(self.turns, digests, self._schema("repaired_sha256 string"))
