"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system message followed by pairs of a user
and an assistant message. Logs have empty, repeated, cut and lost messages. What the
repair has to do depends only on the roles and faults of a conversation's messages, so
these are written as a signature, one letter a message, and every different signature is
solved once for the whole corpus. Signatures are read from their end and sorted that way:
equal endings then follow each other and share their nodes, as in a minimised word graph with one path from
each beginning to the common end. The cheapest way to the end is worked out once per
node and state of the grammar. Only the endings of the current signature are held.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifer.llm.texts import make_room
from aquifer.session import stage

REROLE_COST = 1
DELETE_COST = 2
INSERT_COST = 5
#: Cost of leaving a message that ends in the middle of a sentence.
TRUNCATED_COST = 5

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".!?"
_LEGAL = {"su", "ua", "au"}
#: Letter of a message that has to go.
_UNUSABLE = "-"

# States of the grammar: nothing yet (""), or the initial of the last message's role.
_STATES = ("", "s", "u", "a")
_ROLES = {"u": "user", "a": "assistant"}
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_FINAL = ("", "a")

#: Conversations that are held as Python objects at once.
_AT_ONCE = 500

_MESSAGES = "array<struct<role:string,text:string>>"
_COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long"


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Find the faults of each conversation and repair it with the cheapest edits.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation's messages are taken by turn (nulls
    first), those of one turn by role and text. Null roles and texts count as empty.
    The first fault of a message counts: ``blank`` (no visible character), ``duplicate``
    (role and text of an earlier one) or ``truncated`` (doesn't end a sentence).

    Returns one row per conversation: ``conv_id``; ``gaps``, the turn numbers missing between the
    first and the last; the number of messages with each fault; ``illegal``, neighbours whose roles can't follow
    each other; ``cost`` and ``audit`` of the edits, in order: K(eep), R(erole to user or assistant), D(elete),
    I(nsert an empty user or assistant message); and ``repaired``, the messages that result. Blank and duplicate
    messages are always deleted. Among equally cheap edits the first in the alphabet are made. Messages without a ``conv_id`` are
    one conversation. A conversation is one value of the result, so the longest one has to fit into a task.
    """
    columns = [F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]]
    whole = messages.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("messages"))
    described = stage(whole.mapInArrow(_describe, f"conv_id long, messages {_MESSAGES}, signature string, {_COUNTS}"), "conversations")
    solved = cheapest_repairs(described.select("signature").distinct())
    return described.join(solved, "signature").mapInArrow(
        _repair, f"conv_id long, {_COUNTS}, cost long, audit string, repaired {_MESSAGES}"
    )


def cheapest_repairs(signatures: DataFrame) -> DataFrame:
    """Columns ``signature``, ``cost`` and ``audit``: the cheapest edits for each signature.

    A signature has a letter for each message: the initial of its role (another letter for further roles), as a
    capital if the message is truncated, or ``-`` if it must be deleted.
    """
    from_end = signatures.select(F.reverse("signature").alias("from_end")).orderBy("from_end")
    return from_end.mapInArrow(_solve, "signature string, cost long, audit string")


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    make_room(__name__)
    for batch in _small(batches):
        rows = []
        for conversation, messages in zip(*(column.to_pylist() for column in batch.columns)):
            signature, seen = [], set()
            counts = {"blank": 0, "duplicate": 0, "truncated": 0}
            for message in messages:
                role, text = content = message["role"], message["text"]
                visible = text.rstrip(_WHITE_SPACE)
                fault = None
                if not visible:
                    fault = "blank"
                elif content in seen:
                    fault = "duplicate"
                elif visible[-1] not in _SENTENCE_ENDS:
                    fault = "truncated"
                seen.add(content)
                letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
                signature.append(_UNUSABLE if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
                if fault:
                    counts[fault] += 1
            turns = {message["turn"] for message in messages} - {None}
            illegal = sum(a["role"][:1] + b["role"][:1] not in _LEGAL for a, b in zip(messages, messages[1:]))
            rows.append({
                "conv_id": conversation, "messages": [{"role": m["role"], "text": m["text"]} for m in messages], "signature": "".join(signature),
                "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, **counts, "illegal": illegal,
            })
        yield _batch(rows, ("conv_id", "messages", "signature", "gaps", "blank", "duplicate", "truncated", "illegal"))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve signatures that come reversed and sorted; ``path`` holds the node of each ending of the last one."""
    make_room(__name__)
    last, path = "", [_cheapest({state: (0, "", state) for state in _FINAL})]
    for batch in batches:
        rows = []
        for from_end in batch.column(0).to_pylist():
            shared = 0
            while shared < min(len(last), len(from_end)) and last[shared] == from_end[shared]:
                shared += 1
            del path[shared + 1 :]
            for letter in from_end[shared:]:
                path.append(_node(letter, path[-1]))
            last = from_end
            rows.append({"signature": from_end[::-1], "cost": path[-1][""][0], "audit": _audit(path)})
        yield _batch(rows, ("signature", "cost", "audit"))


def _node(letter: str, after: dict) -> dict:
    """Cheapest cost, next edit and next state of each state before a message, given those after it."""
    role, truncated = letter.lower(), TRUNCATED_COST * letter.isupper()
    options = {}
    for state in _STATES:
        edits = [(DELETE_COST + after[state][0], "D", state)]
        if letter != _UNUSABLE:
            wanted = _NEXT[state]
            edits.append((REROLE_COST + truncated + after[wanted][0], "R", wanted))
            if role == wanted or (role, state) == ("s", ""):
                edits.append((truncated + after[role][0], "K", role))
        options[state] = min(edits)
    return _cheapest(options)


def _cheapest(options: dict) -> dict:
    """Add insertions to the options of each state. No more than three in a row ever pay."""
    best = {state: options.get(state, (inf, "", state)) for state in _STATES}
    for _ in range(3):
        for state in _STATES:
            wanted = _NEXT[state]
            best[state] = min(best[state], (INSERT_COST + best[wanted][0], "I", wanted))
    return best


def _audit(path: list[dict]) -> str:
    edits, state, left = [], "", len(path) - 1
    while True:
        _, edit, state = path[left][state]
        if not edit:
            return "".join(edits)
        edits.append(edit)
        left -= edit != "I"


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    make_room(__name__)
    for batch in _small(batches):
        rows = batch.to_pylist()
        for row in rows:
            repaired, state, messages = [], "", iter(row["messages"])
            for edit in row["audit"]:
                message = {"role": "", "text": ""} if edit == "I" else next(messages)
                if edit == "D":
                    continue
                state = message["role"][:1] if edit == "K" else _NEXT[state]
                repaired.append(message if edit == "K" else {"role": _ROLES[state], "text": message["text"]})
            row["repaired"] = repaired
        yield _batch(rows, ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"))


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _AT_ONCE):
            yield batch.slice(start, _AT_ONCE)


def _batch(rows: list[dict], columns: tuple[str, ...]) -> pa.RecordBatch:
    messages = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    types = {"messages": messages, "repaired": messages, "signature": pa.string(), "audit": pa.string()}
    return pa.record_batch([pa.array([row[c] for row in rows], types.get(c, pa.int64())) for c in columns], names=list(columns))
