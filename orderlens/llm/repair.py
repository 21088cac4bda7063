"""Cheapest repair of damaged conversations, so that roles alternate and no turn is faulty.

A repaired conversation is empty, or an optional system turn followed by pairs of user and assistant turns. The
edits are (K)eep for 0, (R)erole to user or assistant for 3, (D)elete for 4 and (I)nsert an empty turn
for 3. Blank and duplicate turns must go; a truncated turn that stays costs 3 more.

Each turn becomes one symbol of role and fault. The cheapest way through a symbol is a small
min-plus matrix over what came last in the repaired conversation, so a run of equal symbols is a
power of it. Runs are cut into cached binary powers, costs are carried over these from the end, and
then the choices are unrolled from the start.

Two streams over sorted turns do the work. The first sees a few bytes a turn and plans the edits; the
second gets each plan followed by the texts it concerns. Neither holds a conversation's texts.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.sources.storage import stored

SPACES = " \t\n\x0b\x0c\r"
FAULTS = ("clean", "blank", "duplicate", "truncated")
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

# The turn that must follow, by what the repaired conversation ends with; a system turn may also begin it.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
LASTS = tuple(FOLLOWS)
# Inserts that complete a conversation, by what it ends with.
ENDINGS = ("", "II", "I", "")
ROLES = {"u": "user", "a": "assistant"}
# The longest run that one power covers is 2 to this; longer runs take several.
MAX_POWER = 12
UNREACHED = 1 << 60

# Cheapest edits as (cost, letters), by what the conversation ends with before and after them.
Matrix = dict[tuple[int, int], tuple[int, str]]


def symbol(initial: str, fault: str) -> str:
    """A turn's role, in upper case if it is truncated; ``-`` for one that must go."""
    if fault in ("blank", "duplicate"):
        return "-"
    role = initial if initial in ("s", "u", "a") else "o"
    return role.upper() if fault == "truncated" else role


@lru_cache(maxsize=None)
def power(turn: str, exponent: int) -> Matrix:
    """Cheapest edits over ``2 ** exponent`` turns of one symbol; of equal ones, the first by letters.

    They end with the edit of a turn, so none begins another over as many turns, and what comes
    first by letters stays first whatever follows.
    """
    if exponent:
        half = power(turn, exponent - 1).items()
        return _cheapest((a, d, x + y, s + t) for ((a, b), (x, s)), ((c, d), (y, t)) in product(half, half) if b == c)
    return _cheapest(_steps(turn.lower(), TRUNCATED if turn.isupper() else 0))


def _steps(role: str, extra: int) -> Iterator[tuple[int, int, int, str]]:
    """Edits that deal with one turn, inserts first; more than two of these would only go in a circle."""
    for start, inserts in product(LASTS, range(3)):
        last = start
        for _ in range(inserts):
            last = FOLLOWS[last]
        edits = [("D", DELETE, last)]
        if role != "-":
            edits.append(("R", REROLE + extra, FOLLOWS[last]))
        if role == FOLLOWS[last] or (role == "s" and last == ""):
            edits.append(("K", KEEP + extra, role))
        for letter, cost, after in edits:
            yield LASTS.index(start), LASTS.index(after), INSERT * inserts + cost, "I" * inserts + letter


def _cheapest(ways: Iterable[tuple[int, int, int, str]]) -> Matrix:
    best: Matrix = {}
    for start, after, *way in ways:
        best[start, after] = min(tuple(way), best.get((start, after), tuple(way)))
    return best


def plan(symbols: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation; of equal ones, the first by letters."""
    pieces: list[Matrix] = []
    for turn, run in groupby(symbols):
        left = sum(1 for _ in run)
        while left:
            exponent = min(left.bit_length() - 1, MAX_POWER)
            pieces.append(power(turn, exponent))
            left -= 1 << exponent
    # Four costs for each piece: what it takes to finish from before it, by what came last.
    costs = array("q", (INSERT * len(ending) for ending in ENDINGS))
    for piece in reversed(pieces):
        after, before = costs[-4:], [UNREACHED] * 4
        for (start, last), (cost, _) in piece.items():
            before[start] = min(before[start], cost + after[last])
        costs.extend(before)
    edits, at = [], 0
    for n, piece in enumerate(pieces):
        after = costs[4 * (len(pieces) - 1 - n) :][:4]
        _, letters, at = min((cost + after[last], letters, last) for (start, last), (cost, letters) in piece.items() if start == at)
        edits.append(letters)
    return costs[-4], "".join(edits) + ENDINGS[at]


def repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Apply edits to a conversation's (role, text) in order: (edit, role, text) of the turns it then has."""
    last = ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        last = "s" if edit == "K" and role[:1] == "s" else FOLLOWS[last]
        yield edit, role if edit == "K" else ROLES[last], text


ORDER = ("turn", "role", "head", "h1", "h2")
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with nulls as empty texts, and the columns that order them."""
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Beginnings order texts of one number and role, and hashes those that begin alike.
    return rows.select("*", F.left("text", F.lit(40)).alias("head"), F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))


def _streamed(rows: DataFrame, order: list[Column | str], columns: list[str], made: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Give ``made`` the rows of each task's conversations, sorted, as one stream of tuples."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = made(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        while some := list(islice(out, 100)):
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), fields)], schema=fields)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).select("conv_id", *columns).mapInArrow(stream, schema)


def repair_plans(conversations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    ``conversations`` has conv_id, turn, role and text. Turns go by number with null first, equal
    numbers by role and text; null roles and texts count as empty. A turn's first fault counts:
    blank (no character but spaces), duplicate (role and text seen earlier) or truncated (its last
    character other than spaces is none of ``.!?``). ``known`` has conv_ids to report even if none of
    their turns is left, with zeros and no edits. Returns conv_id, gaps (numbers missing between
    the first and the last), how many turns are blank, duplicate and truncated, illegal (neighbours
    whose roles may not follow each other), cost and audit (the edits' letters in order).
    """
    said = F.rtrim("text", F.lit(SPACES))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "h1", "h2").orderBy("turn")) > 1
    turns = _turns(conversations).select("conv_id", *ORDER, (said == "").alias("blank"), F.right(said, F.lit(1)).isin(".", "!", "?").alias("ended")).withColumn("again", again)
    fault = F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(F.col("ended"), "clean").otherwise("truncated")
    turns = turns.select("conv_id", *ORDER, "again", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    if known is not None:
        turns = turns.unionByName(known.select("conv_id").distinct(), allowMissingColumns=True)
    return _streamed(turns, [*ORDER, "again"], ["turn", "initial", "fault"], _planned, f"conv_id {_kind(conversations)}, {PLAN}")


def _kind(conversations: DataFrame) -> str:
    return conversations.schema["conv_id"].dataType.simpleString()


def _planned(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, itemgetter(0)):
        counts, symbols = dict.fromkeys(FAULTS, 0), bytearray()
        first = number = before = None
        distinct = illegal = 0
        for _, turn, initial, fault in turns:
            if fault is None:
                continue
            if turn is not None and turn != number:
                first, number, distinct = turn if first is None else first, turn, distinct + 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            counts[fault] += 1
            symbols += symbol(initial, fault).encode()
        gaps = number - first + 1 - distinct if distinct else 0
        yield conv_id, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, *plan(symbols.decode())


def _planned_turns(conversations: DataFrame, plans: DataFrame, made: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Stream each conversation's plan and then its turns."""
    plans = plans.select("conv_id", F.struct(*(name for name in plans.columns if name != "conv_id")).alias("plan"))
    rows = _turns(conversations).unionByName(plans, allowMissingColumns=True)
    return _streamed(rows, [F.col("plan").isNull(), *ORDER], ["plan", "role", "text"], made, schema)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, itemgetter(0)):
        _, found, _, _ = next(turns)
        yield conv_id, found, repaired(found["audit"], ((role, text) for _, _, role, text in turns))


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation after its cheapest repair.

    Returns conv_id, turn (numbered from 0), role, text and edit (K, R or I), with the rules of
    ``repair_plans``. A conversation of which nothing stays has no row.
    """

    def turns(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, _, left in _edited(rows):
            for turn, (edit, role, text) in enumerate(left):
                yield conv_id, turn, role, text, edit

    schema = f"conv_id {_kind(conversations)}, turn long, role string, text string, edit string"
    return _planned_turns(conversations, repair_plans(conversations), turns, schema)


def repair_report(conversations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """What ``repair_plans`` returns, and the SHA-256 of each repaired conversation.

    The digest is of ``role:text`` for each turn, joined by line breaks.
    """

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, found, left in _edited(rows):
            digest, between = hashlib.sha256(), ""
            for _, role, text in left:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, *found.values(), digest.hexdigest()

    plans = stored(repair_plans(conversations, known), "repair_plans")
    return _planned_turns(conversations, plans, digests, f"conv_id {_kind(conversations)}, {PLAN}, repaired_sha256 string")
