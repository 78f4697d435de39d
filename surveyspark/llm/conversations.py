"""Repair conversations whose turns are blank, repeated, cut off or out of order, at the least cost."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b, sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A well-formed conversation is empty, or has an optional system turn and then pairs of user and assistant.
#: The numbers say what came last: 0 nothing, 1 system, 2 user, 3 assistant. It may end after 0 and 3.
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
ENDS = (0, 3)
GIVEN = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
BLANKS, STOPS = " \t\n\x0b\x0c\r", ".!?"
#: Conversations of at most so many turns are remembered by their shape, and so many shapes at a time.
SHORT, SHAPES = 24, 50_000
OUT_ROWS, OUT_CHARS = 1_000, 4 << 20

#: The grammar has a symbol for every pair (what came before a span, what comes last in it), and the rule
#: (a, c) -> (a, b) (b, c) for any a, b and c. A cell holds the cheapest edits of a span for each symbol.
Cell = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    cell: Cell = {}
    for (a, b), (cost, edits) in left.items():
        for c in range(4):
            rest = right.get((b, c))
            if rest and ((a, c) not in cell or (cost + rest[0], edits + rest[1]) < cell[a, c]):
                cell[a, c] = (cost + rest[0], edits + rest[1])
    return cell


def insertions() -> Cell:
    """What inserted turns alone can do, none included; more than two in a row are never worth it."""
    none: Cell = {(a, a): (0, "") for a in range(4)}
    one = none | {(a, b): (INSERT, "I") for (a, role), b in FOLLOWS.items() if role in GIVEN}
    return joined(one, one)


@lru_cache
def turn_cell(kind: str) -> Cell:
    """The cell of one turn: the first letter of its role, in upper case if its text is cut off, or x if it must go."""
    cell: Cell = {(a, a): (DELETE, "D") for a in range(4)}
    if kind != "x":
        more = CUT_OFF if kind.isupper() else 0
        for (a, role), b in FOLLOWS.items():
            ways = [(KEEP + more, "K")] * (role == kind.lower()) + [(REROLE + more, "R")] * (role in GIVEN)
            if ways:
                cell[a, b] = min(ways)
    return joined(joined(insertions(), cell), insertions())


def cheapest_edits(kinds: str) -> tuple[int, str]:
    """Cost and edits that make turns of these kinds well-formed; of equally cheap edits the first in the alphabet.

    Spans grow from single turns by joining neighbours of equal length. One split of a span is enough: as the
    symbols tell all that matters about the turns before and after, every split gives the same cell.
    """
    cells = [turn_cell(kind) for kind in kinds] or [insertions()]
    while len(cells) > 1:
        pairs = zip(cells[::2], cells[1::2], strict=False)
        cells = [joined(left, right) for left, right in pairs] + cells[len(cells) & ~1 :]
    return min(cells[0][0, end] for end in ENDS if (0, end) in cells[0])


remembered = lru_cache(maxsize=SHAPES)(cheapest_edits)


def by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Rows of each conversation, which may go on over several batches; the first column is its id."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(rows, itemgetter(0))


def judged(turns: Iterable[tuple]) -> tuple:
    """Counts of faults, and the cheapest edits, of one conversation: rows (id, turn, role, text) in order."""
    kinds, seen, faults = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    numbers, least, most, last, illegal = 0, None, None, None, 0
    for _, turn, role, text in turns:
        if turn is not None and turn != most:
            numbers, least, most = numbers + 1, turn if least is None else least, turn
        illegal += last is not None and last + role[:1] not in ("su", "ua", "au")
        last, said = role[:1], text.rstrip(BLANKS)
        key = blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if key in seen else "truncated" if said[-1] not in STOPS else None
        seen.add(key)
        if fault:
            faults[fault] += 1
        kind = last if last in ("s", "u", "a") else "o"
        kinds.append("x" if fault in ("blank", "duplicate") else kind.upper() if fault else kind)
    cost, edits = (remembered if len(kinds) <= SHORT else cheapest_edits)("".join(kinds))
    return 0 if least is None else most - least + 1 - numbers, *faults.values(), illegal, cost, edits


JUDGED = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size, or with one larger row."""
    rows = iter(rows)
    while first := list(islice(rows, 1)):
        held, chars = first, size(first[0])
        while len(held) < OUT_ROWS and chars < OUT_CHARS and (row := next(rows, None)):
            held.append(row)
            chars += size(row)
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def in_order(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, where a null role or text is one blank."""
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])


def judge_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that make it well-formed.

    `turns` has conv_id, turn, role and text. Turns stand in the order of turn (nulls first), role and text. The
    first fault of a turn counts: blank text; role and text seen earlier; text that doesn't end in `.`, `!` or
    `?`. Well-formed is no turn at all, or an optional system turn and then user and assistant in turns.

    Edits: K keeps a turn (free), R makes its role user or assistant (3), D deletes it (4; a must for blank and
    repeated turns) and I inserts a turn without text (3). A text that is cut off adds 3 unless its turn goes.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate, truncated,
    illegal (neighbours whose roles don't follow each other), cost and audit, the edits in order. Rows without
    a conv_id form one conversation. A task holds some dozen bytes for each turn of a conversation, no texts.
    """
    schema = pa.schema([(part.split()[0], pa.string() if part.endswith("string") else pa.int64()) for part in JUDGED.split(", ")])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches(((conv, *judged(rows)) for conv, rows in by_conversation(batches)), schema, lambda row: len(row[-1]))

    rows = in_order(turns).repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(judge, JUDGED)


def edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of the turns that are left or inserted."""
    last = 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = GIVEN["a" if last == 2 else "u"]
        last = FOLLOWS[last, role[0]]
        yield role, text, edit


def repair_conversations(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits of `judged`, which `judge_conversations` gave for them.

    Returns conv_id, place (from 0), role, text and edit. Turns of a conversation follow each other within a
    partition, in order. A conversation without any turn left has no row. Texts pass through, a batch at a time.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, rows in by_conversation(batches):
            audit = next(rows)[-1]  # its row comes first
            for place, turn in enumerate(edited(audit, ((role, text) for _, _, role, text, _ in rows))):
                yield conv, place, *turn

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches(repaired(batches), schema, lambda row: len(row[3]))

    null = F.lit(None)
    edits = judged.select("conv_id", null.cast("long").alias("turn"), null.cast("string").alias("role"), null.cast("string").alias("text"), "audit")
    rows = edits.union(in_order(turns).withColumn("audit", null.cast("string"))).repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
    return ordered.mapInArrow(repair, "conv_id long, place long, role string, text string, edit string")


def transcript_hashes(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 of each transcript: `role:text` of its turns on lines of their own.

    Reads the rows as `repair_conversations` returns them, turn by turn, so a transcript is never held whole.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, rows in by_conversation(batches):
            digest = sha256()
            for i, (_, role, text) in enumerate(rows):
                digest.update(f"{chr(10) if i else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            yield conv, digest.hexdigest()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches(digests(batches), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]), lambda row: 64)

    return repaired.select("conv_id", "role", "text").mapInArrow(hashed, "conv_id long, sha256 string")
