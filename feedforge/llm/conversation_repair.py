"""Cheapest repair of damaged conversations.

A sound conversation has an optional system turn and then user and assistant turns in
alternation, ending with an assistant's. Turns may be kept, given another role, deleted, and
inserted with an empty text; blank turns and repetitions of an earlier turn must go. Among the
cheapest repairs the one whose edit letters (D, I, K, R) are least in ASCII order is taken.

Conversations are spread by id and sorted by turn, and a task streams over them with the state of a
dynamic program that is a few numbers however long the conversation is. The way back needs a
few bytes for each turn; these and the turns themselves wait in memory, or beyond ``HELD_BYTES``
in a scratch file of the task that vanishes with it.

Turns without a number come first; turns of equal number are ordered by role and text. A null
text is blank, a null or unknown role can't be kept. Turns without a conversation id
form one conversation. Other columns than the four named ones are ignored.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge._shipping import ship_by_value

ship_by_value(__name__)

SPACES = " \t\n\x0b\x0c\r"
HELD_BYTES = 16 << 20
SEEN_NEW = 1 << 20
OUT_ROWS = 10_000

#: Where a conversation can stand: at its start, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
CLOSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}  # turns to insert at the end
ROLE = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs
STEPS = ["D", "K", "R", "IK", "IR"]
EDITS = {"D": "delete", "I": "insert", "K": "keep", "R": "rerole"}

TURNS = "conv string, position long, edit string, turn string, role string, text string, old_role string, fault string"
REPORT = "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def steps_from(place: int, initial: str, truncated: bool) -> Iterator[tuple[str, int, int]]:
    """(letters, cost, next place) of each way to use a turn, perhaps after an inserted one."""
    for before in ("", "I"):
        for at in [place] if not before else [q for r, q in NEXT[place].items() if r != "s"]:
            cost = INSERT * len(before) + TRUNCATED * truncated
            for role, after in NEXT[at].items():
                if role == initial:
                    yield before + "K", cost, after
                elif role != "s":
                    yield before + "R", cost + REROLE, after


def advance(state: tuple, initial: str, truncated: bool, must_go: bool) -> tuple[tuple, bytes]:
    """(next state, a back pointer for each place).

    A state has (cost above the least, rank of the edit letters so far) for each place, or None.
    """
    best: dict[int, tuple] = {}
    for place, held in enumerate(state):
        if held is None:
            continue
        ways = [("D", DELETE, place), *(() if must_go else steps_from(place, initial, truncated))]
        for letters, cost, after in ways:
            way = (held[0] + cost, held[1], letters, place)
            best[after] = min(best.get(after, way), way)
    least = min(way[0] for way in best.values())
    order = sorted(best, key=lambda q: best[q][1:3])
    new = tuple((best[q][0] - least, order.index(q)) if q in best else None for q in range(4))
    return new, bytes(best[q][3] * len(STEPS) + STEPS.index(best[q][2]) if q in best else 0 for q in range(4))


class Held:
    """Chunks by number, kept on disk once they exceed ``HELD_BYTES``."""

    def __init__(self):
        self.chunks, self.size, self.file = [], 0, None

    def append(self, chunk, size: int) -> None:
        self.chunks.append(chunk)
        self.size += size
        if self.size > HELD_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            for i, kept in enumerate(self.chunks):
                if not isinstance(kept, int):
                    self.chunks[i] = self.file.tell()
                    pickle.dump(kept, self.file)
            self.size = 0

    def __getitem__(self, i: int):
        if not isinstance(self.chunks[i], int):
            return self.chunks[i]
        self.file.seek(self.chunks[i])
        return pickle.load(self.file)

    def __len__(self) -> int:
        return len(self.chunks)


class Seen:
    """Hashes met so far: the newest in a set, the others in sorted arrays of 8 bytes each."""

    def __init__(self):
        self.new, self.runs = set(), []

    def met(self, h: int) -> bool:
        if h in self.new or any((at := np.searchsorted(run, h)) < len(run) and run[at] == h for run in self.runs):
            return True
        self.new.add(h)
        if len(self.new) >= SEEN_NEW:
            run = np.sort(np.fromiter(self.new, np.int64))
            while self.runs and len(self.runs[-1]) <= 2 * len(run):
                run = np.union1d(run, self.runs.pop())
            self.runs.append(run)
            self.new = set()
        return False


class Conversation:
    """The repair of one conversation whose turns arrive in chunks."""

    def __init__(self, conv: str | None, advance):
        self.conv, self.state, self.seen, self.advance = conv, ((0, 0), None, None, None), Seen(), advance
        self.turns, self.pointers = Held(), Held()

    def add(self, turns: list[tuple]) -> None:
        """``turns``: (turn, role, text, hash, ending) in order; ``ending`` is the last character that is no space."""
        rows, pointers, size = [], [], 0
        for turn, role, text, h, ending in turns:
            fault = "blank" if not ending else "duplicate" if self.seen.met(h) else "truncated" if ending not in ".!?" else None
            must_go = fault in ("blank", "duplicate")
            self.state, back = self.advance(self.state, (role or " ")[0], fault == "truncated", must_go)
            pointers.append(back)
            rows.append((turn, role, text, fault))
            size += len(text or "") + 100
        self.turns.append(rows, size)
        self.pointers.append(b"".join(pointers), 4 * len(rows))

    def repaired(self) -> Iterator[tuple]:
        """Rows of the repaired conversation in order, with the deleted ones, as in ``TURNS``."""
        closing = {q: (held[0] + INSERT * CLOSING[q], held[1]) for q, held in enumerate(self.state) if held}
        last = place = min(closing, key=closing.get)
        ways = Held()
        for i in reversed(range(len(self.pointers))):
            back = self.pointers[i]
            way = bytearray(len(back) // 2)  # the step and the place that it leads to
            for k in reversed(range(len(back) // 4)):
                before, step = divmod(back[4 * k + place], len(STEPS))
                way[2 * k], way[2 * k + 1] = step, place
                place = before
            ways.append(bytes(way), len(way))
        position, place = 0, START
        for i in range(len(self.turns)):
            way = ways[len(ways) - 1 - i]
            for k, (turn, role, text, fault) in enumerate(self.turns[i]):
                letters, after = STEPS[way[2 * k]], way[2 * k + 1]
                if len(letters) == 2:
                    place = NEXT[place].get("u") or NEXT[place]["a"]
                    yield self.conv, position, "insert", None, ROLE[place], "", None, None
                    position += 1
                edit = EDITS[letters[-1]]
                yield self.conv, position, edit, turn, ROLE[after] if edit == "rerole" else role, text, role, fault
                position, place = position + 1, after
        for k in range(CLOSING[last]):
            place = NEXT[place].get("u") or NEXT[place]["a"]
            yield self.conv, position + k, "insert", None, ROLE[place], "", None, None


def repaired_rows(batches) -> Iterator[tuple]:
    """Rows as in ``TURNS`` from batches that are sorted by conversation and turn."""
    now, step = None, cache(advance)  # few states exist, so most steps are known ones
    for batch in batches:
        convs = batch["conv"].tolist()
        turns = list(zip(*(batch[c].tolist() for c in ("turn", "role", "text", "hash", "ending")), strict=True))
        start = 0
        for end in range(1, len(convs) + 1):
            if end == len(convs) or convs[end] != convs[start]:
                if now is None or now.conv != convs[start]:
                    if now is not None:
                        yield from now.repaired()
                    now = Conversation(convs[start], step)
                now.add(turns[start:end])
                start = end
    if now is not None:
        yield from now.repaired()


def reports(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row as in ``REPORT`` for each conversation of ``repaired_rows``."""
    from itertools import groupby

    for conv, own in groupby(rows, key=lambda row: row[0]):
        faults, letters, digest, cost, illegal = {"blank": 0, "duplicate": 0, "truncated": 0}, [], sha256(), 0, 0
        before, first, last, numbers, glue = None, None, None, 0, b""
        for _, _, edit, turn, role, text, old_role, fault in own:
            letters.append(edit[0].upper())
            cost += {"keep": 0, "rerole": REROLE, "delete": DELETE, "insert": INSERT}[edit]
            if edit != "delete":
                cost += TRUNCATED * (fault == "truncated")
                digest.update(glue + f"{role or ''}:{text or ''}".encode())
                glue = b"\n"
            if edit == "insert":
                continue
            if fault:
                faults[fault] += 1
            initial = (old_role or " ")[0]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn != last:
                first, last, numbers = first or turn, turn, numbers + 1
        gaps = int(last) - int(first) + 1 - numbers if numbers else 0
        yield conv, gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()


def streamed(turns: DataFrame, rows, schema: str) -> DataFrame:
    """``rows`` of the sorted conversations as a DataFrame; the id has its own type again."""
    text = F.coalesce("text", F.lit(""))
    ordered = turns.select(
        "conv_id", "turn", "role", "text", F.xxhash64("role", "text").alias("hash"),
        F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1)).alias("ending"),
    ).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches):
        import pandas as pd
        from itertools import batched

        for some in batched(rows(batches), OUT_ROWS):
            yield pd.DataFrame(some, columns=names).astype({"conv": object})

    # As text, ids and turn numbers with nulls among them stay exact in pandas.
    made = ordered.withColumns({"conv_id": F.col("conv_id").cast("string"), "turn": F.col("turn").cast("string")})
    made = made.withColumnRenamed("conv_id", "conv").mapInPandas(run, schema)
    return made.withColumn("conv", F.col("conv").cast(turns.schema["conv_id"].dataType)).withColumnRenamed("conv", "conv_id")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edited turns of (conv_id, turn, role, text), in the order of ``position``.

    ``edit`` is keep, rerole, delete or insert; without the deleted rows the conversations are sound.
    ``old_role`` and ``fault`` (blank, duplicate, truncated) tell what a turn was like before.
    """
    return streamed(turns, repaired_rows, TURNS).withColumn("turn", F.col("turn").cast(turns.schema["turn"].dataType))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each conv_id of ``conversations``: faults found, cost and letters of the repair, hash of the result.

    ``gaps`` are turn numbers missing between the first and the last, ``illegal`` neighbours whose roles
    can't follow each other. A conversation without turns has zeros, no letters and the hash of no text.
    """
    found = streamed(turns, lambda batches: reports(repaired_rows(batches)), REPORT)
    found = found.withColumnRenamed("conv_id", "of")
    ids = conversations.select("conv_id").distinct()
    joined = ids.join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return joined.fillna(0, counts).fillna({"audit": "", "repaired_sha256": sha256().hexdigest()})
