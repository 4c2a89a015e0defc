"""Repairing conversations so that user and assistant take turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The cheapest edits are found row by row as the rows of a conversation stream by in
order: for each point that the pattern can be at, the best edits so far. What that depends on takes
few different values, so it is kept as a table that grows as needed, and a row adds one small
backpointer. Rows and backpointers of long conversations wait in temporary files of the task, as
Spark's own sorts do, so memory stays bounded for any length.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile, TemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.session import ship_code

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WHITE = " \t\n\x0b\x0c\r"
#: Points of the pattern: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, PAIR = range(4)
#: Edits of one row: turns put in before it, then what becomes of it.
STEPS = [before + edit for before in ("", "I", "II") for edit in "KRD"]
#: A row's kind is 0 if it has to go, else 1, plus 2 for each place of its role here (others come last), plus 1 if truncated.
ROLES = "sua"
KINDS = 1 + 2 * (len(ROLES) + 1)
#: From an unfinished or finished pair, edits of at most this cost lead to wherever another point leads.
DETOUR = INSERT + DELETE
HELD_BYTES = 32 << 20
WALKED = 1 << 16
LOG = "conv_id long, turn long, edit string, role string, text string, fault string, old_role string"
LOG_SCHEMA = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), *[(c, pa.string()) for c in ("edit", "role", "text", "fault", "old_role")]])


def _next(point: int) -> int:
    """The point after a further user or assistant turn."""
    return PAIR if point == USER else USER


def _steps(point: int, kind: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a row of that kind: their letters, cost and the point they lead to."""
    role, truncated = divmod(kind - 1, 2)
    for inserted in range(3):
        letters, cost = "I" * inserted, INSERT * inserted
        yield letters + "D", cost + DELETE, point
        if kind:
            cost += TRUNCATED * truncated
            if ROLES[role : role + 1] == ("a" if point == USER else "u"):
                yield letters + "K", cost, _next(point)
            if ROLES[role : role + 1] == "s" and point == START:
                yield letters + "K", cost, SYSTEM
            yield letters + "R", cost + REROLE, _next(point)
        point = _next(point)


class Steps(dict):
    """Where a row leads: KINDS * front + kind gives the next front and a backpointer.

    A front lists the points that the best edits so far may lead to, with their costs above the
    least, in the ASCII order of those edits. That order never changes later, as no list of edits
    that ends with a row's own begins another one of the same rows. A backpointer gives for each
    point of the next front the point before and the number of the step.
    """

    def __init__(self) -> None:
        self.fronts = [((START, 0),)]
        self.back: list[dict[int, tuple[int, int]]] = []

    def __missing__(self, key: int) -> tuple[int, int]:
        front, kind = divmod(key, KINDS)
        best: dict[int, tuple[int, int, str, int]] = {}
        for rank, (point, cost) in enumerate(self.fronts[front]):
            for letters, more, to in _steps(point, kind):
                best[to] = min(best.get(to, (1 << 30, 0, "", 0)), (cost + more, rank, letters, point))
        enough = min(best[to][0] for to in (USER, PAIR) if to in best) + DETOUR
        useful = sorted((rank, letters, to, cost, point) for to, (cost, rank, letters, point) in best.items() if cost <= enough)
        least = min(cost for *_, cost, _ in useful)
        found = tuple((to, cost - least) for _, _, to, cost, _ in useful)
        if found not in self.fronts:
            self.fronts.append(found)
        self.back.append({to: (point, STEPS.index(letters)) for _, letters, to, _, point in useful})
        self[key] = self.fronts.index(found), len(self.back) - 1
        return self[key]

    def end(self, front: int) -> tuple[int, str]:
        """The best point to end at, and the turns to put in there."""
        missing = {START: "", SYSTEM: "II", USER: "I", PAIR: ""}
        _, _, point = min((cost + INSERT * len(missing[point]), rank, point) for rank, (point, cost) in enumerate(self.fronts[front]))
        return point, missing[point]


STEPS_TAKEN = Steps()


class _Conversation:
    """The rows read so far of one conversation, and a backpointer for each."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.front = 0
        self.rows: list[pa.RecordBatch] = []
        self.writer = self.file = None
        self.back = SpooledTemporaryFile(HELD_BYTES)

    def add(self, rows: pa.RecordBatch) -> None:
        front, passed = self.front, array("H")
        for kind in rows["kind"].to_pylist():
            front, back = STEPS_TAKEN[KINDS * front + kind]
            passed.append(back)
        self.front = front
        self.back.write(passed.tobytes())
        self.rows.append(rows)
        if self.writer or sum(r.nbytes for r in self.rows) > HELD_BYTES:
            if not self.writer:
                self.file = TemporaryFile()
                self.writer = pa.ipc.new_stream(self.file, rows.schema)
            for held in self.rows:
                self.writer.write_batch(held)
            self.rows = []

    def _held(self) -> Iterator[pa.RecordBatch]:
        if self.writer:
            self.writer.close()
            self.file.seek(0)
            yield from pa.ipc.open_stream(self.file)
        yield from self.rows

    def edits(self) -> Iterator[list[tuple]]:
        """Rows of LOG, in order."""
        point, closing = STEPS_TAKEN.end(self.front)
        end = self.back.tell()
        while end:  # from the last row to the first, each backpointer gives way to the step taken
            start = max(0, end - 2 * WALKED)
            self.back.seek(start)
            passed = array("H", self.back.read(end - start))
            for i in range(len(passed) - 1, -1, -1):
                point, passed[i] = STEPS_TAKEN.back[passed[i]][point]
            self.back.seek(start)
            self.back.write(passed.tobytes())
            end = start
        self.back.seek(0)
        user = True  # speaks next
        for rows in self._held():
            steps = array("H", self.back.read(2 * len(rows)))
            log = []
            for step, turn, role, text, fault in zip(steps, *(rows[c].to_pylist() for c in ("turn", "role", "text", "fault"))):
                *inserted, edit = STEPS[step]
                for _ in inserted:
                    log.append(self._inserted(user))
                    user = not user
                spoken = ("user" if user else "assistant") if edit == "R" else role
                log.append((self.conv_id, turn, edit, spoken, text, fault, role))
                if edit != "D" and not (edit == "K" and role[0] == "s"):
                    user = not user
            yield log
        yield [self._inserted(user ^ bool(i % 2)) for i in range(len(closing))]
        self.back.close()
        if self.file:
            self.file.close()

    def _inserted(self, user: bool) -> tuple:
        return self.conv_id, None, "I", "user" if user else "assistant", "", None, None


def _logged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, out = None, []
    for batch in batches:
        ids = batch["conv_id"].to_pylist()
        first = 0
        while first < len(ids):
            if current is None or current.conv_id != ids[first]:
                for log in current.edits() if current else ():
                    out += log
                    if len(out) >= 5000:
                        yield _batch(out, LOG_SCHEMA)
                        out = []
                current = _Conversation(ids[first])
            last = first
            while last < len(ids) and ids[last] == ids[first]:
                last += 1
            current.add(batch.slice(first, last - first))
            first = last
    for log in current.edits() if current else ():
        yield _batch(out + log, LOG_SCHEMA)
        out = []


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)


def edit_log(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair turns (conv_id, turn, role, text), a row each, in order.

    edit is K (keep), R (give the role of user or assistant), D (delete) or I (insert an empty
    turn). role and text are those after the edit, old_role that before. Rows without D are the
    repaired conversation. fault is the first that holds of blank (no text but white space),
    duplicate (role and text came before in the conversation) and truncated (the text ends without
    . ! or ?). Blank and duplicate turns are deleted. Among equally cheap edits those whose letters
    come first in ASCII are taken.

    Turns are ordered by turn, nulls first, and turns with the same number by role and text. A null
    role or text is an empty one. Rows without a conv_id are left out, and other columns ignored.
    """
    ship_code(turns.sparkSession)
    ended = F.rtrim(F.col("text"), F.lit(WHITE))
    place = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = F.when(ended == "", "blank").when(F.col("place") > 1, "duplicate").when(~F.substring(ended, -1, 1).isin(*".!?"), "truncated")
    role = F.substring("role", 1, 1)
    rank = F.when(role == "s", 0).when(role == "u", 1).when(role == "a", 2).otherwise(3)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(1 + 2 * rank + F.col("fault").isNotNull().cast("int"))
    faults = (
        turns.where("conv_id IS NOT NULL")
        .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .repartition("conv_id")
        .withColumn("place", place).withColumn("fault", fault).withColumn("kind", kind)
        .sortWithinPartitions("conv_id", "turn", "role", "text", "place")
    )
    return faults.drop("place").mapInArrow(_logged, LOG)


class Report(NamedTuple):
    """What was wrong with a conversation, and what repairing it took."""

    conv_id: int
    gaps: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    cost: int = 0
    audit: str = ""
    repaired_sha256: str = hashlib.sha256(b"").hexdigest()


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
REPORT_SCHEMA = pa.schema([(f, pa.string() if f in ("audit", "repaired_sha256") else pa.int64()) for f in Report._fields])


class _Tally:
    """Folds the edits of one conversation, in order, into its report."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.numbers = 0
        self.first = self.last = self.before = None
        self.audit: list[str] = []
        self.text = hashlib.sha256()
        self.joint = b""

    def add(self, turn: int | None, edit: str, role: str, text: str, fault: str | None, old_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "D":
            self.cost += TRUNCATED * (fault == "truncated")
            self.text.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if self.before is not None:
            self.illegal += self.before + old_role[:1] not in ("su", "ua", "au")
        self.before = old_role[:1]
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.numbers += turn != self.last
            self.last = turn

    def report(self) -> Report:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return Report(self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tally = None
    for batch in batches:
        done = []
        for conv_id, *edit in zip(*(batch[c].to_pylist() for c in LOG_SCHEMA.names)):
            if tally is None or tally.conv_id != conv_id:
                done += [tally.report()] if tally else []
                tally = _Tally(conv_id)
            tally.add(*edit)
        yield _batch(done, REPORT_SCHEMA)
    if tally:
        yield _batch([tally.report()], REPORT_SCHEMA)


def reports(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its edits, and a digest.

    gaps counts the turn numbers missing between the first and the last, illegal the neighbouring
    turns whose roles may not follow each other. The digest is that of the repaired turns, written
    as role:text and joined by line feeds. conv_ids may add conversations without turns; theirs are
    zeros and empty texts.
    """
    found = edit_log(turns).mapInArrow(_reported, REPORT)
    if conv_ids is None:
        return found
    empty = Report(0)._asdict()
    del empty["conv_id"]
    return conv_ids.where("conv_id IS NOT NULL").select("conv_id").distinct().join(found, "conv_id", "left").fillna(empty)
