"""Repairing the structure of conversations at the least cost.

A well-formed conversation is empty, or alternates between user and assistant, ends with the
assistant and may open with a system message. Rows can be kept, given another role or deleted,
and empty messages can be inserted. ``AUDIT`` letters name these edits.

What an edit may do depends only on a row's role and fault, so a conversation is a sequence of
few symbols. For a sequence, a matrix holds the cheapest edits that lead from any state of the
grammar (nothing yet, after system, after user, after assistant) to any other; the matrix of
two joined sequences is the min-plus product of theirs. Conversations repeat the same
exchanges over and over. Re-Pair replaces the most frequent pair of neighbouring symbols by a
new one until no pair repeats, each new symbol's matrix is worked out once from its two
parts, and all conversations share the result.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmetrics.llm import words

KEEP, REROLE, DELETE, INSERT = AUDIT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The states after which a message of each kind may come.
FOLLOWS = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}

SOUND, TRUNCATED, REMOVED = range(3)
FAULTS = 3
_WORD = re.compile(r"[^\x20\x09-\x0D]")
_ENDED = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")

#: Rows of one conversation that are solved together; longer ones go on from state to state.
SEGMENT_ROWS = 4096

#: Edits in order: a string, or two ropes one after the other.
Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def flat(rope: Rope) -> str:
    """The letters of a rope."""
    out, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            waiting += (part[1], part[0])
    return "".join(out)


def cheaper(one: tuple[int, Rope] | None, other: tuple[int, Rope]) -> tuple[int, Rope]:
    """The cheaper of two ways between the same states; of equal ones the first in ASCII order.

    Both edit the same rows. Neither's letters can then begin the other's, so the order stays
    the same whatever follows, and the best of the parts give the best of the whole.
    """
    if one is None or other[0] < one[0]:
        return other
    return other if other[0] == one[0] and flat(other[1]) < flat(one[1]) else one


def joined(left: Matrix, right: Matrix) -> Matrix:
    """The min-plus product: the best edits of two sequences one after the other."""
    out: Matrix = {}
    for (start, middle), (cost, rope) in left.items():
        for end in STATES:
            if step := right.get((middle, end)):
                out[start, end] = cheaper(out.get((start, end)), (cost + step[0], (rope, step[1])))
    return out


def _insertions() -> Matrix:
    """No or some inserted messages between two rows."""
    ways: Matrix = {(s, s): (0, "") for s in STATES}
    for _ in range(2):  # a third message only returns to a state already reached
        for (start, middle), (cost, rope) in list(ways.items()):
            for end in ROLES:
                if middle in FOLLOWS[end]:
                    ways[start, end] = cheaper(ways.get((start, end)), (cost + INSERT_COST, rope + INSERT))
    return ways


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def row_matrix(symbol: int) -> Matrix:
    """The edits of one row, with what may be inserted before it."""
    kind, fault = divmod(symbol, FAULTS)
    edits: Matrix = {(s, s): (DELETE_COST, DELETE) for s in STATES}
    if fault != REMOVED:
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for end, before in FOLLOWS.items():
            for start in before:
                if end == kind:
                    edits[start, end] = (extra, KEEP)
                elif end in ROLES:
                    edits[start, end] = (extra + REROLE_COST, REROLE)
    return joined(INSERTIONS, edits)


def compress(sequences: list[list[int]], first_rule: int) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Re-Pair: the sequences in new symbols, and the pair that each new symbol stands for.

    New symbols count from ``first_rule``. The most frequent pair of neighbours is replaced
    first, equal ones in the order of their symbols, until no pair occurs twice.
    """
    text = np.concatenate([np.array([*s, -1], np.int64) for s in sequences])
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        width = first_rule + len(rules)
        inside = (text[:-1] >= 0) & (text[1:] >= 0)
        pairs, counts = np.unique((text[:-1] * width + text[1:])[inside], return_counts=True)
        if not len(pairs) or counts.max() < 2:
            break
        left, right = divmod(int(pairs[counts.argmax()]), width)
        found = np.flatnonzero((text[:-1] == left) & (text[1:] == right))
        if left == right:  # in a run of equal symbols, every second place begins a pair
            run = np.concatenate([[0], np.cumsum(np.diff(found) != 1)])
            found = found[(found - found[np.searchsorted(run, run)]) % 2 == 0]
        text[found] = width
        text = np.delete(text, found + 1)
        rules.append((left, right))
    ends = np.flatnonzero(text < 0)
    return [part[:-1] for part in np.split(text, ends + 1)[:-1]], rules


class _Conversation:
    """What is known of a conversation up to the rows read so far."""

    def __init__(self, conv_id: int):
        self.conv_id, self.seen = conv_id, set()
        self.first_turn = self.last_turn = None
        self.distinct_turns = 0
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.role = None
        # For every state the grammar can be in: cost, edits and digest of the repaired text.
        self.ways = {START: (0, "", hashlib.sha256())}
        self.rows: list[tuple[str, str]] = []
        self.symbols: list[int] = []

    def add(self, turn: int | None, role: str, text: str) -> None:
        """Count a row's faults and append its symbol."""
        if turn is not None:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.distinct_turns += turn != self.last_turn
            self.last_turn = turn
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.role = role
        content = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = SOUND
        if not _WORD.search(text):
            fault = REMOVED
            self.counts["blank"] += 1
        elif content in self.seen:
            fault = REMOVED
            self.counts["duplicate"] += 1
        elif not _ENDED.search(text):
            fault = TRUNCATED
            self.counts["truncated"] += 1
        self.seen.add(content)
        self.symbols.append({"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role[:1], START) * FAULTS + fault)
        self.rows.append((role, text))

    def advance(self, compressed: list[int], matrices: dict[int, Matrix], last: bool) -> None:
        """Go on from every state over the collected rows; after the last row, end complete."""
        # Ways that began apart keep their order, so a rank stands for the letters so far.
        order = sorted(self.ways, key=lambda s: flat(self.ways[s][1])) if len(self.ways) > 1 else list(self.ways)
        reached: dict[int, tuple[int, int, Rope]] = {}
        steps = [matrices[s] for s in compressed] + ([INSERTIONS] if last else [])
        for rank, start in enumerate(order):
            here: Matrix = {(start, start): (self.ways[start][0], "")}
            for step in steps:
                here = joined(here, step)
            for (_, end), (cost, rope) in here.items():
                if end not in reached or cost < reached[end][0]:
                    reached[end] = cost, rank, rope
        if last:  # complete states are alike, so the better of them is the only way
            chosen = min((s for s in COMPLETE if s in reached), key=lambda s: (reached[s][0], reached[s][1], flat(reached[s][2])))
            reached = {chosen: reached[chosen]}
        ways = {}
        for end, (cost, rank, rope) in reached.items():
            start = order[rank]
            _, before, digest = self.ways[start]
            ways[end] = cost, (before, rope), self._written(digest.copy(), start, flat(rope))
        self.ways, self.rows, self.symbols = ways, [], []

    def _written(self, digest, state: int, audit: str):
        """Add the messages that the edits leave to the digest of those before."""
        rows, out = iter(self.rows), []
        fresh = state == START
        for edit in audit:
            role, text = ("", "") if edit == INSERT else next(rows)
            if edit == DELETE:
                continue
            if edit == KEEP:
                state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[:1]]
            else:
                state = ASSISTANT if state == USER else USER
                role = ROLES[state]
            out.append(f"{role}:{text}" if fresh else f"\n{role}:{text}")
            fresh = False
        digest.update("".join(out).encode())
        return digest

    def result(self) -> tuple:
        """The row that describes the whole conversation."""
        ((cost, audit, digest),) = self.ways.values()
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns
        return (self.conv_id, gaps, *self.counts.values(), cost, flat(audit), digest.hexdigest())


SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _solve(parts: list[tuple[_Conversation, bool]]) -> None:
    """Advance conversations over their collected rows, with one grammar for all of them."""
    distinct = {tuple(c.symbols): None for c, _ in parts}
    symbols = FAULTS * len(STATES)
    compressed, rules = compress([list(s) for s in distinct], symbols)
    matrices = {s: row_matrix(s) for s in range(symbols)}
    for number, (left, right) in enumerate(rules, symbols):
        matrices[number] = joined(matrices[left], matrices[right])
    short = dict(zip(distinct, compressed, strict=True))
    for conversation, last in parts:
        conversation.advance(short[tuple(conversation.symbols)].tolist(), matrices, last)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose rows stand together and in order."""
    current: _Conversation | None = None
    waiting: list[tuple[_Conversation, bool]] = []
    held = 0

    def solved() -> pa.RecordBatch:
        _solve(waiting)
        rows = [c.result() for c, last in waiting if last]
        waiting.clear()
        columns = zip(*rows, strict=True) if rows else [()] * 9
        types = [pa.int64()] * 7 + [pa.string()] * 2
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in words.slices(batches, "text"):
        for conv_id, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    waiting.append((current, True))
                if held > words.BATCH_BYTES:
                    yield solved()
                    held = 0
                current = _Conversation(conv_id)
            elif len(current.symbols) >= SEGMENT_ROWS or held > 2 * words.BATCH_BYTES:
                waiting.append((current, False))
                yield solved()
                held = 0
            current.add(turn, role or "", text or "")
            held += len(text or "") + 200
    if current is not None:
        waiting.append((current, True))
        yield solved()


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the result.

    ``rows`` have ``conv_id, turn, role, text``; other columns are ignored. They are taken by
    turn, null turns first, equal turns by role and text. Returns ``conv_id``, ``gaps`` (turns
    missing between the first and the last), ``blank``, ``duplicate`` and ``truncated`` (rows
    whose first fault it is), ``illegal`` (neighbours whose roles don't follow each other),
    ``cost``, ``audit`` (the edits' letters; of equally cheap ones the first in ASCII order)
    and ``repaired_sha256`` (of ``role:text`` lines). Null roles and texts count as empty.
    Rows without ``conv_id`` form one conversation. An empty table gives no rows.

    A conversation's rows meet in one task, since its digest needs them in order, but they pass
    through: besides the edits, 16 bytes a row to know repeats by and at most ``SEGMENT_ROWS``
    rows are held.
    """
    order = ["conv_id", "turn", "role", "text"]
    return rows.select(*order).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_repair, SCHEMA)
