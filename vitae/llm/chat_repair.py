"""Repairs the structure of conversations with the cheapest edits, and writes down which.

A sound conversation is empty, or has user and assistant in turns, the assistant last, and
at most one system text before them.  Each turn is kept, given the other role or deleted;
missing turns are inserted with an empty text.  Dynamic programming keeps, after every
turn, the cheapest edits that lead to each place of that pattern.

The edits are written as one letter each, the audit.  Audits that are still in the running
share their beginnings: each is the last of a chain of linked nodes.  Of two equally cheap
audits the first in ASCII order wins.  It is found without spelling them out: every node
has a rolling hash of its whole chain and a link to a far ancestor, so the end of what two
audits have in common takes a logarithmic number of steps.

A conversation streams through its task: no more than its audit, a digest of each turn and
a checksum of what each of four repairs has written so far is held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
UNFINISHED = 1  #: extra cost of a turn that breaks off and isn't deleted
WHITE_SPACE = " \t\n\v\f\r"
PRIME = (1 << 61) - 1

#: Places in a sound conversation: nothing yet, after the system text, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}

RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,"
    " audit string, repaired_sha256 string"
)


class Audits:
    """Strings that share their beginnings, each known by the number of its last node; 0 is the empty one."""

    def __init__(self):
        self.parent, self.far, self.length, self.letter, self.hash = [0], [0], [0], [""], [0]

    def add(self, node: int, letter: str) -> int:
        """The string of ``node`` with one more letter."""
        far, length = self.far[node], self.length
        # The lengths of the far links depend on the place in the string alone, and double as they can.
        even = length[node] - length[far] == length[far] - length[self.far[far]]
        self.parent.append(node)
        self.far.append(self.far[far] if even else node)
        length.append(length[node] + 1)
        self.letter.append(letter)
        self.hash.append((self.hash[node] * 1_000_003 + ord(letter)) % PRIME)
        return len(length) - 1

    def same(self, a: int, b: int) -> bool:
        """Whether two strings of one length are equal; equal hashes are checked letter by letter."""
        if self.hash[a] != self.hash[b]:
            return False
        while a != b:
            if self.letter[a] != self.letter[b]:
                return False
            a, b = self.parent[a], self.parent[b]
        return True

    def cut(self, node: int, length: int) -> int:
        """The first ``length`` letters of a string."""
        while self.length[node] > length:
            far = self.far[node]
            node = far if self.length[far] >= length else self.parent[node]
        return node

    def precedes(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` comes before that of ``b``."""
        shorter = min(self.length[a], self.length[b])
        x, y = self.cut(a, shorter), self.cut(b, shorter)
        if self.same(x, y):
            return self.length[a] < self.length[b]
        while not self.same(self.parent[x], self.parent[y]):
            if self.same(self.far[x], self.far[y]):
                x, y = self.parent[x], self.parent[y]
            else:
                x, y = self.far[x], self.far[y]
        return self.letter[x] < self.letter[y]

    def spell(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.parent[node]
        return "".join(reversed(letters))


class Repair:
    """The cheapest repairs of the turns seen so far, one for each place they can lead to."""

    def __init__(self):
        self.audits = Audits()
        self.best = {START: (0, 0, hashlib.sha256())}  # cost, audit, checksum of the repaired turns
        self.insert_turns()

    def offer(self, best: dict, place: int, source: int, base: tuple, letter: str, extra: int, turn: str | None) -> None:
        """Takes an edit after ``base``, if no cheaper or earlier one leads to ``place``."""
        cost, audit, written = base
        cost, audit = cost + COST[letter] + extra, self.audits.add(audit, letter)
        if place in best:
            other = best[place]
            if other[0] < cost or other[0] == cost and not self.audits.precedes(audit, other[1]):
                return
        if turn is not None:
            written = written.copy()
            written.update((turn if source == START else "\n" + turn).encode())
        best[place] = (cost, audit, written)

    def insert_turns(self) -> None:
        """Adds what inserted turns can lead to, the cheapest first."""
        done = set()
        while left := [place for place in self.best if place not in done]:
            place = min(left, key=lambda p: self.best[p][0])
            done.add(place)
            role, after = EXPECTED[place]
            if after not in done:
                self.offer(self.best, after, place, self.best[place], INSERT, 0, f"{role}:")

    def read(self, role: str, text: str, must_go: bool, unfinished: bool) -> None:
        best = {}
        for place, base in self.best.items():
            self.offer(best, place, place, base, DELETE, 0, None)
            if must_go:
                continue
            expected, after = EXPECTED[place]
            extra = UNFINISHED if unfinished else 0
            self.offer(best, after, place, base, REROLE, extra, f"{expected}:{text}")
            if role[:1] == expected[0]:
                self.offer(best, after, place, base, KEEP, extra, f"{role}:{text}")
            elif place == START and role[:1] == "s":
                self.offer(best, SYSTEM, place, base, KEEP, extra, f"{role}:{text}")
        self.best = best
        self.insert_turns()

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and checksum of the best repair that ends well."""
        first, *others = [self.best[place] for place in (START, ASSISTANT) if place in self.best]
        for other in others:
            if other[0] < first[0] or other[0] == first[0] and self.audits.precedes(other[1], first[1]):
                first = other
        return first[0], self.audits.spell(first[1]), first[2].hexdigest()


class Conversation:
    """Faults and repair of one conversation, whose turns come in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair, self.seen, self.last = conv_id, Repair(), set(), None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.turns, self.first_turn, self.last_turn = 0, None, None

    def read(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        if self.last is not None and self.last + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last = role[:1]
        digest = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
        sign = text.rstrip(WHITE_SPACE)[-1:]
        fault = None
        if not sign:
            fault = "blank"
        elif digest in self.seen:
            fault = "duplicate"
        elif sign not in ".!?":
            fault = "truncated"
        self.seen.add(digest)
        if fault:
            self.counts[fault] += 1
        self.repair.read(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self) -> tuple:
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return self.conv_id, gaps, *self.counts.values(), *self.repair.result()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and repaired text of each conversation in ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are read
    by number, those without one first, equal ones by role and text.  A null role or text
    counts as empty.  ``conversations`` (conv_id) may name more conversations, which are
    reported with no turns.  No rows give no rows.

    The first fault of a turn counts: ``blank`` (no words), ``duplicate`` (role and text came
    before) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``).  ``illegal`` counts
    neighbours whose roles can't follow each other, ``gaps`` the missing turn numbers.
    ``cost`` and ``audit`` tell the edits, and ``repaired_sha256`` is the checksum of the
    repaired turns as lines of ``role:text``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = RESULT.replace(" long", "").replace(" string", "").split(", ")
        current = None
        for batch in batches:
            rows = []
            for conv_id, told, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current.conv_id != conv_id:
                    if current:
                        rows.append(current.row())
                    current = Conversation(conv_id)
                if told:
                    current.read(turn, role, text)
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))
        if current:
            yield pa.RecordBatch.from_pydict({name: [value] for name, value in zip(names, current.row(), strict=True)})

    empty = F.lit("")
    rows = turns.select(
        "conv_id",
        F.lit(True).alias("told"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"),
    )
    if conversations is not None:
        named = conversations.select("conv_id").distinct()
        rows = rows.union(named.select("conv_id", F.lit(False), F.lit(None).cast("long"), empty, empty))
    # Ascending order puts turns without a number first.
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, RESULT)
