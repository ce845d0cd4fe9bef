"""Cheapest repair of damaged conversations, with an audit of every edit.

Chat data should read: perhaps a system turn, then user and assistant in
turn.  Real logs have turns that are empty, repeated, cut off, missing or
given to the wrong speaker.  ``repair_conversations`` finds the cheapest
edits that give each conversation a legal order.

The search goes through the turns once and keeps, for each place in the legal
order, the cheapest edits that lead there.  These lists of edits begin alike,
so they are kept as nodes of a tree: a node is one edit and knows its
ancestors 1, 2, 4, ... steps up and a hash of all edits so far.  Of two
equally cheap lists the alphabetically first wins.  The place where they part
is found by jumping up the tree while the hashes differ, so a comparison
takes logarithmic time however long the conversation is.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from playmart.llm.annotate import quoted

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a truncated turn costs if it stays.
TRUNCATED_COST = 5

START, SYSTEM, USER, ASSISTANT = range(4)
#: The place in the legal order after a turn, by the place before it and the turn's role initial.
FOLLOWS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (ASSISTANT, "u"): USER,
    (USER, "a"): ASSISTANT,
}
SPEAKERS = {USER: "user", ASSISTANT: "assistant"}

_HASH_BASE, _HASH_PRIME = 1_000_003, (1 << 61) - 1
_LAST_CHARACTER = re.compile("([^\x20\x09-\x0d])[\x20\x09-\x0d]*\\Z")

RESULT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired array<struct<role string, text string>>"
)


def spoken_next(place: int) -> int:
    """The place after a turn of the speaker whose turn it is."""
    return ASSISTANT if place == USER else USER


class EditTree:
    """Lists of edits that share their beginnings.  Node 0 is the empty list."""

    def __init__(self):
        self.edits, self.hashes, self.depths = [""], [0], [0]
        self.ancestors: list[tuple[int, ...]] = [()]
        self.proven: set[tuple[int, int]] = set()

    def add(self, parent: int, edit: str) -> int:
        """The list of ``parent`` with one more edit."""
        up, k = [parent], 0
        while len(further := self.ancestors[up[k]]) > k:
            up.append(further[k])
            k += 1
        self.edits.append(edit)
        self.hashes.append((self.hashes[parent] * _HASH_BASE + ord(edit)) % _HASH_PRIME)
        self.depths.append(self.depths[parent] + 1)
        self.ancestors.append(tuple(up))
        return len(self.edits) - 1

    def at_depth(self, node: int, depth: int) -> int:
        """The first ``depth`` edits of a list."""
        while steps := self.depths[node] - depth:
            node = self.ancestors[node][steps.bit_length() - 1]
        return node

    def equal(self, x: int, y: int) -> bool:
        """Whether two lists of the same length are equal.  Equal hashes are proven edit by edit, once."""
        if x == y:
            return True
        if self.hashes[x] != self.hashes[y]:
            return False
        way = []
        while x != y and (x, y) not in self.proven:
            if self.edits[x] != self.edits[y]:
                return False
            way.append((x, y))
            x, y = self.ancestors[x][0], self.ancestors[y][0]
        self.proven.update(way)
        return True

    def before(self, x: int, edit_x: str, y: int, edit_y: str) -> bool:
        """Whether list ``x`` with ``edit_x`` added comes before list ``y`` with ``edit_y`` added."""
        shared = min(self.depths[x], self.depths[y])
        a, b = self.at_depth(x, shared), self.at_depth(y, shared)
        if self.equal(a, b):
            after = lambda node, edit: edit if self.depths[node] == shared else self.edits[self.at_depth(node, shared + 1)]
            return after(x, edit_x) < after(y, edit_y)
        for k in reversed(range(len(self.ancestors[a]))):
            if k < len(self.ancestors[a]) and not self.equal(self.ancestors[a][k], self.ancestors[b][k]):
                a, b = self.ancestors[a][k], self.ancestors[b][k]
        return self.edits[a] < self.edits[b]

    def text(self, node: int) -> str:
        """All edits of a list in order."""
        out = []
        while node:
            out.append(self.edits[node])
            node = self.ancestors[node][0]
        return "".join(reversed(out))


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits of the best repair of some turns, given as (role initial, fault)."""
    tree = EditTree()
    best = {START: (0, 0)}  # by place: cost and list of edits

    def offer(found: dict, place: int, cost: int, node: int, edit: str) -> None:
        known = found.get(place)
        if known is None or cost < known[0] or cost == known[0] and tree.before(node, edit, known[1], known[2]):
            found[place] = (cost, node, edit)

    def with_inserts() -> None:
        # More than two inserts in a row lead nowhere new.
        for place in (START, SYSTEM, ASSISTANT, USER):
            if place in best:
                cost, node = best[place][0] + COSTS[INSERT], best[place][1]
                known = best.get(spoken_next(place))
                if known is None or cost < known[0] or cost == known[0] and tree.before(node, INSERT, tree.ancestors[known[1]][0], tree.edits[known[1]]):
                    best[spoken_next(place)] = (cost, tree.add(node, INSERT))

    for initial, fault in turns:
        with_inserts()
        found: dict[int, tuple[int, int, str]] = {}
        for place, (cost, node) in best.items():
            offer(found, place, cost + COSTS[DELETE], node, DELETE)
            if fault not in ("blank", "duplicate"):
                stays = cost + (TRUNCATED_COST if fault == "truncated" else 0)
                if (place, initial) in FOLLOWS:
                    offer(found, FOLLOWS[place, initial], stays + COSTS[KEEP], node, KEEP)
                offer(found, spoken_next(place), stays + COSTS[REROLE], node, REROLE)
        best = {place: (cost, tree.add(node, edit)) for place, (cost, node, edit) in found.items()}
    with_inserts()
    cost, node = best[START]
    if ASSISTANT in best:
        other, end = best[ASSISTANT]
        if other < cost or other == cost and tree.text(end) < tree.text(node):
            cost, node = other, end
    return cost, tree.text(node)


def first_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    seen, out = set(), []
    for turn in turns:
        last = _LAST_CHARACTER.search(turn[1])
        out.append("blank" if not last else "duplicate" if turn in seen else "truncated" if last[1] not in ".!?" else None)
        seen.add(turn)
    return out


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) that are left when the edits of an audit are made."""
    place, rest, out = START, iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        place = FOLLOWS[place, role[:1]] if edit == KEEP else spoken_next(place)
        out.append((role if edit == KEEP else SPEAKERS[place], text))
    return out


def _repair(turns: list[dict]) -> dict:
    told = [(t["role"], t["text"]) for t in turns]
    numbers = {t["turn"] for t in turns} - {None}
    faults = first_faults(told)
    initials = [role[:1] for role, _ in told]
    cost, audit = cheapest_edits(list(zip(initials, faults)))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(told, audit)],
    }


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The cheapest legal form of each conversation: one row with ``conv_id`` and what was found and done.

    Turns are read by number, null first; turns of the same number by role
    and text.  A legal conversation has perhaps a system turn, then user and
    assistant in turn, ending with the assistant; or no turn at all.  Roles
    go by their first letter.

    * ``gaps``: missing turn numbers between the first and the last.
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no
      visible character; role and text as in an earlier turn; no ``.``,
      ``!`` or ``?`` at the end.
    * ``illegal``: neighbours whose roles can't follow each other.
    * ``cost`` and ``audit``: the edits in order.  K keeps a turn (0), R gives
      it to the speaker whose turn it is (1), D deletes it (2; blank and
      duplicate turns must go), I inserts an empty turn (5).  A truncated turn
      that stays adds 5.  Of equally cheap audits the alphabetically first wins.
    * ``repaired``: role and text of each turn after the edits.

    A null role or text counts as empty.  Rows without a conversation id form
    one conversation.  Repeated rows are duplicates; other columns are not
    read.  A conversation is one row of the result, so one task holds it whole.
    """
    filled = lambda name: F.coalesce(F.col(quoted(name)).cast("string"), F.lit(""))
    rows = turns.select(
        F.col(quoted(conversation)).alias("conv_id"),
        F.struct(F.col(quoted(turn)).cast("bigint").alias("turn"), filled(role).alias("role"), filled(text).alias("text")).alias("told"),
    )
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("turns"))
    schema = StructType([StructField("conv_id", grouped.schema["conv_id"].dataType), *StructType.fromDDL(RESULT)])
    arrow = to_arrow_schema(schema)

    def repair(batches):
        for batch in batches:
            found = [_repair(told.as_py()) for told in batch.column(1)]
            columns = [pa.array([x[field.name] for x in found], field.type) for field in list(arrow)[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=arrow)

    return grouped.mapInArrow(repair, schema)
