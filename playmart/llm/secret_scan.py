"""Finding credentials in documents with a trigram index.

Running every pattern over every document is slow, and nearly all of it
finds nothing.  Each task therefore indexes its documents by trigram and
asks the index first: a rule's pattern is turned into a Boolean query of
the trigrams that any match must hold, the postings are intersected or
united, and only the documents left are searched with the pattern.  A
rule whose pattern forces no trigram is searched in every document.

The index covers the trigrams that some rule asks for, so its size
depends on the rules and the task's documents alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _constants as ops
from re import _parser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.annotate import annotate
from playmart.llm.text_arrays import LOWER, slices, text_bytes

RESULT = "array<struct<kind string, start int, end int>>"

#: A query is None (every document), a trigram, or ("and" | "or", queries).
Query = None | str | tuple


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of a group of the match."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: Assigned credentials, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)
#: A private key up to its END line.  Without one, the lines of key characters that follow, with the header lines before
#: them; line ends may be escaped and lines quoted, as in JSON and source code.
_LINE_END = r"""(?:\\++[nr]|[\s"'+>])++"""
_HEADER = r"[A-Za-z][A-Za-z0-9-]*+:(?:[^\n\r\\-]|-(?!----)|\\(?![\\nr]))*+"
_KEY_LINE = r"(?:[A-Za-z0-9+/=]|\\/){24,}+"
_LAST_LINE = r"""[A-Za-z0-9+/=]++(?=[\x20\t\r]*+(?:\Z|[\n"'\\]))"""
PRIVATE_KEY = (
    r"-----BEGIN ([A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?)-----"
    r"(?:(?:[^-]|-(?!----(?:BEGIN|END) ))*+-----END \1-----"
    rf"|(?:{_LINE_END}{_HEADER})*+(?:{_LINE_END}{_KEY_LINE})++(?:(?![\x20\t\r]*+\n[\x20\t\r]*+\n){_LINE_END}{_LAST_LINE})?)?"
)
#: Private key blocks, signed web tokens, and tokens of code hosts and chat services.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"github_pat_[A-Za-z0-9_]{22,}|ghp_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES


def _join(kind: str, queries: Iterable[Query]) -> Query:
    parts = list(dict.fromkeys(queries))
    if kind == "or" and None in parts:
        return None
    parts = [q for q in parts if q is not None]
    return None if not parts else parts[0] if len(parts) == 1 else (kind, tuple(parts))


def _trigrams(text: str) -> Query:
    raw = text.lower().encode()
    return _join("and", [raw[i : i + 3].decode("latin-1") for i in range(len(raw) - 2)])


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of a pattern must hold.

    Literal runs give their trigrams, alternatives are united, and what a
    repeat may leave out is not asked for.
    """

    def of(parts) -> Query:
        found, run = [], ""
        for op, value in [*parts, (None, None)]:
            if op is ops.LITERAL:
                run += chr(value)
                continue
            found.append(_trigrams(run))
            run = ""
            if op is ops.SUBPATTERN:
                found.append(of(value[3]))
            elif op is ops.BRANCH:
                found.append(_join("or", [of(x) for x in value[1]]))
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] > 0:
                found.append(of(value[2]))
        return _join("and", found)

    return of(_parser.parse(pattern))


def _asked(query: Query) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(_asked, query[1])) if query else set()


class TrigramIndex:
    """Which documents of a shard hold each of the given trigrams, in any case."""

    def __init__(self, trigrams: Sequence[str]):
        self.trigrams = sorted(trigrams)
        self.table = np.zeros(1 << 24, np.uint8 if len(trigrams) < 256 else np.uint16)
        for number, gram in enumerate(self.trigrams, 1):
            a, b, c = gram.encode("latin-1")
            self.table[a | b << 8 | c << 16] = number

    def postings(self, raw: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        low = LOWER[raw].astype(np.uint32)
        numbers = self.table[low[:-2] | low[1:-1] << 8 | low[2:] << 16] if len(low) > 2 else np.empty(0, np.uint8)
        places = np.flatnonzero(numbers)
        docs = np.searchsorted(offsets, places, "right") - 1
        numbers = numbers[places]
        whole = places + 3 <= offsets[docs + 1]
        found = np.zeros((len(self.trigrams) + 1, len(offsets) - 1), bool)
        found[numbers[whole], docs[whole]] = True
        return dict(zip(self.trigrams, found[1:]))


def candidates(query: Query, postings: dict[str, np.ndarray], count: int) -> np.ndarray:
    """Documents of the shard that fulfil a query, as a mask."""
    if query is None:
        return np.ones(count, bool)
    if isinstance(query, str):
        return postings[query]
    masks = [candidates(q, postings, count) for q in query[1]]
    return np.logical_and.reduce(masks) if query[0] == "and" else np.logical_or.reduce(masks)


def find_secrets(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every secret of every whole text.

    Returns ``row`` (the columns in ``keep``) and ``found``, the spans as
    (kind, start, end) in code points with the end exclusive, by start and
    then in the order of the rules.  Matches of one rule never overlap, and
    those shorter than the rule allows are dropped.  Spans of different
    rules may overlap.  A null or empty text has no spans.
    """
    rules = tuple(rules)
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = sorted(set().union(*map(_asked, queries)))
    state: dict = {}

    def scan(texts):
        if not state:
            state.update(index=TrigramIndex(trigrams), patterns=[re.compile(r.pattern) for r in rules])
        raw, offsets = text_bytes(texts)
        out: list = []
        for i, j in slices(offsets):
            own = offsets[i : j + 1] - offsets[i]
            part = raw[offsets[i] : offsets[j]]
            postings = state["index"].postings(part, own)
            spans: list[list] = [[] for _ in range(j - i)]
            decoded: dict[int, str] = {}
            for number, (rule, pattern) in enumerate(zip(rules, state["patterns"])):
                for d in np.flatnonzero(candidates(queries[number], postings, j - i)).tolist():
                    if d not in decoded:
                        decoded[d] = part[own[d] : own[d + 1]].tobytes().decode("utf-8", "replace")
                    for m in pattern.finditer(decoded[d]):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            spans[d].append((m.start(), number, m.end()))
            out += [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(s)] for s in spans]
        return out

    return annotate(docs, text, keep, RESULT, scan)


def redact(text: str, spans: str, mask: str = "[secret]"):
    """SQL column: the text with every found span, or run of overlapping spans, replaced by ``mask``."""
    # The state holds the text so far and the end of what has been copied or masked.
    whole, found = F.col(text), F.col(spans)
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state, span):
        fresh = span["start"] >= state["at"]
        gap = F.substring(whole, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.when(fresh, F.concat(state["done"], gap, F.lit(mask))).otherwise(state["done"]).alias("done"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    rest = lambda state: F.concat(state["done"], F.substring(whole, state["at"] + 1, F.length(whole)))
    return F.when(F.size(found) > 0, F.aggregate(found, start, step, rest)).otherwise(whole)
