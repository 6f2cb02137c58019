"""Secret scanning with a trigram index over each block of documents.

From every rule's regular expression a Boolean trigram query is derived: which three-character
pieces any match must contain. Each Arrow batch of texts is indexed by the trigrams that some rule
asks for; the postings are intersected, and only the documents left are searched with the
expression itself. A rule without mandatory trigrams searches every text. Trigrams are compared in
lower case, so a query can only let too many documents through, never too few.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_STRINGS = 64
BLOCK = 1 << 20


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``least``: characters that ``group`` of a match needs; others are dropped."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    flags: int = re.ASCII


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         8, 2, re.ASCII | re.IGNORECASE),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    # Up to the END line or, without one, to the end of the lines that look like a key.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]|-(?!----))*-----END [A-Z ]*PRIVATE KEY-----|"
                        r"(?:\s+[A-Za-z0-9+/]{40,}=*)*(?:\s+[A-Za-z0-9+/]+=+)?)"),
)


def strings(parsed) -> set[str] | None:
    """All strings that a parsed expression matches, or None if they are many or unbounded."""
    out = {""}
    for kind, arg in parsed:
        if kind is op.LITERAL:
            step = {chr(arg).lower()}
        elif kind is op.IN:
            step = {chr(a).lower() for k, a in arg if k is op.LITERAL}
            step = step if all(k is op.LITERAL for k, _ in arg) else None
        elif kind is op.SUBPATTERN:
            step = strings(arg[-1])
        elif kind is op.BRANCH:
            parts = [strings(p) for p in arg[1]]
            step = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT and arg[:2] == (0, 1):
            step = strings(arg[2])
            step = step if step is None else step | {""}
        else:
            return None
        if step is None or len(out) * len(step) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in step}
    return out


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The trigrams any match contains: every clause must hold; a clause holds if all trigrams of
    one of its alternatives occur. An empty list means that nothing can be ruled out."""
    clauses, run = [], []

    def close() -> None:
        found = strings(run)
        if found and all(len(s) >= 3 for s in found):
            clauses.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(found)])
        run.clear()

    for piece in _parser.parse(pattern):
        if strings([*run, piece]) is None:
            close()
        if strings([piece]) is not None:
            run.append(piece)
    close()
    return clauses


class Scanner:
    """Finds the spans of all rules in blocks of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.found = [re.compile(r.pattern, r.flags) for r in rules]
        self.queries = [trigram_query(r.pattern) for r in rules]
        self.trigrams = sorted({t for q in self.queries for clause in q for alt in clause for t in alt})
        self.slot = np.zeros(1 << 24, dtype=np.uint16)
        for i, t in enumerate(self.trigrams):
            a, b, c = t.encode("latin-1")
            self.slot[a << 16 | b << 8 | c] = i + 1

    def postings(self, texts: pa.LargeStringArray) -> dict[str, np.ndarray]:
        """Which rows hold each indexed trigram, as one flag for each row."""
        out = {t: np.zeros(len(texts), dtype=bool) for t in self.trigrams}
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if not len(texts) or texts.buffers()[2] is None:
            return out
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
        for start in range(int(offsets[0]), int(offsets[-1]) - 2, BLOCK):
            part = data[start:min(start + BLOCK + 2, int(offsets[-1]))]
            low = np.frombuffer(part.tobytes().lower(), dtype=np.uint8).astype(np.int32)
            slots = self.slot[low[:-2] << 16 | low[1:-1] << 8 | low[2:]]
            at = np.flatnonzero(slots)
            row = np.searchsorted(offsets, at + start, side="right") - 1
            inside = at + start + 2 < offsets[row + 1]
            hits = np.unique(slots[at[inside]].astype(np.int64) * len(texts) + row[inside])
            for s, r in zip(hits // len(texts), hits % len(texts)):
                out[self.trigrams[s - 1]][r] = True
        return out

    def candidates(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        """For each rule, the rows whose trigrams allow a match."""
        has = self.postings(texts)
        every = np.ones(len(texts), dtype=bool)
        return [np.flatnonzero(np.logical_and.reduce(
            [every, *(np.logical_or.reduce([np.logical_and.reduce([has[t] for t in alt]) for alt in clause])
                      for clause in query)])) for query in self.queries]

    def spans(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """For each text its (start, rule number, end) in code points, sorted."""
        texts = texts.cast(pa.large_string()).fill_null("")
        out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        chosen = self.candidates(texts)
        rows: dict[int, str] = {}
        for k, (rule, find) in enumerate(zip(self.rules, self.found)):
            for r in chosen[k]:
                text = rows.get(r)
                if text is None:
                    text = rows[r] = texts[int(r)].as_py()
                out[r] += [(m.start(), k, m.end()) for m in find.finditer(text)
                           if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [sorted(x) for x in out]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and ``found``: an array of (kind, start, end) for each row of ``docs``.

    Offsets count code points, the end is exclusive, and spans are ordered by start, then by the
    order of ``rules``. A null text has no spans. Other columns are neither read nor kept.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            found = [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in x]
                     for x in scanner.spans(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, span)], ["doc_id", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, found array<struct<kind: string, start: bigint, end: bigint>>")


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[kind]``; all rows and columns stay.

    Overlapping secrets are replaced together, under the name of the first.
    """

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for texts in batches:
            spans = scanner.spans(texts)
            yield pa.array([t.as_py() if not s else hide(t.as_py(), s, rules) for t, s in zip(texts, spans)], pa.string())

    return docs.withColumn("text", clean("text"))


def hide(text: str, spans: list[tuple[int, int, int]], rules: tuple[Rule, ...]) -> str:
    parts, at = [], 0
    for start, k, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{rules[k].kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
