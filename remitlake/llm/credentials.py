"""Secret scans with credential formats learned by grammar inference.

Fixed patterns find the known kinds of credentials. Their values, labelled by kind, form a prefix tree
over character classes; states whose outgoing frequencies don't differ significantly are merged, which
leaves a small probabilistic automaton per kind. Every other token with letters and digits is then
scored by the likelihood of its format, and reported when it looks like the labelled values.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.config import work_dir
from remitlake.llm.schemas import extended, sliced

# Kinds in order of report, their patterns, the group that holds the value, and its least length.
KINDS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
# Literal text that a match must hold, in lower case: most texts hold none, and skip the pattern.
NEEDED = {"assign": ["password", "passwd", "secret", "token", "apikey", "api_key"], "access": ["akia"]}
# Whole runs of the characters that labelled values have, as short as those, with a letter and a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{6,}")
SAMPLE = 2000  # labelled values per kind that the automata are learned from
LONGEST = 256  # characters of a value that they are learned from


@dataclass
class State:
    """A state of the automaton: texts that ended here, and arrivals and successor per symbol."""
    ends: int = 0
    taken: dict[str, int] = field(default_factory=dict)
    to: dict[str, int] = field(default_factory=dict)

    def visits(self) -> int:
        return self.ends + sum(self.taken.values())


# Characters of one class count as one symbol; others stand for themselves.
CLASSES = {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}
SYMBOLS = str.maketrans({c: symbol for symbol, chars in CLASSES.items() for c in chars})


class Automaton:
    """A probabilistic automaton inferred from examples by merging compatible prefix-tree states."""

    def __init__(self, examples: list[str], confidence: float = 0.05):
        self.slack = math.sqrt(0.5 * math.log(2 / confidence))
        self.states = [State()]
        for text in examples:
            at = 0
            for symbol in text.translate(SYMBOLS):
                state = self.states[at]
                state.taken[symbol] = state.taken.get(symbol, 0) + 1
                if symbol not in state.to:
                    state.to[symbol] = len(self.states)
                    self.states.append(State())
                at = state.to[symbol]
            self.states[at].ends += 1
        self._merge_states()
        scores = sorted(self.score(x) for x in examples)
        self.least = scores[len(scores) // 50] if scores else 0.0  # 98 of 100 examples reach it

    def _merge_states(self) -> None:
        settled = [0]
        border = [(0, s) for s in sorted(self.states[0].to)]
        while border:
            source, symbol = border.pop(0)
            state = self.states[source].to[symbol]
            if state in settled:
                continue
            twin = next((s for s in settled if self._compatible(s, state)), None)
            if twin is None:
                settled.append(state)
                border += [(state, s) for s in sorted(self.states[state].to)]
            else:
                self.states[source].to[symbol] = twin
                self._fold(twin, state)
                border += [(s, x) for s in settled for x in sorted(self.states[s].to)
                           if self.states[s].to[x] not in settled and (s, x) not in border]

    def _compatible(self, a: int, b: int) -> bool:
        """No frequency after a differs from that after b by more than chance allows, here or below."""
        todo = [(a, b)]
        while todo:
            x, y = (self.states[i] for i in todo.pop())
            n, m = x.visits(), y.visits()
            if not n or not m:
                continue
            most = self.slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(x.ends / n - y.ends / m) > most:
                return False
            for s in x.taken.keys() | y.taken.keys():
                if abs(x.taken.get(s, 0) / n - y.taken.get(s, 0) / m) > most:
                    return False
                if s in x.to and s in y.to:
                    todo.append((x.to[s], y.to[s]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the subtree below `state` to the states reached from `into`."""
        todo = [(into, state)]
        while todo:
            a, b = todo.pop()
            x, y = self.states[a], self.states[b]
            x.ends += y.ends
            for s, n in y.taken.items():
                x.taken[s] = x.taken.get(s, 0) + n
                if s in x.to:
                    todo.append((x.to[s], y.to[s]))
                else:
                    x.to[s] = y.to[s]

    def score(self, text: str) -> float:
        """Mean log2 probability per symbol; minus infinity for a text the automaton can't produce."""
        at, total = 0, 0.0
        for symbol in text.translate(SYMBOLS):
            state = self.states[at]
            if symbol not in state.taken:
                return -math.inf
            total += math.log2(state.taken[symbol] / state.visits())
            at = state.to[symbol]
        state = self.states[at]
        return (total + math.log2(state.ends / state.visits())) / (len(text) + 1) if state.ends else -math.inf


def known(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of all matches of the fixed patterns, by start, then kind."""
    found, lower = [], text.lower()
    for order, (kind, pattern, group, least) in enumerate(KINDS):
        if any(x in lower for x in NEEDED.get(kind, [""])):
            found += [(m.start(), order, m.end(), kind, m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, end, kind, value) for start, _, end, kind, value in sorted(found)]


def learn_formats(df: DataFrame, text_col: str = "text", sample: int = SAMPLE,
                  longest: int = LONGEST) -> dict[str, Automaton]:
    """An automaton per kind with at least 20 distinct values, from at most `sample` values of each
    of up to `longest` characters.

    The values are those with the smallest hashes, so a rerun learns the same.
    """
    spark = df.sparkSession

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = sorted({(k, v) for t in batch[0] for _, _, k, v in known(t.as_py() or "") if len(v) <= longest})
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in values], pa.string()) for i in (0, 1)], ["kind", "value"])

    folder = work_dir(spark, "credentials")
    df.select(F.col(text_col)).mapInArrow(label, "kind string, value string").distinct().write.parquet(folder)
    found = {}
    for kind, *_ in KINDS:
        rows = spark.read.parquet(folder).where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(sample).collect()
        if len(rows) >= 20:
            found[kind] = Automaton([r["value"] for r in rows])
    return found


def scan(text: str, formats: dict[str, Automaton]) -> list[tuple[int, int, str]]:
    """Start, end and kind of all secrets: those known, and tokens of a learned format (`like-<kind>`)."""
    spans = [(start, end, kind) for start, end, kind, _ in known(text)]
    more, at, reach = [], 0, 0
    for m in CANDIDATE.finditer(text) if formats else ():
        value = m[0]
        while at < len(spans) and spans[at][0] < m.end():  # both are in order of their starts
            reach, at = max(reach, spans[at][1]), at + 1
        if reach > m.start():
            continue
        scores = {kind: a.score(value) - a.least for kind, a in formats.items()}
        best = max(scores, key=scores.get)
        if scores[best] >= 0:
            more.append((m.start(), m.end(), f"like-{best}"))
    return sorted(spans + more, key=lambda x: x[0]) if more else spans


def find_secrets(df: DataFrame, formats: dict[str, Automaton], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and `secrets`, an array of (start, end, kind) in characters, end exclusive, for every row.

    Null and empty texts have none. Rows that repeat an id are kept apart; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            spans = [[dict(zip(("start", "end", "kind"), s)) for s in scan(t.as_py() or "", formats)] for t in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(spans, kind)], [id_col, "secrets"])

    chosen = df.select(F.col(id_col).alias(id_col), F.col(text_col).alias("__text"))
    return chosen.mapInArrow(find, extended(chosen.select(id_col).schema, "secrets array<struct<start: long, end: long, kind: string>>"))


def redact(df: DataFrame, formats: dict[str, Automaton], text_col: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by `mark`."""
    place = df.columns.index(text_col)

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for start, end, _ in scan(text, formats) if text else ():
            if end > at:
                parts += [text[at:start], mark] if start >= at else []
                at = end
        return "".join([*parts, text[at:]]) if parts else text

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = pa.array([clean(t.as_py()) for t in batch[place]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], texts, *batch.columns[place + 1:]], batch.schema.names)

    return df.mapInArrow(replace, df.schema)
