"""Benchmark contamination by q-gram counting and banded alignment.

A text that holds a passage of n characters with at most k edits shares at least n - q + 1 - k * q of
its q-grams, on diagonals (place in the text minus place in the passage) at most k apart. Shared
q-grams are counted in overlapping bands of diagonals, bands that reach the bound are kept, and an
alignment within the band decides. Short passages have shorter q-grams, so that the bound is one at least.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.llm.schemas import extended, sliced
from remitlake.llm.words import LOWER, distinct, mix

Q = 8  # the longest q-grams
EDITS = 0.1  # edits allowed per character of a passage
ITEM_BYTES = 8 << 20  # passages that a task holds at a time; larger benchmarks are searched in turns
PIECE = 1 << 20  # characters of a text that are searched together
SHORT_PIECE = 1 << 16  # for shorter q-grams, which texts hold more often
BITS = 20
_STEP = np.uint64(0x100000001B3)
_HIT = np.int64(1 << 40)  # one edit, above any place in a piece


def letters(text: bytes | None) -> np.ndarray:
    """Code points in lower case (A-Z only), with one space between words."""
    return np.frombuffer(b" ".join((text or b"").translate(LOWER).split()).decode("utf-8", "replace").encode("utf-32-le"), np.uint32)


def qgrams(chars: np.ndarray, q: int = Q) -> np.ndarray:
    """One hash for each run of q characters, put together from runs of one, two, four and so on."""
    n = len(chars) - q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    part, total, width, done = chars.astype(np.uint64), None, 1, 0
    while True:
        if q & width:
            own = part[done: done + n]
            total = own if total is None else total * _STEP ** np.uint64(width) + own
            done += width
        if done == q:
            return mix(total)
        part = part[:-width] * _STEP ** np.uint64(width) + part[width:]
        width *= 2


def edits_allowed(length: int) -> int:
    return int(length * EDITS)


def gram_width(length: int) -> int:
    """The longest q, up to Q, of which a passage with the most edits still shares a q-gram."""
    return min(Q, length // (edits_allowed(length) + 1))


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> tuple[int, int, int] | None:
    """Least edits between the item and any stretch of the text on diagonals low..high: edits,
    start and end, or None when they are more than `most`."""
    width = high - low + 1
    cost = np.arange(low, high + 1, dtype=np.int64)  # edits, and below them the place where the stretch starts
    cost[(cost < 0) | (cost > len(text))] = _HIT * (len(item) + 1)
    steps = np.arange(width, dtype=np.int64) * _HIT
    padded = np.full(len(item) + width, 0xFFFFFFFF, np.uint32)
    start = max(0, low)
    part = text[start: low + len(padded)]
    padded[start - low: start - low + len(part)] = part
    for i, char in enumerate(item):
        if i % 16 == 0 and cost.min() >= _HIT * (most + 1):
            return None
        swap = cost + (padded[i: i + width] != char) * _HIT
        swap[:-1] = np.minimum(swap[:-1], cost[1:] + _HIT)
        cost = np.minimum.accumulate(swap - steps) + steps
    ends = np.arange(low, high + 1) + len(item)
    cost[(ends > len(text)) | (ends < 0)] = _HIT * (len(item) + 1)
    best = int(np.argmin(cost))
    return (int(cost[best] // _HIT), int(cost[best] % _HIT), int(ends[best])) if cost[best] < _HIT * (most + 1) else None


@dataclass
class Passages:
    """Passages with an index of their q-grams, of a width that suits them all."""
    ids: list
    texts: list[np.ndarray]
    q: int = Q

    def __post_init__(self):
        lengths = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.array([edits_allowed(n) for n in lengths.tolist()], np.int64)
        self.bound = lengths - self.q + 1 - self.edits * self.q
        grams = [qgrams(t, self.q) for t in self.texts]
        flat = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*map(np.arange, map(len, grams)), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.grams, times = distinct(flat)
        self.first = np.append(0, np.cumsum(times))
        self.seen = np.zeros(1 << BITS, bool)
        self.seen[self.grams >> np.uint64(64 - BITS)] = True
        self.longest = int((lengths + self.edits).max(initial=0))

    def _search(self, text: np.ndarray) -> list[tuple[int, int, int, int]]:
        grams = qgrams(text, self.q)
        at = np.flatnonzero(self.seen[grams >> np.uint64(64 - BITS)])
        gram = np.searchsorted(self.grams, grams[at])
        same = self.grams[np.minimum(gram, len(self.grams) - 1)] == grams[at]
        at, gram = at[same], gram[same]
        low, count = self.first[gram], self.first[gram + 1] - self.first[gram]
        post = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        items = self.item[post]
        hopeful = (np.bincount(items, minlength=len(self.texts)) >= self.bound)[items]
        if not hopeful.any():
            return []
        items, places = items[hopeful], self.place[post[hopeful]]
        diagonal = np.repeat(at, count)[hopeful] - places
        bands = (diagonal + self.longest) // (self.edits[items] + 1)
        size = np.int64(len(text) + 2 * self.longest + 2)
        shared, times = distinct(np.concatenate([items * size + bands, items * size + bands - 1]))
        item, band = shared // size, shared % size
        enough = times >= self.bound[item]
        found = []
        order = np.argsort(items, kind="stable")
        first, last = (np.searchsorted(items[order], item[enough], side) for side in ("left", "right"))
        for i, b, low, high in zip(item[enough].tolist(), band[enough].tolist(), first.tolist(), last.tolist()):
            hits = order[low:high]
            within = hits[(bands[hits] == b) | (bands[hits] == b + 1)]
            if len(distinct(places[within])[0]) < self.bound[i]:
                continue  # some were one q-gram that the text repeats
            k, passage = int(self.edits[i]), self.texts[i]
            for start in distinct(diagonal[within])[0].tolist():
                if start >= 0 and np.array_equal(text[start: start + len(passage)], passage):
                    found.append((i, start, start + len(passage), 0))
                    break
            else:
                first = b * (k + 1) - self.longest
                hit = align(passage, text, first - k, first + 3 * k + 1, k)
                if hit:
                    found.append((i, hit[1], hit[2], hit[0]))
        return found

    def search(self, text: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Item, start, end and edits of every place that holds a passage; where places of one item
        overlap, the one with fewest edits."""
        piece = PIECE if self.q == Q else SHORT_PIECE
        found, step = set(), piece - self.longest
        for start in range(0, max(1, len(text) - self.longest), max(step, self.longest + 1)):
            found |= {(i, s + start, e + start, k) for i, s, e, k in self._search(text[start: start + max(piece, 2 * self.longest + 1)])}
        kept: list[tuple[int, int, int, int]] = []
        for hit in sorted(found, key=lambda x: (x[0], x[1], x[3])):
            last = kept[-1] if kept else None
            if last and last[0] == hit[0] and hit[1] < last[2]:
                if hit[3] < last[3]:
                    kept[-1] = hit
            else:
                kept.append(hit)
        return kept


def by_width(ids: list, texts: list[np.ndarray], shortest: int) -> list[Passages]:
    """Indexes of the passages that have at least `shortest` characters, one per width of q-grams."""
    groups: dict[int, list[int]] = {}
    for i, text in enumerate(texts):
        if len(text) >= max(1, shortest):
            groups.setdefault(gram_width(len(text)), []).append(i)
    return [Passages([ids[i] for i in group], [texts[i] for i in group], q) for q, group in sorted(groups.items())]


def contaminated(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", shortest: int = 8) -> DataFrame:
    """One row for each place where a text holds a benchmark passage, exactly or with few edits.

    Returns the id, `item_id`, `edits`, and `start` and `end` in characters of the text once A-Z are
    lower-cased and white space is reduced to single spaces. One edit is allowed for each ten characters.
    A passage of fewer than `shortest` characters, such as a one-word answer, says nothing about a text that holds
    it and isn't searched for, unless `shortest` is set lower. Null and empty texts hold nothing. Rows that repeat an id each give their own results; other input columns are ignored.
    """
    spark = df.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("binary").alias("text")).where("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    turns = -(-int(total) // ITEM_BYTES)
    texts = df.select(F.col(id_col).alias(id_col), F.col(text_col).cast("binary").alias("__text")).where(F.col("__text").isNotNull())
    shape = extended(texts.select(id_col).schema, "item_id long, edits int, start long, end long")
    result = spark.createDataFrame([], shape)
    for turn in range(turns):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(turns)) == turn).orderBy("item", "text").collect()
        held = spark.sparkContext.broadcast([(r["item"], bytes(r["text"])) for r in rows])
        result = result.unionByName(texts.mapInArrow(_finder(held, id_col, shortest), shape))
    return result


def _finder(held, id_col: str, shortest: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = by_width([i for i, _ in held.value], [letters(t) for _, t in held.value], shortest)
        for batch in sliced(batches):
            hits = [(row, passages.ids[item], *place) for row, text in enumerate(letters(t.as_py()) for t in batch["__text"])
                    for passages in indexes for item, *place in passages.search(text)]
            row, item, start, end, edits = zip(*hits) if hits else [()] * 5
            yield pa.RecordBatch.from_arrays([
                batch[0].take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(edits, pa.int32()),
                pa.array(start, pa.int64()), pa.array(end, pa.int64())], [id_col, "item_id", "edits", "start", "end"])
    return find
