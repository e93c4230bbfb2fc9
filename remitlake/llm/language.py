"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the product of its letters'
vectors, permuted by place; a text is the sum of its trigrams. The sum over all texts of a language
is its prototype, and a text gets the language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.llm.schemas import extended, sliced
from remitlake.llm.words import distinct, mix

SIZE = 512
UNKNOWN = "und"
PIECE = 1 << 20  # characters profiled at a time
HELD = 1 << 14  # trigram vectors a task keeps for reuse


class Profiler:
    """Sums the trigram vectors of texts."""

    def __init__(self, size: int = SIZE):
        self.size = size
        chars = np.arange(0x110000, dtype=np.uint32)
        chars[0xD800:0xE000] = 0
        letters = np.array([c.isalpha() for c in chars.tobytes().decode("utf-32-le")])
        self.symbol = np.where(letters, chars, 0).astype(np.uint64)
        self.keys = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        self.vectors = np.empty((HELD, size), np.float32)

    def letter(self, symbols: np.ndarray) -> np.ndarray:
        """Random signs that follow from the letter alone, so all tasks agree on them."""
        seeds = symbols[:, None] * np.uint64(1 << 20) + np.arange(self.size // 64, dtype=np.uint64)
        bits = np.unpackbits(mix(mix(seeds)).view(np.uint8), axis=1)
        return bits.astype(np.int8) * 2 - 1

    def bound(self, keys: np.ndarray) -> np.ndarray:
        """Vectors of trigrams: letters permuted by their place, then multiplied."""
        mask = np.uint64((1 << 21) - 1)
        first, second, third = (self.letter(keys >> np.uint64(s) & mask) for s in (42, 21, 0))
        return (np.roll(first, 2, axis=1) * np.roll(second, 1, axis=1) * third).astype(np.float32)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """The vectors of at most HELD sorted distinct trigrams, from those held where possible."""
        at = np.searchsorted(self.keys, keys)
        new = keys[np.append(self.keys, 0)[at] != keys]
        if len(new):
            if len(self.keys) + len(new) > HELD:
                self.keys, self.places, new = self.keys[:0], self.places[:0], keys
            places = np.arange(len(self.keys), len(self.keys) + len(new))
            self.vectors[places] = self.bound(new)
            at = np.searchsorted(self.keys, new)
            self.keys, self.places = np.insert(self.keys, at, new), np.insert(self.places, at, places)
            at = np.searchsorted(self.keys, keys)
        return self.vectors[self.places[at]]

    def profile(self, text: str | None) -> np.ndarray | None:
        """The sum of the text's trigram vectors, or None when it has no letter."""
        total = None
        for start in range(0, len(text or ""), PIECE):
            piece = " " + text[max(0, start - 2): start + PIECE].lower() + " "
            symbols = self.symbol[np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)]
            kept = symbols[np.concatenate([[True], (symbols[1:] > 0) | (symbols[:-1] > 0)])]
            if not kept.any():
                continue
            grams = kept[:-2] << np.uint64(42) | kept[1:-1] << np.uint64(21) | kept[2:]
            keys, counts = distinct(grams)
            total = np.zeros(self.size) if total is None else total
            for i in range(0, len(keys), 4096):
                total += counts[i: i + 4096].astype(np.float32) @ self.rows(keys[i: i + 4096])
        return total


def prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
               size: int = SIZE) -> dict[str, np.ndarray]:
    """One unit vector per language, from all rows with a language; whole numbers are summed, so the
    result doesn't depend on partitioning. Only languages times `size` numbers reach the driver."""
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, sums = Profiler(size), {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                vector = profiler.profile(text.as_py())
                if vector is not None:
                    key = lang.as_py()
                    sums[key] = sums[key] + vector if key in sums else vector
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * size), pa.array(np.arange(size, dtype=np.int32)),
                pa.array(np.rint(vector).astype(np.int64))], ["lang", "cell", "total"])

    rows = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .where("lang IS NOT NULL AND text IS NOT NULL")
            .mapInArrow(bundle, "lang string, cell int, total long")
            .groupBy("lang", "cell").agg(F.sum("total").alias("total")).collect())
    found: dict[str, np.ndarray] = {}
    for lang, cell, total in rows:
        found.setdefault(lang, np.zeros(size))[cell] = total
    return {lang: v / (np.linalg.norm(v) or 1.0) for lang, v in sorted(found.items())}


def identify(df: DataFrame, learned: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text",
             carry: dict[str, Column] | None = None) -> DataFrame:
    """`lang_pred` and `score` (the cosine, 0 at least) for every row, with the id and `carry` columns.

    A text that is null or has no letter gets `und` and 0, as does every text when nothing was
    learned. Equal cosines go to the language that sorts first. Other input columns are ignored.
    """
    carry = carry or {}
    chosen = df.select(F.col(id_col).alias(id_col), *[c.alias(n) for n, c in carry.items()],
                       F.col(text_col).alias("__text"))
    langs = list(learned)
    matrix = np.array([learned[x] for x in langs])
    size = matrix.shape[1] if langs else 64
    shape = extended(chosen.drop("__text").schema, "lang_pred string, score double")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler(size)
        for batch in sliced(batches):
            names, scores = [], []
            for text in batch["__text"]:
                vector = profiler.profile(text.as_py()) if langs else None
                length = 0.0 if vector is None else float(np.linalg.norm(vector))
                cosines = matrix @ vector / length if length else np.zeros(1)
                names.append(langs[int(np.argmax(cosines))] if length else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(cosines.max()))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names[:-1], "lang_pred", "score"])

    return chosen.mapInArrow(compare, shape)

