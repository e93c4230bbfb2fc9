"""A hidden Markov language model over words.

Words belong to classes: the most frequent have one of their own, all others share classes by their
last letters. Latent states emit classes, and a class emits its words by their counts, so every text
has a proper probability whatever its words. Baum-Welch trains the states: each pass runs over all
training texts in place, and only expected counts, whose number is fixed, are added up across
partitions. The scaled forward recursion then gives the exact likelihood of each whole text.

Word counts grow with the corpus and stay distributed. A lexicon of bounded size holds the most
frequent words in every task; the others are joined with the table of counts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.config import work_dir
from remitlake.llm.schemas import extended, sliced
from remitlake.llm.words import LOWER

LEXICON = 200_000  # words that every task holds
LONGEST = 64  # bytes of a word in the lexicon, so its size is bounded
OWN = 4096  # words with a class of their own
SHARED = 512  # classes of the other words
CLASSES = OWN + SHARED + 1  # the last is the end of a text
END = CLASSES - 1
SEGMENT = 512  # words counted in one piece of a training text; scoring runs over whole texts
AROUND = 32  # words before and after a piece that are read with it, as its states depend on them
UNIT = 1 << 20  # expected counts are added as whole numbers of 1 / UNIT, in any order


def tokens(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LOWER).split()


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # classes by states

    @classmethod
    def initial(cls, class_share: np.ndarray, states: int, seed: int) -> Model:
        """Sticky states whose emissions differ from the overall shares by chance."""
        tilt = np.random.default_rng(seed).uniform(0.5, 1.5, (len(class_share), states))
        emit = class_share[:, None] * tilt
        return cls(np.full(states, 1 / states), np.eye(states) * 0.9 + 0.1 / states, emit / emit.sum(0))


class _Ragged:
    """Sequences of unequal length, longest first, read one position at a time."""

    def __init__(self, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        self.flat, self.starts = flat, starts[self.order]
        self.alive = np.searchsorted(-lengths[self.order], -np.arange(lengths.max(initial=0)), side="left")

    def at(self, t: int) -> np.ndarray:
        return self.flat[self.starts[: self.alive[t]] + t]


def forward(model: Model, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 likelihood of each sequence of classes."""
    rows = _Ragged(flat, starts, lengths)
    total = np.zeros(len(lengths))
    state = np.tile(model.start, (len(lengths), 1))
    for t, alive in enumerate(rows.alive):
        state = (state[:alive] @ model.move if t else state[:alive]) * model.emit[rows.at(t)]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:alive] += np.log10(scale)
    result = np.empty(len(lengths))
    result[rows.order] = total
    return result


def pieces(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sequences cut into pieces with the words around them: starts, lengths, and from where to where each
    piece's own words go. A text's states forget what was long ago, so counts over the pieces are those of the texts."""
    cuts = -(-lengths // SEGMENT)
    first = (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * SEGMENT
    whole = np.repeat(lengths, cuts)
    last = np.minimum(first + SEGMENT, whole)
    low, high = np.maximum(first - AROUND, 0), np.minimum(last + AROUND, whole)
    return np.repeat(starts, cuts) + low, high - low, first - low, last - low


def expected_counts(model: Model, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                    first: np.ndarray | None = None, last: np.ndarray | None = None) -> tuple:
    """Expected starts, moves and emissions of one batch of sequences, at their places from `first` to `last`."""
    rows = _Ragged(flat, starts, lengths)
    first = (np.zeros_like(lengths) if first is None else first)[rows.order]
    last = (lengths if last is None else last)[rows.order]
    k = len(model.start)
    model = Model(*(x.astype(np.float32) for x in (model.start, model.move, model.emit)))
    ahead, emitted, scales = [], [], []
    for t, alive in enumerate(rows.alive):
        emitted.append(model.emit[rows.at(t)])
        state = (ahead[-1][:alive] @ model.move if t else model.start) * emitted[-1]
        scales.append(state.sum(1, keepdims=True))
        ahead.append(state / scales[-1])
    start, move, emit = np.zeros(k), np.zeros((k, k)), np.zeros((len(model.emit), k))
    back = np.ones((0, k), np.float32)
    seen, share = [], []
    for t in range(len(rows.alive) - 1, -1, -1):
        alive = rows.alive[t]
        now = np.ones((alive, k), np.float32)
        now[: len(back)] = back
        own = ((first[:alive] <= t) & (t < last[:alive])).astype(np.float32)[:, None]
        seen.append(rows.at(t))
        share.append(ahead[t] * now * own)
        weighted = emitted[t] * now / scales[t]
        if t:
            move += ahead[t - 1][:alive].T @ (weighted * own)
            back = weighted @ model.move.T
    if seen:
        start = share[-1].sum(0)
        codes, shares = np.concatenate(seen), np.concatenate(share)
        for state in range(k):
            emit[:, state] = np.bincount(codes, shares[:, state], len(emit))
    return start, move * model.move, emit


def _sequences(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return column.flatten().to_numpy(), np.cumsum(lengths) - lengths, lengths


def train(encoded: DataFrame, class_counts: np.ndarray, states: int = 8, passes: int = 4, seed: int = 5) -> Model:
    """Baum-Welch over the `codes` of all rows; classes never seen keep a small share."""
    prior = (class_counts + 1) / (class_counts + 1).sum()
    model = Model.initial(prior, states, seed)
    for _ in range(passes):
        def count(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(states * (1 + states + CLASSES))
            for batch in batches:
                flat, *texts = _sequences(batch["codes"])
                cut = pieces(*texts)
                for i in range(0, len(cut[0]), 1024):
                    found = expected_counts(model, flat, *(x[i: i + 1024] for x in cut))
                    sums += np.concatenate([x.ravel() for x in found])
            cells = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(np.rint(sums[cells] * UNIT).astype(np.int64))],
                                             ["cell", "total"])

        rows = (encoded.select("codes").mapInArrow(count, "cell int, total long")
                .groupBy("cell").agg(F.sum("total").alias("total")).collect())
        sums = np.zeros(states * (1 + states + CLASSES))
        for cell, total in rows:
            sums[cell] = total / UNIT
        start, move, emit = np.split(sums, [states, states * (1 + states)])
        start, move = start + 1 / states, move.reshape(states, states) + 1 / states
        emit = emit.reshape(CLASSES, states) + prior[:, None]
        model = Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return model


def _class(word: Column) -> Column:
    """The shared class of a word, by its last three bytes."""
    return (F.pmod(F.crc32(F.substring(word, -3, 3)), F.lit(SHARED)) + OWN).cast("int")


def _shared_class(word: bytes) -> int:
    return OWN + zlib.crc32(word[-3:]) % SHARED


def count_words(texts: DataFrame, text_col: str) -> DataFrame:
    """`word` and `count` over all texts, counted batch by batch before they are shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch[0]:
                found.update(tokens(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    return (texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("count")))


def _frequent(words: DataFrame) -> list:
    """The most frequent words, LEXICON at most: all those above the level of frequency that fits."""
    level = F.floor(16 * F.log2("count"))
    short = words.where(F.length("word") <= LONGEST)
    held, least = 0, None
    for at, n in sorted(short.groupBy(level).count().collect(), reverse=True):
        held += n
        if held > LEXICON:
            break
        least = at
    found = short.where(level >= least).collect() if least is not None else []
    return sorted(found, key=lambda r: (-r["count"], bytes(r["word"])))


def score_texts(df: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                states: int = 8, passes: int = 4) -> DataFrame:
    """Train on the rows that aren't held out and score all rows.

    Returns the id, `held_out`, `n_tokens` (words and one end), `n_known` (those seen in training),
    `train_tokens`, `base_score` (add-one unigram log10 probability) and `score` (that of the hidden
    Markov model). A null text is empty and consists of its end. Rows that repeat an id are kept
    apart; other input columns are ignored. Without any training text all words are unknown.
    """
    spark = df.sparkSession
    folder = work_dir(spark, "word-model")
    texts = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                      F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("binary").alias("text"))
    count_words(texts.where(~F.col("held_out")), "text").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    ends = texts.where(~F.col("held_out")).count()
    n, v = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    n, v = n + ends, v + (ends > 0)
    top = _frequent(words)
    class_counts, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for c, total, kind in words.groupBy(_class(F.col("word"))).agg(F.sum("count"), F.count("*")).collect():
        class_counts[c], kinds[c] = total, kind
    for i, row in enumerate(top[:OWN]):
        shared = _shared_class(bytes(row["word"]))
        class_counts[i] = row["count"]
        class_counts[shared] -= row["count"]
        kinds[shared] -= 1
    class_counts[END] = ends
    lexicon = spark.sparkContext.broadcast((
        {bytes(r["word"]): i for i, r in enumerate(top)},
        np.array([i if i < OWN else _shared_class(bytes(r["word"])) for i, r in enumerate(top)] + [END], np.int16),
        np.log10(np.array([r["count"] for r in top] + [0.0]) + 1),
        np.log10(class_counts[OWN:END] + kinds[OWN:END] + 1)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, kinds, logs, widths = lexicon.value
        for batch in sliced(batches):
            facts, codes, rare = [], [], []
            for text in batch["text"]:
                found = tokens(text.as_py())
                at = np.fromiter((places.get(w, -1) for w in found), np.int64, len(found))
                missing = np.flatnonzero(at < 0).tolist()
                code = kinds[np.append(at, -1)]
                code[missing] = [_shared_class(found[i]) for i in missing]
                shared = code[:-1] >= OWN
                facts.append((len(found) + 1, len(found) - len(missing), logs[at].sum(),
                              logs[at[shared]].sum() - widths[code[:-1][shared] - OWN].sum()))
                codes.append(code)
                rare.append(list(Counter(found[i] for i in missing).items()))
            columns = [pa.array(c, t) for c, t in zip(zip(*facts), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
            offsets = np.cumsum([0, *map(len, codes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                *(batch[c] for c in ("row", "id", "held_out")), *columns,
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(codes))),
                pa.array([[{"word": w, "n": c} for w, c in r] for r in rare], pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))),
            ], ["row", "id", "held_out", "n_tokens", "n_known", "known", "within", "codes", "rare"])

    shape = extended(texts.select("row", "id", "held_out").schema, "n_tokens long, n_known long, known double, within double, "
                     "codes array<short>, rare array<struct<word: binary, n: long>>")
    texts.mapInArrow(encode, shape).write.parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    model = train(encoded.where(~F.col("held_out")), class_counts, states, passes)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(forward(model, *_sequences(batch["codes"])))],
                                             [*batch.schema.names[:-1], "path"])

    facts = ["row", "id", "held_out", "n_tokens", "n_known", "known", "within"]
    scored = encoded.select(*facts, "codes").mapInArrow(likelihood, extended(encoded.select(*facts).schema, "path double"))
    others = (encoded.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.n").join(words, "word")
              .select("row", F.lit(None).cast(encoded.schema["id"].dataType).alias("id"), F.lit(None).cast("boolean").alias("held_out"),
                      F.lit(0).cast("long").alias("n_tokens"), F.col("n").alias("n_known"),
                      (F.col("n") * F.log10(F.col("count") + 1)).alias("known"),
                      (F.col("n") * F.log10(F.col("count") + 1)).alias("within"), F.lit(0.0).alias("path")))
    sums = scored.unionByName(others).groupBy("row").agg(
        F.first("id", ignorenulls=True).alias(id_col), F.first("held_out", ignorenulls=True).alias("held_out"),
        *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "known", "within", "path")])
    end = float(np.log10(ends + 1))
    return sums.select(id_col, "held_out", "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"),
                       F.lit(n).cast("long").alias("train_tokens"),
                       (F.col("known") + end - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
                       (F.col("path") + F.col("within")).alias("score"))
