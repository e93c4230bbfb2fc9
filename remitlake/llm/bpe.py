"""Encoding texts with a byte-pair vocabulary, and decoding them.

A text longer than `PIECE` characters is halved until its pieces are short. The pieces, cut anywhere, are
encoded in parallel by the whole cluster and then joined in a tree: around each join a growing window is
encoded again until it shares a token, the same one at the same place, with either side. The two encodings
agree from there on, so the result is exactly that of the whole text.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.llm.schemas import sliced

PIECE = 1 << 15

# Parts of a text that no token crosses: a word of plain letters and digits before punctuation or white space,
# or anything else up to the next white space; each with the single space or line break before it.
WORD = re.compile(r"[ \n]?(?:[0-9A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,;:!?\s]|$)|\S+)")
# The same for a part of lower-case Latin-1 text between white space.
BARE_WORD = re.compile(r"[0-9a-zß-öø-ÿ]+(?=[.,;:!?]|$)|.+", re.DOTALL)
# Characters beyond Latin-1, and those that Arrow takes for white space but vocabularies don't.
NOT_PLAIN = r"[^\x00-\x1b\x20-\x{ff}]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
WINDOW = 32
GROUP = 32
WORD_BYTES = 200  # what a remembered word takes besides its characters


class Encoded(NamedTuple):
    """Tokens of text[start:end], with their places in the whole text."""
    start: int
    end: int
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def cut_place(text: str, at: int) -> int:
    """The nearest place up to `at` where normalisation doesn't combine the characters on both sides."""
    import unicodedata
    while 0 < at < len(text) and (unicodedata.category(text[at])[0] == "M" or "\u1160" <= text[at] <= "\u11ff"):
        at -= 1
    return at


def halved(text: str, piece: int) -> list[int]:
    """Starts of the pieces that halving gives."""
    def starts(start: int, end: int) -> Iterator[int]:
        middle = cut_place(text, (start + end) // 2)
        if end - start <= piece or middle <= start:
            yield start
        else:
            yield from starts(start, middle)
            yield from starts(middle, end)
    return list(starts(0, len(text)))


def _common(a: Encoded, b: Encoded, start: int, end: int) -> tuple[int, int] | None:
    """Positions in both of one token between two places; a part of a character counts with its last token."""
    def inside(e: Encoded) -> dict[tuple[int, int, int], int]:
        first, last = np.searchsorted(e.starts, start), np.searchsorted(e.starts, end)
        return {(int(e.ids[i]), int(e.starts[i]), int(e.ends[i])): int(i) for i in range(first, last)
                if e.ends[i] <= end and (i + 1 == len(e.ids) or e.starts[i + 1] >= e.ends[i])}
    of_b = inside(b)
    return next(((i, of_b[token]) for token, i in inside(a).items() if token in of_b), None)


def join(text: str, left: Encoded, right: Encoded, encode: Callable[[str, int, int], Encoded]) -> Encoded:
    """The tokens of two neighbouring parts of a text as one."""
    width, middle = WINDOW, right.start
    while True:
        start, end = cut_place(text, max(left.start, middle - width)), cut_place(text, min(right.end, middle + width))
        window = encode(text, start, end)
        before = (0, 0) if start == left.start else _common(left, window, start, middle)
        after = ((len(right.ids), len(window.ids)) if end == right.end else
                 _common(right, window, middle, end) if end > middle else None)
        if before and after:
            parts = [(left, slice(0, before[0])), (window, slice(before[1], after[1])), (right, slice(after[0], None))]
            return Encoded(left.start, right.end, *(np.concatenate([e[field][part] for e, part in parts]) for field in (2, 3, 4)))
        width *= 2


def join_all(text: str, parts: list[Encoded], encode: Callable[[str, int, int], Encoded]) -> Encoded:
    while len(parts) > 1:
        pairs = [join(text, *parts[i:i + 2], encode) for i in range(0, len(parts) - 1, 2)]
        parts = pairs + parts[2 * len(pairs):]
    return parts[0]


@lru_cache(maxsize=1)
def _loaded(vocabulary: str):
    """The tokenizer of a vocabulary. Building it takes longer than joining a long text, so each process keeps the last one."""
    import os

    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def part_encoder(tokenizer) -> Callable[[str, int, int], Encoded]:
    def encode(text: str, start: int, end: int) -> Encoded:
        found = tokenizer.encode(text[start:end], add_special_tokens=False)
        places = np.array(found.offsets, np.int64).reshape(-1, 2) + start
        return Encoded(start, end, np.array(found.ids, np.int64), places[:, 0], places[:, 1])
    return encode


def _packed(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _taken(words: Collection[str]) -> int:
    return sum(map(len, words)) + WORD_BYTES * len(words)


class WordEncoder:
    """Encodes texts word by word and remembers the words, as most occur again and again.

    Where the vocabulary ignores case and white space, a word counts as the same in upper and lower case and at
    any place. Texts that WORD doesn't cover, as they have two white space characters in a row, are encoded as a whole.
    When the remembered words take more than `limit` bytes, only those met first stay, as the most frequent are among them.
    """

    def __init__(self, tokenizer, limit: int = 1 << 25):
        self.tokenizer, self.limit = tokenizer, limit
        self.known: dict[str, bytes] = {}
        self.size = 0
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        spaces = "\t\n\v\f\r \x85\xa0"
        self.folds = self._whole([space + c + space for space in spaces for c in UPPER]) == self._whole([*UPPER.lower()] * len(spaces))

    def _whole(self, texts: list[str]) -> list[bytes]:
        """Tokens of each text. The tokenizer's own results are many times larger, so only a few exist at once."""
        return [_packed(e.ids) for i in range(0, len(texts), GROUP)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + GROUP], add_special_tokens=False)]

    def _bare_words(self, words: list[str]) -> list[bytes]:
        """Tokens of words without white space or a bar. They are encoded many at a time, which is faster, with bars between them."""
        bar = self._whole(["|"])[0]
        tokens = bar.join(self._whole([" | ".join(words[i:i + GROUP]) for i in range(0, len(words), GROUP)]))
        bars = np.flatnonzero(np.frombuffer(tokens, "<u4") == np.frombuffer(bar, "<u4")[0]) * 4
        if len(bar) != 4 or len(bars) + 1 != len(words):
            return self._whole(words)
        return [tokens[a:b] for a, b in zip([0, *(bars + 4).tolist()], [*bars.tolist(), len(tokens)])]

    def _learn(self, words: set[str], encode: Callable[[list[str]], list[bytes]]) -> None:
        new = list(words.difference(self.known))
        self.known.update(zip(new, encode(new)))
        self.size += _taken(new)

    def _folded(self, texts: pa.Array) -> pa.Array:
        """Tokens of lower-case Latin-1 texts, where case and white space don't matter."""
        parts = pc.utf8_split_whitespace(texts)
        each = parts.flatten().dictionary_encode()
        found = each.dictionary.to_numpy(zero_copy_only=False).tolist()
        split = {part: BARE_WORD.findall(part) for part in found if part not in self.known}
        words = set().union(*split.values())
        barred = {word for word in words if "|" in word}
        self._learn(barred, self._whole)
        self._learn(words - barred, self._bare_words)
        joined = {part: b"".join([self.known[word] for word in words]) for part, words in split.items() if part not in self.known}
        self.known.update(joined)
        self.size += _taken(joined)
        tokens = pa.array([self.known[part] for part in found], pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(parts.offsets, tokens.take(each.indices)), b"")

    def _as_written(self, texts: list[str]) -> list[bytes]:
        split = [words if sum(map(len, words)) == len(text) else [text] for text in texts for words in [WORD.findall(text)]]
        self._learn(set().union(*split), self._whole)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def encode_column(self, texts: pa.Array) -> pa.Array:
        if self.size > self.limit:
            self.known = dict(islice(self.known.items(), len(self.known) // 4))
            self.size = _taken(self.known)
        if not self.folds:
            return pa.array(self._as_written(texts.to_pylist()), pa.binary())
        lower, other = pc.utf8_lower(texts), pc.match_substring_regex(texts, NOT_PLAIN)
        for token in self.special:
            other = pc.or_(other, pc.match_substring(lower, token.lower()))
        plain = pc.invert(other)
        tokens = pc.replace_with_mask(pa.nulls(len(texts), pa.binary()), plain, self._folded(lower.filter(plain)))
        return pc.replace_with_mask(tokens, other, pa.array(self._as_written(texts.filter(other).to_pylist()), pa.binary()))

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.encode_column(pa.array(texts, pa.string())).to_pylist()


def _encode_texts(vocabulary: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(_loaded(vocabulary))
        for batch in sliced(batches):
            yield pa.RecordBatch.from_arrays([batch["row"], encoder.encode_column(batch["text"])], ["row", "ids"])
    return encode


def _cut(piece: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                starts = halved(text, piece)
                yield pa.RecordBatch.from_pydict({
                    "key": [key] * len(starts), "start": starts,
                    "text": [text[a:b] for a, b in zip(starts, starts[1:] + [len(text)])]})
    return cut


def _encode_pieces(vocabulary: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = part_encoder(_loaded(vocabulary))
        for batch in batches:
            for i, text in enumerate(batch["text"].to_pylist()):
                found = encoder(text, 0, len(text))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(i, 1).columns, *[pa.array([x.tolist()], pa.list_(pa.int64())) for x in found[2:]]],
                    ["key", "start", "text", "ids", "starts", "ends"])
    return encode


def _join_pieces(vocabulary: str):
    def joined(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("start")
        texts, at = pieces["text"].to_pylist(), pieces["start"].to_pylist()
        parts = []
        for i, (start, text) in enumerate(zip(at, texts)):
            ids, starts, ends = (np.array(pieces[c][i].as_py(), np.int64) for c in ("ids", "starts", "ends"))
            parts.append(Encoded(start, start + len(text), ids, starts + start, ends + start))
        whole = join_all("".join(texts), parts, part_encoder(_loaded(vocabulary)))
        return pa.table({"key": [pieces["key"][0].as_py()], "ids": pa.array([_packed(whole.ids)], pa.binary())})
    return joined


def encode(df: DataFrame, text_col: str, vocabulary: str, keep: list[str], piece: int = PIECE) -> DataFrame:
    """The `keep` columns of every row and `ids`, its text's tokens as little-endian unsigned 32-bit numbers.

    `vocabulary` is the content of a tokenizer file. Special tokens written out in a text are recognised, but
    none are added. A null text is empty, and an empty text has no tokens. Repeated rows are each returned;
    the text of long ones is encoded once.
    """
    rows = df.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    row = rows.schema["row"].dataType.simpleString()
    short = rows.where(F.length("text") <= piece).mapInArrow(_encode_texts(vocabulary), f"row {row}, ids binary")
    long = rows.where(F.length("text") > piece).withColumn("key", F.sha2("text", 256))
    pieces = (long.select("key", "text").dropDuplicates(["key"]).mapInArrow(_cut(piece), "key string, start long, text string")
              .repartition("key", "start")
              .mapInArrow(_encode_pieces(vocabulary), "key string, start long, text string, ids array<long>, "
                                                      "starts array<long>, ends array<long>"))
    whole = pieces.groupBy("key").applyInArrow(_join_pieces(vocabulary), "key string, ids binary")
    return short.union(long.select("row", "key").join(whole, "key").select("row", "ids")).select("row.*", "ids")


def _token_names(tokenizer) -> pa.Array | None:
    """Every token's text, if the vocabulary has no decoder: a text is then its tokens' texts, a space apart."""
    names = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())
    return None if tokenizer.decoder or names.null_count else names


def _decode_ids(vocabulary: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded(vocabulary)
        names = _token_names(tokenizer)
        for batch in sliced(batches):
            packed = batch["ids"].fill_null(b"")
            ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
            ends = np.cumsum([0, *pc.binary_length(packed).to_pylist()]) // 4
            if names and ids.max(initial=0) < len(names):
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names.take(pa.array(ids))), " ")
            else:
                each = [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]
                texts = pa.array(tokenizer.decode_batch(each, skip_special_tokens=False), pa.string())
            yield pa.RecordBatch.from_arrays([batch["row"], texts], ["row", "text"])
    return decode


def decode(df: DataFrame, ids_col: str, vocabulary: str, keep: list[str], out_col: str = "decoded") -> DataFrame:
    """The `keep` columns of every row and the text of its tokens; null and empty lists give an empty text."""
    rows = df.select(F.struct(*keep).alias("row"), F.col(ids_col).alias("ids"))
    row = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_decode_ids(vocabulary), f"row {row}, text string").select("row.*", F.col("text").alias(out_col))
