"""Token counts and token ids of whole texts, with most words never tokenised twice.

Both tokenizers split a text at white space before they merge anything, so a
text's tokens are those of its words.  Each task keeps a bounded table of words
it has met.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.text import TextBlock, map_text
from salesmart.sources.tables import read_table

MAX_WORDS_KEPT = 700_000
LONGEST_WORD_KEPT = 64

WORD_END = "</w>"
PIECES = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes stand for
    themselves, the others for the letters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def whole_words(definition: str) -> frozenset[bytes]:
    """Vocabulary strings that were encoded alone here and came out as one token.

    Only lower-case strings that the split pattern keeps in one piece qualify.
    """
    tokenizer, letters = load_tokenizer(definition), byte_letters()
    words = []
    for entry in json.loads(definition)["model"]["vocab"]:
        if entry.endswith(WORD_END):
            word = bytes(letters[c] for c in entry.removesuffix(WORD_END))
            if word.isascii() and PIECES.fullmatch(word):
                words.append(word)
    counts = tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
    return frozenset(w for w, e in zip(words, counts) if len(e.ids) == 1)


class WordCounts(dict):
    """Tokens of each word (a run without white space).

    A piece proven to be a whole token counts as one; only other pieces are
    merged.  Words beyond ASCII and marked strings go to the tokenizer whole.
    """

    def __init__(self, definition: str, whole: frozenset[bytes]):
        self.tokenizer, self.whole, self.merged = load_tokenizer(definition), whole, {}

    def encoded(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: set[bytes]) -> None:
        if len(self) + len(self.merged) > MAX_WORDS_KEPT:
            self.clear()
            self.merged.clear()
        plain, other = [], []
        for word in words - self.keys():
            (plain if word.isascii() and b"<|" not in word else other).append(word)
        split = [PIECES.findall(word.lower()) for word in plain]
        rest = list({p for pieces in split for p in pieces} - self.whole - self.merged.keys())
        self.merged.update(zip(rest, self.encoded([p.decode() for p in rest])))
        for word, pieces in zip(plain, split):
            self[word] = sum(1 if p in self.whole else self.merged[p] for p in pieces)
        self.update(zip(other, self.encoded([w.decode() for w in other])))


_KEPT: dict[str, object] = {}


def count_tokens(docs: DataFrame, definition: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text in column ``into`` (replaced if there is one).

    ``definition`` is the content of a tokenizer file of the word-end kind: it
    lowers case, drops white space and marks the ends of words.  A null or
    empty text has no tokens; every row is counted by itself.
    """
    docs = docs.drop(into)
    whole = docs.sparkSession.sparkContext.broadcast((definition, whole_words(definition)))
    at = docs.columns.index(text)

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        kept = _KEPT.get("counts")
        if kept is None or kept[0] != hash(whole.value[0]):
            kept = _KEPT["counts"] = (hash(whole.value[0]), WordCounts(*whole.value))
        known: WordCounts = kept[1]
        texts = pc.fill_null(part.column(at).cast(pa.large_binary()), b"").to_pylist()
        split = [t.split() for t in texts]
        known.learn(set().union(*split))
        totals = [sum(map(known.__getitem__, words)) for words in split]
        return pa.record_batch([*part.columns, pa.array(totals, pa.int64())], names=[*part.schema.names, into])

    return map_text(docs, text, count, T.StructType(docs.schema.fields + [T.StructField(into, T.LongType())]))


def document_tokens(spark: SparkSession, root: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a sequence of ``limit``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.coalesce(
        F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    counted = count_tokens(docs, tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordIds(dict):
    """Ids (little-endian unsigned 32-bit) of each word with the space before it."""

    def __init__(self, definition: str):
        import tiktoken

        self.tokenizer = load_tokenizer(definition)
        model, letters = json.loads(definition), byte_letters()
        self.marked = [t["content"].encode() for t in model["added_tokens"]]
        ranks = {bytes(letters[c] for c in entry): i for entry, i in model["model"]["vocab"].items()
                 if entry.encode() not in self.marked}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.line_starts: dict[bytes, bytes] = {}
        self.line_end = self.plain(b"\n")

    def plain(self, text: bytes) -> bytes:
        return np.array(self.encoding.encode_ordinary(text.decode()), "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        ids = self.plain(b" " + word) if word else b""
        if len(word) <= LONGEST_WORD_KEPT:
            self[word] = ids
        return ids

    def start(self, word: bytes) -> bytes:
        ids = self.line_starts.get(word)
        if ids is None:
            ids = self.plain(word)
            if len(word) <= LONGEST_WORD_KEPT:
                self.line_starts[word] = ids
        return ids

    def encode(self, text: bytes, regular: bool) -> bytes:
        """``regular``: white space is single spaces and line ends, each before another character."""
        if any(mark in text for mark in self.marked):
            return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if not regular:
            return self.plain(text)
        if len(self) + len(self.line_starts) > MAX_WORDS_KEPT:
            self.clear()
            self.line_starts.clear()
        lines = []
        for line in text.split(b"\n"):
            first, *words = line.split(b" ")
            lines.append(self.start(first) + b"".join([self[w] for w in words]))
        return self.line_end.join(lines)


def irregular(block: TextBlock) -> np.ndarray:
    """Rows with white space other than single spaces and line ends between other characters."""
    data = block.data
    simple = (data == 32) | (data == 10)
    odd = ((data >= 9) & (data <= 13) & ~simple) | ((data >= 28) & (data <= 31))
    odd[:-1] |= simple[:-1] & simple[1:]
    last = block.bounds[1:][np.diff(block.bounds) > 0] - 1
    odd[last] |= simple[last]
    after = np.append(data[1:], 0)
    odd |= (data == 0xC2) & ((after == 0x85) | (after == 0xA0))
    odd |= (data == 0xE1) | (data == 0xE3) | ((data == 0xE2) & ((after == 0x80) | (after == 0x81)))
    return block.per_row(odd) > 0


def word_ids(definition: str) -> WordIds:
    """The ids table of this worker process."""
    kept = _KEPT.get("ids")
    if kept is None or kept[0] != hash(definition):
        kept = _KEPT["ids"] = (hash(definition), WordIds(definition))
    return kept[1]
