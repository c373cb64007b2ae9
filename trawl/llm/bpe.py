"""BPE encoding and decoding with forced boundaries.

Two neighbouring symbols that stand next to each other in no vocabulary token can never be
merged. Every word is cut there, the fragments are encoded on their own and their ids are
concatenated; the result equals merging the whole word. Fragments repeat far more often than
words, so most of them come from a table of earlier results.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.models import BPE

from trawl.session import in_small_batches

VOCABULARY_FILE = "word_bpe_49k.json"
# Words remembered by one Python worker before the table starts anew.
REMEMBERED = 100_000
# Ids handed back to Spark together; bounds what a task holds besides its input.
TOGETHER = 500_000
# Characters that str.split() drops although they are not white space in Unicode.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_SPACE = regex.compile(r"\p{White_Space}+")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (chr(256 + k) for k in range(256))
    return [chr(b) if b in plain else next(rest) for b in range(256)]


class Vocabulary:
    """Encoder and decoder for one tokenizer file (JSON, BPE with a word-end suffix)."""

    def __init__(self, data: bytes):
        spec = json.loads(data)
        model = spec["model"]
        end = model["end_of_word_suffix"]
        merges = [tuple(pair) for pair in model["merges"]]
        self.inner = BPE(model["vocab"], merges)
        self.last = BPE(model["vocab"], merges, end_of_word_suffix=end)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {number: token
                       for token, number in [*model["vocab"].items(), *self.special.items()]}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = _byte_symbols()
        self.joined = set()
        for token in model["vocab"]:
            symbols = token.removesuffix(end) or token
            self.joined.update(zip(symbols, symbols[1:]))
        self.words: dict[str, tuple[int, ...]] = {}

    def _encode_piece(self, piece: str) -> list[int]:
        """Ids of one match of the split pattern, cut where no merge can reach across."""
        if not piece.isascii() or not piece.isprintable():
            piece = "".join([self.symbols[b] for b in piece.encode("utf-8", "replace")])
        out: list[int] = []
        if not self.joined.issuperset(zip(piece, piece[1:])):
            start = 0
            for at in range(1, len(piece)):
                if (piece[at - 1], piece[at]) not in self.joined:
                    out += [t.id for t in self.inner.tokenize(piece[start:at])]
                    start = at
            piece = piece[start:]
        return out + [t.id for t in self.last.tokenize(piece)]

    def _encode_word(self, word: str) -> list[int]:
        """Ids of a piece of text that holds no white space."""
        if word.isalpha():
            out = self._encode_piece(word)
        else:
            out = []
            for piece in self.split.findall(word):
                ids = self.words.get(piece)
                out += self._encode_piece(piece) if ids is None else ids
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        self.words[word] = tuple(out)
        return out

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; special tokens written in the text give their own ids."""
        out: list[int] = []
        for k, part in enumerate(self.cut_special.split(text) if "<|" in text else [text]):
            if k % 2:
                out.append(self.special[part])
                continue
            # Lower case maps one character at a time, so a final sigma is not special.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            known = self.words.get
            for word in _SPACE.split(part) if _SEPARATORS.search(part) else part.split():
                ids = known(word)
                out += self._encode_word(word) if ids is None else ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by single spaces; word ends and special tokens stay visible."""
        return " ".join([self.tokens[k] for k in ids])


@functools.lru_cache(maxsize=1)
def vocabulary(data: bytes) -> Vocabulary:
    """The vocabulary of a tokenizer file's content, built once per Python process."""
    return Vocabulary(data)


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _encoded(doc_ids: pa.Array, rows: list[tuple[np.ndarray, str]]) -> pa.RecordBatch:
    ends = np.cumsum([0, *(len(ids) for ids, _ in rows)], dtype=np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([ids for ids, _ in rows])))
    return pa.RecordBatch.from_arrays(
        [doc_ids, lists, pa.array([text for _, text in rows], pa.string())],
        names=["doc_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` text of every document.

    ``path`` is a tokenizer file on the Spark driver; its content (a few MB) is broadcast. A null
    or blank text gives no ids and an empty decoded text. Whole texts are encoded, one at a time.
    """
    with open(path or vocabulary_path(), "rb") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabulary(data.value)
        for batch in batches:
            first, held, rows = 0, 0, []
            for at, text in enumerate(batch.column("text"), 1):
                own = coder.encode(text.as_py() or "")
                rows.append((np.array(own, dtype=np.int32), coder.decode(own)))
                held += len(own)
                if held >= TOGETHER or at == len(batch):
                    yield _encoded(batch.column("doc_id").slice(first, len(rows)), rows)
                    first, held, rows = at, 0, []
        coder.words.clear()

    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string")
