"""Exact byte-pair encoding and decoding of whole texts by dynamic programming.

For every prefix of a word there is exactly one token that can end its encoding.  The
tokens that match at the prefix's end come from an automaton over the vocabulary; of
these, the one that byte-pair merging would leave next to the last token of the shorter
prefix is kept.  Following those tokens back from the end of the word gives the ids.
Cost grows with the length of a word, however long it is.

The vocabulary is a ``tokenizers`` file of the kind that lower-cases, drops white space and
marks word ends with ``</w>``.  It is read where the job is started and broadcast.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

WORD_END = "</w>"
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode's White_Space
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+")
CACHED_WORDS = 200_000
CACHED_PAIRS = 500_000
SLICE = 256  # documents
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Encoder:
    """The lookup tables of one vocabulary, and the words met so far."""

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = [""] * (1 + max(*ids.values(), *self.special.values()))
        for token, i in (ids | self.special).items():
            self.tokens[i] = token
        self.letters = dict(enumerate(byte_letters()))
        self.rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for k, merge in enumerate(model["merges"]):
            first, second = merge if isinstance(merge, list) else merge.split(" ")
            self.rank[ids[first], ids[second]] = k
            parts.setdefault(ids[first + second], (k, ids[first], ids[second]))
        self.left = [edge(i, parts, 1) for i in range(len(self.tokens))]
        self.right = [edge(i, parts, 2) for i in range(len(self.tokens))]
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            # The mark of a word's end becomes one character, so that positions stay simple.
            ended = token.endswith(WORD_END) and token != WORD_END
            written = token.removesuffix(WORD_END) + "\n" if ended else token
            if i in parts or len(written) == 1 + ended:
                self.automaton.add_word(written, (len(written), i))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def compatible(self, a: int, b: int) -> bool:
        """Would merging leave tokens ``a`` and ``b`` side by side?

        Not if some merge joins a symbol at the end of ``a`` with one at the start of ``b``
        while both are there.  Equal merges are done from left to right, so one inside ``a``
        comes before it and one inside ``b`` after it.
        """
        for x, x_ends in self.right[a]:
            for y, y_ends in self.left[b]:
                joined = self.rank.get((x, y))
                if joined is not None and joined < x_ends and joined <= y_ends:
                    return False
        return True

    def word(self, piece: str) -> bytes:
        """Token ids of one lower-cased word, as 32-bit numbers; remembered for its next occurrence."""
        found = self.older.get(piece)
        if found is None:
            text = (piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.letters)) + "\n"
            # By end of prefix: the last token and where it starts.  The empty prefix has no token.
            last, starts, fits, width = [-1] * (len(text) + 1), [0] * (len(text) + 1), self.fits, len(self.tokens)
            for end, (size, token) in self.automaton.iter(text):
                end += 1
                if last[end] >= 0:
                    continue
                if start := end - size:
                    before = last[start]
                    if before < 0:
                        continue
                    pair = before * width + token
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = self.compatible(before, token)
                    if not fit:
                        continue
                last[end], starts[end] = token, start
            ids, at = [], len(text)
            while at:
                ids.append(last[at])
                at = starts[at]
            found = array("i", ids[::-1]).tobytes()
        if len(piece) < 100:
            if len(self.recent) >= CACHED_WORDS:  # words not met for long are forgotten
                self.recent, self.older = {}, self.recent
            if len(self.fits) >= CACHED_PAIRS:
                self.fits = {}
            self.recent[piece] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        found: list[bytes] = []
        for part in self.specials.split(text) if self.specials and "<" in text else [text]:
            if part in self.special:
                found.append(array("i", [self.special[part]]).tobytes())
                continue
            pieces = PIECES.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            known = list(map(self.recent.get, pieces))
            found += [self.word(p) if k is None else k for k, p in zip(known, pieces)] if None in known else known
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def edge(token: int, parts: dict, side: int) -> list[tuple[int, int]]:
    """The symbols at one edge of a token while it is merged, each with the merge that ends it."""
    found = [(token, NEVER)]
    while token in parts:
        found.append((parts[token][side], parts[token][0]))
        token = parts[token][side]
    return found


class Tokenizer:
    """Column functions that encode and decode with one vocabulary file."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """``path`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
            self.vocabulary = spark.sparkContext.broadcast(json.load(f))

    def decode(self, ids: Column) -> Column:
        """The tokens of the ids, joined by one space."""
        vocabulary = self.vocabulary

        def run(rows: pd.Series) -> pd.Series:
            encoder = encoder_of(vocabulary)
            return pd.Series([encoder.decode(r) for r in rows], dtype=object)

        return F.pandas_udf(run, "string")(ids)

    def encode(self, docs: DataFrame, keep: list[str], decoded: bool = False) -> DataFrame:
        """The columns ``keep`` of every document and its token ``ids``, which are none for a null text.

        With ``decoded`` there is one more column, the text that the ids decode to.
        """
        vocabulary, kept = self.vocabulary, docs.select(*keep).schema
        schema = kept.add("ids", ArrayType(IntegerType()))
        if decoded:
            schema = schema.add("decoded", StringType())

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            encoder = encoder_of(vocabulary)
            for batch in batches:
                for at in range(0, len(batch), SLICE):  # ids take more room than texts, so hand them over in small lots
                    part = batch.iloc[at:at + SLICE]
                    ids = [encoder.encode(t or "") for t in part.iloc[:, -1]]
                    rows = part.iloc[:, :-1].assign(ids=ids)
                    yield rows.assign(decoded=[encoder.decode(i) for i in ids]) if decoded else rows

        return docs.select(*keep, F.col("text").alias("text to encode")).mapInPandas(run, schema)


def encoder_of(vocabulary: Broadcast) -> Encoder:
    """The encoder of this worker process: built once, kept beside the broadcast vocabulary."""
    tables = vocabulary.value
    if "encoder" not in tables:
        tables["encoder"] = Encoder(tables)
    return tables["encoder"]
