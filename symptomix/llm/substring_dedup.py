"""Removing passages that an earlier document already holds, by relative Lempel-Ziv parsing.

Documents are dealt into blocks of consecutive doc_ids.  Every block is indexed by the
phrases (runs of 13 words) that start in it, and every document is then factored greedily
against all earlier blocks and the earlier documents of its own: a factor starts at a word
whose phrase is known and grows while the next phrase is known too.  The phrase at every
start is looked up, also across the boundary of two factors, so a phrase that straddles
two factors is found if it occurs as a whole, and only then.  Factors are at least one
phrase long; they are the duplicate spans.

A block sends each distinct phrase once, as a sorted list of 64-bit hashes without ids: the
order of blocks tells which came first.  So a passage found in a third of all documents
costs each reducer one entry per block.  Texts are shuffled once, by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from symptomix.llm.words import phrase_hashes, word_hashes

PHRASE_WORDS = 13
BLOCK_BYTES = 8 << 20


def split_words(texts: pd.Series) -> list[list[bytes]]:
    return [(t or "").encode().split() for t in texts]


def phrase_starts(documents: list[list[bytes]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every phrase of a block, and the position of its first word in the block."""
    hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    for words in documents:
        found = phrase_hashes(word_hashes(words), length)
        hashes.append(found)
        starts.append(np.arange(at, at + len(found)))
        at += len(words)
    return np.concatenate(hashes), np.concatenate(starts)


def into_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Add ``block``: ranges of doc_id that hold about ``block_bytes`` of text each."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    cuts = docs.agg(F.percentile_approx("doc_id", [k / blocks for k in range(1, blocks)], 100 * blocks)).first()[0] if blocks > 1 else []
    borders = np.array(cuts or [], np.int64)

    def find(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, ids.to_numpy(), side="left").astype(np.int32))

    return docs.withColumn("block", F.pandas_udf(find, "int")("doc_id")), blocks


def remove_repeated_passages(docs: DataFrame, length: int = PHRASE_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, spans, kept_text.

    A word is removed when a phrase of ``length`` words that covers it also starts in a
    document with a smaller doc_id.  ``spans`` lists the removed factors as (first word,
    number of words); kept words are joined by one space.  Phrases are judged on the input,
    not on what is left.  Null texts count as empty; texts shorter than a phrase stay whole;
    rows that share a doc_id do not remove each other's words.  doc_id must not be null.
    """
    texts, blocks = into_blocks(docs.select("doc_id", "text"), block_bytes)
    borders = np.array([(b << 64) // blocks for b in range(blocks)], np.uint64)

    def index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        phrases = np.unique(phrase_starts(split_words(rows["text"]), length)[0])
        cut = np.append(np.searchsorted(phrases, borders), len(phrases))
        some = [(b, key[0], phrases[cut[b]:cut[b + 1]].tobytes()) for b in np.flatnonzero(np.diff(cut))]
        return pd.DataFrame(some, columns=["part", "block", "phrases"])

    def seen_earlier(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        lists = [np.frombuffer(p, np.uint64) for p in rows["phrases"]]
        phrases, owner = np.concatenate(lists), np.repeat(rows["block"].to_numpy(), [len(p) for p in lists])
        order = np.argsort(phrases, kind="stable")  # of equal phrases, the earliest block comes first
        phrases, owner = phrases[order], owner[order]
        again = np.append(False, phrases[1:] == phrases[:-1])
        phrases, owner = phrases[again], owner[again]
        return pd.DataFrame([(b, phrases[owner == b].tobytes()) for b in np.unique(owner)], columns=["block", "phrases"])

    def factor(rows: pd.DataFrame, known: pd.DataFrame) -> Iterator[tuple]:
        rows = rows.sort_values("doc_id")
        documents = split_words(rows["text"])
        sizes = np.array([len(d) for d in documents], np.int64)
        rank = np.repeat(pd.factorize(rows["doc_id"])[0], sizes)
        phrases, starts = phrase_starts(documents, length)
        _, first, same = np.unique(phrases, return_index=True, return_inverse=True)
        repeated = rank[starts[first[same]]] < rank[starts]
        if len(known):
            repeated |= np.isin(phrases, np.concatenate([np.frombuffer(p, np.uint64) for p in known["phrases"]]))
        change = np.zeros(sizes.sum() + length + 1, np.int32)
        np.add.at(change, starts[repeated], 1)
        np.add.at(change, starts[repeated] + length, -1)
        covered = np.cumsum(change) > 0
        at = 0
        for doc_id, words in zip(rows["doc_id"], documents):
            gone = covered[at:at + len(words)]
            at += len(words)
            if not gone.any():
                yield doc_id, len(words), 0, [], b" ".join(words).decode()
                continue
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
            kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode()
            yield doc_id, len(words), int(gone.sum()), [{"start": a, "words": b - a} for a, b in edges.tolist()], kept

    def parse(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(factor(rows, known), columns=["doc_id", "n_words", "n_removed", "spans", "kept_text"])

    known = (texts.groupBy("block").applyInPandas(index, "part int, block int, phrases binary")
             .groupBy("part").applyInPandas(seen_earlier, "block int, phrases binary"))
    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        parse, "doc_id long, n_words long, n_removed long, spans array<struct<start:long,words:long>>, kept_text string")
