"""Fingerprints of texts by winnowing: few hashes that any long enough common passage shares.

Every run of ``GRAM`` characters has a rolling hash.  Of each window of ``WINDOW`` consecutive
hashes the smallest is chosen, of equal ones the rightmost, and kept with its position.  Texts
that share a passage of GRAM + WINDOW - 1 characters share at least one chosen hash of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from symptomix.llm.words import MULTIPLIER, mixed

GRAM, WINDOW = 16, 32
LOT = 200  # texts whose fingerprints are handed over at once
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


def gram_hashes(chars: np.ndarray, length: int) -> np.ndarray:
    """One 32-bit hash per run of ``length`` characters.

    Running sums of characters times rising powers roll along the text: a run's sum is the
    difference of two, and dividing by its first power makes it the same wherever it stands.
    """
    def powers(base: np.uint64) -> np.ndarray:
        factors = np.full(len(chars), base)
        factors[:1] = 1
        return np.cumprod(factors)

    sums = np.append(np.uint64(0), np.cumsum((chars + np.uint64(1)) * powers(MULTIPLIER)))
    runs = sums[length:] - sums[:-length]
    return mixed(runs * powers(INVERSE)[:len(runs)]) >> HALF


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The chosen hashes and their positions in characters, in order of position.

    A text shorter than a gram or a window counts as one gram or window; an empty one has none.
    """
    chars = np.frombuffer((text or "").encode("utf-32-le"), np.uint32).astype(np.uint64)
    if not len(chars):
        return chars, chars
    hashes = gram_hashes(chars, min(gram, len(chars)))
    # The hash above, the position from the end below: the smallest value is the rightmost smallest hash.
    least = hashes << HALF | LOW - np.arange(len(hashes), dtype=np.uint64)
    left, width = min(window, len(hashes)), 1
    while width < left:
        step = min(width, left - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    chosen = least[np.append(True, least[1:] != least[:-1])]
    return chosen >> HALF, LOW - (chosen & LOW)


def chosen(texts: pa.Array, gram: int, window: int) -> pa.Array:
    """The fingerprints of a lot of texts."""
    found = [winnow(text.as_py(), gram, window) for text in texts]
    ends = np.cumsum([0, *(len(hashes) for hashes, _ in found)])
    parts = [np.concatenate([f[i] for f in found]).view(np.int64) for i in (0, 1)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(p) for p in parts], ["hash", "position"]))


def with_fingerprints(rows: DataFrame, columns: list[str], gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``rows`` with a fingerprint in place of each of the text ``columns``.

    A fingerprint is an array<struct<hash: long, position: long>>, in order of position and empty
    for a null.  Fingerprints are handed over in small lots, so memory doesn't grow with a batch.
    """
    kind = rows.sparkSession.createDataFrame([], "f array<struct<hash: long, position: long>>").schema["f"].dataType
    schema = StructType([StructField(f.name, kind) if f.name in columns else f for f in rows.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), LOT):
                part = batch.slice(at, LOT)
                yield pa.RecordBatch.from_arrays([chosen(c, gram, window) if name in columns else c
                                                  for name, c in zip(part.schema.names, part.columns)], names=part.schema.names)

    return rows.mapInArrow(run, schema)


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of the hashes of two fingerprints that both hold, 0 to 1; two empty ones are alike."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    union = F.size(F.array_union(a["hash"], b["hash"]))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a["hash"], b["hash"])) / union)


def as_text(chosen: Column | str) -> Column:
    """A fingerprint as text: ``position:hash`` in hexadecimal, separated by spaces."""
    return F.array_join(F.transform(chosen, lambda x: F.lower(F.concat(F.hex(x["position"]), F.lit(":"), F.hex(x["hash"])))), " ")
