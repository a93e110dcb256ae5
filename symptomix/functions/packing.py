"""Symptom cells packed into a few numbers: two bits for each cell's code.

Hundreds of cells per case are slow to write, sort and move one by one, as columns or as array
elements.  Packed, the codes of all cells of a case take about a dozen numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from symptomix.functions.cells import INVALID_CELL, NULL_CELL, ONE, cell_number_sql
from symptomix.functions.sql import ident

# Codes in one bigint; its upper two bits stay free, so no code reaches the sign.
PER_WORD = 31
_LOW_BITS = sum(1 << 2 * i for i in range(PER_WORD))


def pack_codes(names, layout) -> Column:
    """The codes of ``names`` (as in ``cells.codes_array``) as an array<bigint>."""
    words = []
    for start in range(0, len(names), PER_WORD):
        cells = []
        for i, name in enumerate(names[start:start + PER_WORD]):
            value = ident(name) if layout.is_integer(name) else cell_number_sql(name, layout.is_text(name))
            cells.append(f"CASE WHEN {value} = 0 THEN 0L WHEN {value} = 1 THEN {ONE << 2 * i}L "
                         f"WHEN {ident(name)} IS NULL THEN {NULL_CELL << 2 * i}L ELSE {INVALID_CELL << 2 * i}L END")
        while len(cells) > 1:  # as a balanced tree, which is no deeper than a few operators
            cells = [f"({' | '.join(cells[i:i + 2])})" for i in range(0, len(cells), 2)]
        words.append(cells[0])
    return F.expr(f"cast(array({', '.join(words)}) as array<bigint>)")


def code_sql(position: int, packed: str) -> str:
    """SQL text of the code at ``position``, as a bigint."""
    return f"(shiftright({packed}[{position // PER_WORD}], {2 * (position % PER_WORD)}) & 3L)"


def unpack_codes(width: int, packed: str = "packed") -> Column:
    """All ``width`` codes as an array<tinyint>."""
    return _unpacked(width, packed, "tinyint")


def unpack_flags(width: int, packed: str = "packed") -> Column:
    """All ``width`` codes of a complete case, each 0 or 1, as its feature vector: an array<double>."""
    return _unpacked(width, packed, "double")


def _unpacked(width: int, packed: str, kind: str) -> Column:
    # As part of a whole stage's code, hundreds of elements make one method that is too long for the JVM to
    # compile, and take 50 times as long.  Spark leaves expressions with a lambda function out of that code.
    cells = ", ".join(f"cast({code_sql(j, packed)} as {kind})" for j in range(width))
    return F.expr(f"CASE WHEN forall({packed}, w -> w IS NOT NULL) THEN array({cells}) END")


def packed_has(code: int, packed: str = "packed") -> Column:
    """True if any packed code is ``code``, which is NULL_CELL or INVALID_CELL."""
    low = "" if code == INVALID_CELL else "~"
    return F.expr(f"exists({packed}, w -> (shiftright(w, 1) & {low}w & {_LOW_BITS}L) != 0L)")
