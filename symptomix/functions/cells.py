"""Reading symptom cells: integers as they are, text as the number it denotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around text cells and labels.
WHITESPACE = " \t\n\r\f\v"

# A plain decimal number.  Casts alone would also read '1d', '1f' and '0x1p0' as 1.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Cell codes packed into a case's ``codes`` array.
ZERO, ONE, NULL_CELL, INVALID_CELL = 0, 1, 2, 3


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def is_blank(col: Column | str) -> Column:
    """True when the text is null or empty after trimming white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (trim_ws(c) == "")


def cell_number(name: str, is_text: bool) -> Column:
    """The numeric value of a symptom cell, as a double.

    Integer cells are taken as they are; a text cell is the number its trimmed text
    denotes, or null when it denotes none ('yes', 'n/a', '').
    """
    if is_text:
        text = trim_ws(name)
        return F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.col(name).cast("double")


def cell_code(name: str, is_text: bool) -> Column:
    """0 or 1 for a valid flag, 2 for a null cell, 3 for anything else."""
    v = cell_number(name, is_text)
    return (F.when(F.col(name).isNull(), F.lit(NULL_CELL))
            .when(v == 0, F.lit(ZERO))
            .when(v == 1, F.lit(ONE))
            .otherwise(F.lit(INVALID_CELL))).cast("tinyint")


_WS_SQL = "' \\t\\n\\r\\f\\u000B'"


def cell_number_sql(name: str, is_text: bool) -> str:
    """SQL text of :func:`cell_number`."""
    q = "`" + name.replace("`", "``") + "`"
    if is_text:
        text = f"btrim({q}, {_WS_SQL})"
        return f"CASE WHEN {text} RLIKE '{NUMBER}' THEN try_cast({text} as double) END"
    return f"cast({q} as double)"


def cell_code_sql(name: str, is_text: bool, is_integer: bool = False) -> str:
    """SQL text of :func:`cell_code`.  Integers are compared as they are, which takes half the time."""
    q = "`" + name.replace("`", "``") + "`"
    v = q if is_integer else cell_number_sql(name, is_text)
    return (f"cast(CASE WHEN {q} IS NULL THEN {NULL_CELL} WHEN {v} = 0 THEN {ZERO} "
            f"WHEN {v} = 1 THEN {ONE} ELSE {INVALID_CELL} END AS tinyint)")


def cell_key_sql(name: str, is_text: bool) -> str:
    """SQL text of :func:`cell_key`."""
    num = f"cast({cell_number_sql(name, is_text)} as string)"
    if not is_text:
        return num
    q = "`" + name.replace("`", "``") + "`"
    return f"coalesce({num}, concat('text:', btrim({q}, {_WS_SQL})))"


def codes_array(names, layout) -> Column:
    """The packed cell codes of ``names`` (in order) as one array<tinyint> expression."""
    return F.expr("array(" + ", ".join(cell_code_sql(c, layout.is_text(c), layout.is_integer(c)) for c in names) + ")")


def has_code(code: int, codes: str = "codes") -> Column:
    """True if any of the packed ``codes`` is ``code``."""
    return F.array_contains(codes, F.lit(code).cast("tinyint"))


def count_code(code: int, codes: str = "codes") -> Column:
    """How many of the packed ``codes`` are ``code``.

    Like :func:`has_code` it is compiled; a lambda would be interpreted for each of hundreds of cells.
    """
    return F.size(codes) - F.size(F.array_remove(codes, F.lit(code).cast("tinyint")))


def cell_key(name: str, is_text: bool) -> Column:
    """A comparable form of a cell: its number as text, else its trimmed text; null stays null."""
    num = cell_number(name, is_text)
    if not is_text:
        return num.cast("string")
    return F.coalesce(num.cast("string"), F.concat(F.lit("text:"), trim_ws(name)))
