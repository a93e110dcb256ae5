"""Wide expressions as SQL text.

A case sheet has hundreds of symptom columns.  Building one Column object per
column costs a round trip to the JVM each; writing the whole expression as SQL
text and parsing it once (``F.expr``) builds the same Catalyst tree in one call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ident(name: str) -> str:
    """A quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(items) -> Column:
    """array('a', 'b', ...) as one expression."""
    return F.expr("array(" + ", ".join(string_literal(s) for s in items) + ")")


def number_array(items, cast: str = "double") -> Column:
    """array(...) of numeric literals, cast to ``cast``."""
    body = ", ".join(repr(float(v)) if cast == "double" else str(int(v)) for v in items)
    return F.expr(f"cast(array({body}) as array<{cast}>)")


def array_of(parts: list[str], alias: str | None = None) -> Column:
    """array(<part>, <part>, ...) of SQL expressions (aggregates allowed inside ``agg``)."""
    col = F.expr("array(" + ", ".join(parts) + ")")
    return col.alias(alias) if alias else col


def element_sums(array_col: str, width: int, alias: str = "sums") -> Column:
    """An aggregate: the per-position sums of a numeric array column, as an array."""
    return array_of([f"sum({ident(array_col)}[{j}])" for j in range(width)], alias)
