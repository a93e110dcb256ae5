"""Normalising diagnosis texts so spelling variants meet their catalog name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalize_label_text(text: str | None) -> str | None:
    """Unicode NFC, runs of white space collapsed to one space, trimmed, upper-cased."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).upper()


@F.pandas_udf(StringType())
def _normalize_labels(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_label_text, na_action="ignore")


def normalized_label(col: Column | str) -> Column:
    """Column form of :func:`normalize_label_text`.

    Spark has no Unicode normalisation function, so this runs in Python over Arrow
    batches.  Apply it to distinct texts (a few thousand), never to every sheet row.
    """
    return _normalize_labels(F.col(col) if isinstance(col, str) else col)
