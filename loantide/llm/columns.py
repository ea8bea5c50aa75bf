"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by a space, tab, line feed, vertical tab, form feed or carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitised ``text``, to avoid name collisions with an operator's own columns."""
    return documents.select(F.col("doc_id").cast("long"), sanitised_text())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda in ``body`` reads it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a row is in ``fold``, using the CRC-32 of ``doc_id`` as text so any engine can reproduce it."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )
