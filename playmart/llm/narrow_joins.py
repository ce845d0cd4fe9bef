"""Joining whole texts with a narrow table without moving the texts, where that is possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most rows of a few numbers each that are copied to all tasks, about 50 MB in memory.
COPIED_ROWS = 1_000_000


def join_texts(texts: DataFrame, narrow: DataFrame, on: Column | str, how: str = "inner") -> DataFrame:
    """``texts`` joined with ``narrow``, a stored table of a few numeric columns.

    The rows of ``narrow`` are counted.  Up to ``COPIED_ROWS`` they are copied
    to all tasks and the texts stay where they are; beyond it both sides
    are shuffled.
    """
    small = narrow.count() <= COPIED_ROWS
    return texts.join(F.broadcast(narrow) if small else narrow, on, how)
