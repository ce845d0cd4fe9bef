"""String functions used by the reports.

All but ``normalize_name`` are built-in Spark expressions.  Unicode
composition and full case folding have no built-in equivalent, so
``normalize_name`` is a vectorised pandas UDF; callers apply it to
distinct names only, never to every log row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regex: (?U) makes \s match Unicode white space as well.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def state_of_location(location: Column | str) -> Column:
    """Text after the last ', ' of a metro-area location, trimmed.

    NULL when the location is NULL or holds no ', '.
    """
    loc = _col(location)
    return F.when(F.instr(loc, ", ") > 0, strip_space(F.substring_index(loc, ", ", -1)))


def platform_of_agent(user_agent: Column | str) -> Column:
    """Device platform of a browser string: after the first '(' up to ';' or ')'.

    Quotes wrapped around the string do not matter.  NULL when the
    string is NULL or has no '('.
    """
    ua = _col(user_agent)
    return F.when(F.instr(ua, "(") > 0, strip_space(F.regexp_extract(ua, r"\(([^;)]*)", 1)))


def _name_normalizer():
    """Build the UDF as a closure, so executors receive its code with it.

    Workers then need no copy of this package to run it.
    """

    def normalize(names: pd.Series) -> pd.Series:
        import unicodedata

        def one(s):
            if s is None:
                return None
            return " ".join(unicodedata.normalize("NFC", s).casefold().split())

        return names.map(one)

    return F.pandas_udf(normalize, T.StringType())


normalize_name = _name_normalizer()
normalize_name.__doc__ = "NFC composition, full case folding, trimmed, inner white space collapsed."
