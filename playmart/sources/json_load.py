"""Strict loading of raw JSON-lines records into typed staging rows.

Two load styles exist:

* the activity log goes through a JSON path mapping: the n-th path feeds
  the n-th column after ``event_id``;
* the catalog matches JSON keys to column names.

Both parse each line once into a VARIANT and convert every column by the
rules of :mod:`playmart.functions.json_values`.  A line is rejected when
it is not exactly one JSON object, when a value does not fit its column,
or when a required column is missing or null.  ``parse_*`` functions keep
every line and add a ``reason`` column (NULL for accepted lines), so the
all-or-nothing loads, the quarantine loads and the reject report share
one parse.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playmart.functions.json_values import (
    convert,
    extract_parts,
    is_double,
    kind_of,
    parse_document,
    plain_decimal,
    quoted_numbers,
    single_object_reason,
    value_at,
)
from playmart.operators.identity import stabilize
from playmart.schemas import LOG_FIELDS, SONG_FIELDS
from playmart.sources.tables import spread

LINE_COLUMNS = ["file_path", "line_no", "line"]
LOG_REQUIRED = ("sessionId", "userId")
SONG_REQUIRED = ("song_id", "artist_id")
_KEY_IN_PATH = re.compile(r"^\$\[\s*'((?:[^'\\]|\\.)*)'\s*\]$|^\$\.([A-Za-z_][A-Za-z0-9_]*)$")


class MappingError(ValueError):
    """The JSON path mapping does not have one path per log column."""


class LoadRejected(RuntimeError):
    """An all-or-nothing load met lines it cannot accept; nothing was appended."""


def mapping_paths(jsonpaths: DataFrame) -> list[str]:
    """The mapping's paths in position order; exactly one per log column.

    The mapping is a fixed-size configuration table (one row per log
    column), so it is read on the driver.
    """
    rows = jsonpaths.select("position", "path").orderBy("position").collect()
    paths = [r["path"] for r in rows]
    if len(paths) != len(LOG_FIELDS):
        raise MappingError(f"the JSON path mapping has {len(paths)} paths; {len(LOG_FIELDS)} are needed")
    return paths


def key_of_path(path: str) -> str | None:
    """The top-level key named by a ``$['key']`` or ``$.key`` path, else None."""
    m = _KEY_IN_PATH.match(path.strip())
    if not m:
        return None
    return m.group(1) if m.group(1) is not None else m.group(2)


def _parse(lines: DataFrame, fields, paths: list[str], required: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse in stages: document, values by path, typed readings, then rules.

    Each stage is its own projection holding plain columns, so every
    variant decoding runs once per row and the generated code of the last
    stage stays small enough for whole-stage codegen.  Of a key that an
    object repeats, the last value counts.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc, carried = F.col("__doc"), [*LINE_COLUMNS, *keep]
    staged = spread(lines).select(*carried, parse_document(F.col("line")).alias("__doc"))
    staged = staged.select(
        *carried,
        single_object_reason(F.col("line"), doc).alias("__why"),
        *[value_at(doc, path).alias(f"__v{i}") for i, path in enumerate(paths)],
    )
    staged = staged.select(
        *carried, "__why", *[c for i in range(len(paths)) for c in (F.col(f"__v{i}"), kind_of(F.col(f"__v{i}")).alias(f"__k{i}"))]
    )
    # Only a line with such a number in a text column is read once more.
    long_number = reduce(Column.__or__, [is_double(F.col(f"__k{i}")) for i, (_, t) in enumerate(fields) if isinstance(t, StringType)])
    staged = staged.withColumn("__sent", F.when(long_number, parse_document(quoted_numbers(F.col("line")))))
    part_cols, part_refs = [], []
    for i, (name, data_type) in enumerate(fields):
        as_sent = F.try_variant_get(F.col("__sent"), paths[i], "string")
        parts = extract_parts(F.col(f"__v{i}"), F.col(f"__k{i}"), data_type, as_sent)
        refs = {}
        for key, expr in parts.items():
            part_cols.append(expr.alias(f"__{key}{i}"))
            refs[key] = F.col(f"__{key}{i}")
        part_refs.append(refs)
    staged = staged.select(*carried, "__why", *part_cols)
    # One expression for the numbers of all text columns, in lines that have such a number.
    texts = [refs for refs in part_refs if "text" in refs]
    long_number = reduce(Column.__or__, [is_double(refs["kind"]) for refs in texts])
    staged = staged.withColumn("__plain", F.when(long_number, F.transform(F.array(*[refs["text"] for refs in texts]), plain_decimal)))
    for i, refs in enumerate(texts):
        refs["plain"] = F.col("__plain")[i]
    values, reasons = [], [F.col("__why")]
    by_name = {}
    for i, (name, data_type) in enumerate(fields):
        conv = convert(part_refs[i], name, data_type)
        values.append(conv.value.alias(name))
        reasons.append(conv.reason)
        by_name[name] = F.col(name)
    typed = staged.select(*carried, *values, *[r.alias(f"__r{j}") for j, r in enumerate(reasons)])
    required_reasons = [F.when(by_name[name].isNull(), F.lit(f"{name}: missing or null")) for name in required]
    reason = F.coalesce(*[F.col(f"__r{j}") for j in range(len(reasons))], *required_reasons)
    return typed.select(*carried, *[name for name, _ in fields], reason.alias("reason"))


def parse_log_lines(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Every log line with its 18 typed columns and a rejection ``reason``."""
    if len(paths) != len(LOG_FIELDS):
        raise MappingError(f"the JSON path mapping has {len(paths)} paths; {len(LOG_FIELDS)} are needed")
    return _parse(lines, LOG_FIELDS, paths, LOG_REQUIRED)


def parse_song_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every catalog line with its 10 typed columns, those in ``keep`` and a rejection ``reason``."""
    paths = [f"$['{name}']" for name, _ in SONG_FIELDS]
    return _parse(lines, SONG_FIELDS, paths, SONG_REQUIRED, keep)


def accepted(parsed: DataFrame, fields) -> DataFrame:
    """The typed rows of accepted lines."""
    return parsed.where(F.col("reason").isNull()).select(*[name for name, _ in fields])


def rejected(parsed: DataFrame, table: str) -> DataFrame:
    """Rejected lines: table, file, line_no, raw_record, reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(table).alias("table"),
        F.col("file_path").alias("file"),
        F.col("line_no"),
        F.col("line").alias("raw_record"),
        F.col("reason"),
    )


def load_rejects(log_lines: DataFrame, paths: list[str], song_lines: DataFrame) -> DataFrame:
    """Every raw log or catalog line that the staging loads reject.

    The reasons are written before rows are picked by them: a filter on a
    reason would parse each line again for the column that is returned.
    """
    reasons = lambda parsed: stabilize(parsed.select(*LINE_COLUMNS, "reason"))
    log = rejected(reasons(parse_log_lines(log_lines, paths)), "staging_events")
    songs = rejected(reasons(parse_song_lines(song_lines)), "staging_songs")
    return log.unionByName(songs)


def describe_rejects(rejects: DataFrame, limit: int = 5) -> str:
    """A short message naming how many lines were rejected and a few of them."""
    sample = rejects.select("file", "line_no", "reason").limit(limit).collect()
    shown = "; ".join(f"{r['file']}:{r['line_no']} {r['reason']}" for r in sample)
    return f"lines rejected, e.g. {shown}"
