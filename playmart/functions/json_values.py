"""Typed conversion of JSON values into warehouse columns.

A raw line is parsed once into a VARIANT (``try_parse_json``); every
column is then pulled out of it by a JSON path and converted by the
strict rules below.  Each conversion returns the value and, when the
value does not fit, a short reason.  All of it is built-in SQL, so the
parse, the checks and the casts run in the JVM inside codegen.

Rules:

* string column: JSON strings as they are; JSON numbers as their decimal
  text; booleans as ``true``/``false``; objects and arrays do not fit.
* integer column: JSON numbers without a fraction that fit the type,
  whatever their notation (``1540919166796.0`` and ``1.5E12`` fit
  bigint); strings do not fit.
* double column: any JSON number; strings do not fit.
* JSON null and a missing path both give NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_RANGE = {
    "bigint": (-(2**63), 2**63 - 1),
    "int": (-(2**31), 2**31 - 1),
    "smallint": (-(2**15), 2**15 - 1),
}

#: The largest exponent of a number that is written out.
MOST_ZEROS = 100_000


@dataclass(frozen=True)
class Converted:
    value: Column
    reason: Column


def parse_document(line: Column) -> Column:
    """Parse a line into a VARIANT; NULL when it is not valid JSON."""
    return F.try_parse_json(line)


def single_object_reason(line: Column, doc: Column) -> Column:
    """Reason why a line is not exactly one JSON object, else NULL.

    ``try_parse_json`` stops after the first value, so text after it
    (a second object, stray characters) must be found separately.  A line
    that starts with ``{``, ends with ``}`` and holds no other ``}`` is one
    object whenever it parses: the common, flat case.  Any other line is
    put in an array in front of its own digest.  The digest is the second
    element only if the line is one whole value, however deeply it nests.
    """
    n_close = F.length(line) - F.length(F.replace(line, F.lit("}"), F.lit("")))
    flat = line.startswith("{") & line.endswith("}") & (n_close == 1)
    digest = F.md5(line.cast("binary"))
    sealed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), digest, F.lit('"]')))
    alone = F.try_variant_get(sealed, "$[1]", "string").eqNullSafe(digest)
    return (
        F.when(line.isNull(), F.lit("empty line"))
        .when(doc.isNull(), F.lit("not valid JSON"))
        .when(flat, F.lit(None).cast("string"))
        .when(~line.rlike(r"^[ \t\r\n]*\{"), F.lit("not a JSON object"))
        .when(~alone, F.lit("text after the JSON object"))
    )


def value_at(doc: Column, path: str) -> Column:
    """The VARIANT at a JSON path (``$['key']`` style); NULL when missing."""
    return F.variant_get(doc, path, "variant")


_WHOLE_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _is_number(kind: Column) -> Column:
    # Plain comparisons: this runs for every value of every line.
    return kind.isin(*_WHOLE_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def is_double(kind: Column) -> Column:
    return kind.isin("DOUBLE", "FLOAT")


def kind_of(v: Column) -> Column:
    """The JSON type of VARIANT ``v``: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID, OBJECT<...>, ..."""
    return F.schema_of_variant(v)


def quoted_numbers(line: Column) -> Column:
    """A JSON text with every number as a string, digit by digit as sent.

    A VARIANT keeps about 17 digits of numbers that fit no decimal type.
    """
    # From the last number on: whole strings and all else that can't begin a number, then a number.
    return F.regexp_replace(line, r'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)', '$1"$2"')


def plain_decimal(number: Column) -> Column:
    """A JSON number's text without exponent or needless zeros: ``1.50e-3`` gives ``0.0015``, ``5.0`` gives ``5``.

    A number with an exponent beyond ``MOST_ZEROS`` stays as sent.
    """
    part = lambda i: F.regexp_extract(number, r"^(-?)(\d+)(?:\.(\d+))?(?:[eE]\+?(-?\d+))?$", i)
    power = F.when(part(4) == "", 0).otherwise(part(4).try_cast("int"))
    left, right = F.greatest(power, F.lit(0)), F.greatest(-power, F.lit(0))
    # All digits, with enough zeros on both sides to move the point.
    digits = F.concat(F.repeat(F.lit("0"), right), part(2), part(3), F.repeat(F.lit("0"), left - F.length(part(3))))
    point = F.length(part(2)) + power + right
    whole = F.regexp_replace(F.substring(digits, F.lit(1), point), r"^0+(?=\d)", "")
    rest = F.regexp_replace(F.substring(digits, point + 1, F.length(digits)), "0+$", "")
    plain = F.concat(part(1), whole, F.when(rest == "", "").otherwise(F.concat(F.lit("."), rest)))
    return F.when(F.abs(power) <= MOST_ZEROS, F.regexp_replace(plain, "^-0$", "0")).otherwise(number)


def extract_parts(v: Column, kind: Column, data_type: T.DataType, as_sent: Column) -> dict[str, Column]:
    """The typed readings of VARIANT ``v`` (of JSON type ``kind``) for ``data_type``.

    ``as_sent`` is the text of a number that the VARIANT keeps as a double.

    Numeric readings are taken only from JSON numbers: a failed variant
    cast costs an exception per value, so values that cannot fit are never
    cast.  Computed once per row as plain columns, so the rules can refer
    to them many times without repeating the variant decoding.
    """
    number = _is_number(kind)
    parts = {"kind": kind, "isnull": v.isNull()}
    if isinstance(data_type, T.StringType):
        parts["text"] = F.when(is_double(kind), as_sent).when(number | kind.isin("STRING", "BOOLEAN"), F.try_variant_get(v, "$", "string"))
    elif isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        # Integer literals, the common case, avoid decimal arithmetic.
        parts["int"] = F.when(kind.isin(*_WHOLE_KINDS), F.try_variant_get(v, "$", "bigint"))
        parts["dec"] = F.when(number & ~kind.isin(*_WHOLE_KINDS), F.try_variant_get(v, "$", "decimal(38,9)"))
        # The decimal above is rounded, so a fraction is looked for in the value itself.
        exact = F.try_variant_get(v, "$", "string").rlike(r"\.\d*[1-9]")
        double = F.try_variant_get(v, "$", "double")
        parts["fraction"] = F.when(kind.startswith("DECIMAL"), exact).when(is_double(kind), F.rint(double) != double)
    elif isinstance(data_type, T.DoubleType):
        parts["dbl"] = F.when(number, F.try_variant_get(v, "$", "double"))
    else:
        raise TypeError(f"no JSON conversion for {data_type}")
    return parts


def convert(parts: dict[str, Column], name: str, data_type: T.DataType) -> Converted:
    """Value and rejection reason of column ``name`` from its extracted parts.

    A text column has one more part, ``plain``: :func:`plain_decimal` of its text.
    """
    kind = parts["kind"]
    is_null = parts["isnull"] | (kind == "VOID")
    is_number = _is_number(kind)
    if isinstance(data_type, T.StringType):
        value = (
            F.when(is_null, F.lit(None).cast("string"))
            .when(is_double(kind), parts["plain"])
            .when(is_number | kind.isin("STRING", "BOOLEAN"), parts["text"])
        )
        fits = is_null | kind.isin("STRING", "BOOLEAN") | is_number
        return Converted(value, F.when(~fits, F.lit(f"{name}: not a scalar")))
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        sql_type = data_type.simpleString()
        lo, hi = _INT_RANGE[sql_type]
        whole, dec = parts["int"], parts["dec"]
        dec_integral = dec.isNotNull() & ~parts["fraction"]
        integral = whole.isNotNull() | dec_integral
        as_long = F.coalesce(whole, F.when(dec_integral & (dec >= F.lit(-(2**63))) & (dec <= F.lit(2**63 - 1)), dec.cast("bigint")))
        in_range = F.when(
            whole.isNotNull(), (whole >= F.lit(lo)) & (whole <= F.lit(hi))
        ).otherwise((dec >= F.lit(lo)) & (dec <= F.lit(hi)))
        value = F.when(is_null, F.lit(None).cast(sql_type)).when(is_number & integral & in_range, as_long.cast(sql_type))
        reason = (
            F.when(is_null, F.lit(None).cast("string"))
            .when(~is_number, F.lit(f"{name}: not a number"))
            .when((whole.isNull() & dec.isNull()) | ~in_range, F.lit(f"{name}: out of range for {sql_type}"))
            .when(~integral, F.lit(f"{name}: has a fraction"))
        )
        return Converted(value, reason)
    value = F.when(is_null, F.lit(None).cast("double")).when(is_number, parts["dbl"])
    return Converted(value, F.when(~is_null & ~is_number, F.lit(f"{name}: not a number")))
