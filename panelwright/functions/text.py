"""Column expressions that normalise the raw text of statistical observations.

Every helper returns a Spark ``Column`` built from built-in functions, so the
work stays inside the JVM and inside whole-stage code generation. None of them
collects or triggers a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent; or inf / infinity. Case-insensitive.
NUMBER_PATTERN = r"(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)$"

_INTEGER_PATTERN = r"^[+-]?\d+$"
_PLAIN_DECIMAL = r"^-?[0-9]+([.][0-9]+)?\z"

# Cell texts that mean "no value" in a delimited response body (the usual
# missing-value markers of spreadsheet and data-frame tools).
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Bounds of a signed 64-bit integer as doubles; the upper bound is exclusive.
_BIGINT_LOW = -9.223372036854775808e18
_BIGINT_HIGH = 9.223372036854775808e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Spark's one-argument ``trim`` removes only the space character, which
    would leave tabs and no-break spaces around codes; trimming the whole
    White_Space set is a plain character scan, with no regular expression.
    """
    return F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def norm_country(c: Column | str) -> Column:
    """Area code as compared everywhere: stripped and upper-cased."""
    return F.upper(strip_ws(c))


def norm_code(c: Column | str) -> Column:
    """Measure code: stripped, case kept (codes are case-sensitive)."""
    return strip_ws(c)


def lenient_double(c: Column | str) -> Column:
    """Text to double when it is a plain number, else null.

    The pattern guard keeps out what a bare cast would accept although it is no
    number here: ``NaN``, ``1d``, ``1f``. Infinities are kept as values.
    """
    s = strip_ws(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def lenient_year(c: Column | str) -> Column:
    """Text to bigint when it is a number with an integral value that fits.

    ``2021.0`` and ``2e3`` are years; ``2022.5``, quarters and infinities are not.
    Plain digit strings are cast directly so that no precision is lost.
    """
    s = strip_ws(c)
    d = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    via_double = F.when(
        (d == F.floor(d)) & (d >= F.lit(_BIGINT_LOW)) & (d < F.lit(_BIGINT_HIGH)),
        d.cast("bigint"),
    )
    return F.when(s.rlike(_INTEGER_PATTERN), s.try_cast("bigint")).otherwise(via_double)


def _sql_text(value: str) -> str:
    """A Spark SQL string literal of ``value``; characters outside printable
    ASCII are written as ``\\uXXXX`` escapes."""
    out = []
    for ch in value:
        if ch in "\\'":
            out.append("\\" + ch)
        elif " " <= ch <= "~":
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04x}")
    return "'" + "".join(out) + "'"


def text_array(values) -> Column:
    """A literal ``array<string>``, built as one SQL expression (one call to
    the JVM instead of one per element)."""
    return F.expr("array(" + ", ".join(_sql_text(v) for v in values) + ")")


def strip_ws_sql(expr: str) -> str:
    """``strip_ws`` as Spark SQL text over the SQL expression ``expr``."""
    return f"btrim(CAST({expr} AS STRING), {_sql_text(WHITE_SPACE)})"


def lenient_double_sql(expr: str) -> str:
    """``lenient_double`` as Spark SQL text; a plain decimal, the common case, needs no stripping."""
    s = strip_ws_sql(expr)
    return (f"CASE WHEN {expr} RLIKE r'{_PLAIN_DECIMAL}' THEN try_cast({expr} AS DOUBLE) "
            f"WHEN {s} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({s} AS DOUBLE) END")


def lenient_year_sql(expr: str) -> str:
    """``lenient_year`` as Spark SQL text.

    Four characters that make a number of 1000 or more are four digits, so the
    common case needs neither stripping nor a pattern.
    """
    s = strip_ws_sql(expr)
    d = f"try_cast({s} AS DOUBLE)"
    return (f"CASE WHEN length({expr}) = 4 AND try_cast({expr} AS BIGINT) >= 1000 THEN try_cast({expr} AS BIGINT) "
            f"WHEN {s} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({s} AS BIGINT) "
            f"WHEN {s} RLIKE r'{NUMBER_PATTERN}' THEN "
            f"CASE WHEN {d} = floor({d}) AND {d} >= {_BIGINT_LOW!r} AND {d} < {_BIGINT_HIGH!r} "
            f"THEN CAST({d} AS BIGINT) END END")


def null_if_missing_sql(expr: str, tokens=MISSING_TOKENS) -> str:
    """``null_if_missing`` as Spark SQL text over the SQL expression ``expr``."""
    listed = ", ".join(_sql_text(v) for v in ("",) + tuple(tokens))
    return f"CASE WHEN {expr} IN ({listed}) THEN NULL ELSE {expr} END"


def null_if_missing(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Null for an empty cell or a missing-value token; other text verbatim."""
    c = _col(c)
    missing = (c == "") | F.array_contains(text_array(("",) + tuple(tokens)), c)
    return F.when(missing, F.lit(None).cast("string")).otherwise(c)
