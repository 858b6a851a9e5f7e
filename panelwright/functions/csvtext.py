"""Column expressions that split delimited text into records and fields.

A response body is one string. These helpers cut it into records and each
record into fields with regular expressions and higher-order array functions,
so a body is parsed by the executor that holds it, without a Python worker.

Rules: records end at LF or CRLF; fields are separated by commas; a field that
starts with a double quote runs to the matching closing quote, may contain
commas, and writes a quote as two quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by its separating comma (a comma is put in front of the
# record so that every field, the first included, has one). A quoted field must
# be followed by a comma or the end of the record; anything else is read as
# plain text up to the next comma.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
_QUOTED = r'^"(?:[^"]++|"")*+"$'


def split_records(text: Column) -> Column:
    """Non-empty records of a text, in order; line ends are LF or CRLF.

    Runs of line ends (empty records) are first collapsed into one LF and
    leading and trailing line ends removed, so a plain split yields exactly
    the non-empty records without a per-element filter.
    """
    collapsed = F.regexp_replace(text, r"(?:\r?\n)+", "\n")
    trimmed = F.regexp_replace(collapsed, r"\A\n|\n\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "\n", -1))


def unquote(field: Column) -> Column:
    """Cell value of a raw field: quotes removed, doubled quotes made single."""
    return F.when(
        field.rlike(_QUOTED),
        F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"'),
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Cell values of one record as ``array<string>``, unquoted.

    Records without any double quote, the common case, are split at commas
    directly; only quoted records go through the field pattern.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    return F.when(F.instr(record, '"') == 0, F.split(record, ",", -1)).otherwise(
        F.transform(raw, unquote))


def split_fields_sql(record: str) -> str:
    """``split_fields`` as Spark SQL text over the SQL expression ``record``.

    Plans built from many column expressions cost one call into the JVM per
    expression node; a projection written as SQL text costs one call in all.
    """
    unquoted = (f"CASE WHEN f RLIKE r'{_QUOTED}' "
                "THEN regexp_replace(substring(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END")
    return (f"CASE WHEN instr({record}, '\"') = 0 THEN split({record}, ',', -1) "
            f"ELSE transform(regexp_extract_all(concat(',', {record}), r'{_FIELD}', 1), f -> {unquoted}) END")
