"""Column expressions shared by the operators.

JSON values arrive as VARIANT leaves (see ``tidewater.sources.envelopes``).
``json_kind`` names the JSON type of a leaf, and ``typed_value`` keeps a leaf
only when its JSON type fits the declared column type, so a string where a
number belongs, or a fraction where an integer belongs, becomes NULL instead
of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped before a string counts as empty: space, tab, CR, LF.
TRIM_CHARS = " \t\r\n"

# The verdict line a run report ends with, and the tag the alert rule looks for.
ISSUE_TAG = "ISSUES_FOUND=True"
VERDICT_PATTERN = r"(?:\A|\n)ISSUES_FOUND=(True|False)\s*\z"

ALERT_SUBJECT = "Data Quality Issue Detected"


def json_kind(v: Column) -> Column:
    """JSON type of a VARIANT leaf: BIGINT, DOUBLE, DECIMAL(p,s), STRING, VOID, ..."""
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def fits_type(v: Column, data_type: str) -> Column:
    """True when the leaf holds a JSON value of the declared type.

    Integers fit bigint; integers, fractions, NaN and infinities fit double;
    only JSON strings fit string.  NULL for an absent key or a JSON null.
    """
    kind = json_kind(v)
    return F.when(kind.isNotNull() & (kind != "VOID"), _kind_fits(kind, data_type))


def _kind_fits(kind: Column, data_type: str) -> Column:
    if data_type == "bigint":
        return kind == "BIGINT"
    if data_type == "double":
        return _is_number(kind)
    if data_type == "string":
        return kind == "STRING"
    raise ValueError(f"unsupported data type {data_type!r}")


def typed_value(v: Column, data_type: str) -> Column:
    """The leaf as a value of the declared type, or NULL when it does not fit.

    An absent key has no kind and a JSON null has kind VOID, so one kind
    test covers them.
    """
    return F.when(_kind_fits(json_kind(v), data_type), F.variant_get(v, "$", data_type))


def is_missing(c: Column, data_type: str) -> Column:
    """NULL, a string that is empty after trimming space/tab/CR/LF, or a NaN double."""
    if data_type == "string":
        return c.isNull() | (F.btrim(c, F.lit(TRIM_CHARS)) == "")
    if data_type == "double":
        return c.isNull() | F.isnan(c)
    return c.isNull()


def verdict_flag(summary: Column) -> Column:
    """true/false from a last line that is exactly ISSUES_FOUND=True/False, else NULL."""
    return F.when(summary.rlike(VERDICT_PATTERN),
                  F.regexp_extract(summary, VERDICT_PATTERN, 1) == "True")


def alert_flag(summary: Column) -> Column:
    """The loose alert rule: the tag occurs anywhere, case-sensitive; false for NULL."""
    return F.coalesce(summary.contains(ISSUE_TAG), F.lit(False))


def html_escape(text: Column) -> Column:
    """Escape &, < and > (in that order) for an HTML message body."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def safe_rate(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def utc_midnight(day: Column) -> Column:
    """The instant 00:00 UTC of a date, whatever the session time zone."""
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0),
                            F.lit("UTC"))
