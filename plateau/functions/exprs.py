"""Scalar column expressions used across the cleaning, feature and profiling jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around names and codes: the characters Python's
# str.isspace accepts, i.e. ASCII white space, the information separators
# U+001C-U+001F, NEL, and the Unicode space, line and paragraph separators.
EDGE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A calendar date written year-month-day, month and day with one or two digits.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# A finite decimal number: optional sign, digits, optional fraction.
_NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column) -> Column:
    """Trim outer white space (tabs and Unicode spaces included) and lower-case.

    Plain ``trim`` removes only the ASCII space; ``btrim`` with the explicit
    set strips every white-space character in generated code, without a
    regular expression. Accents and Unicode composition are left as they are.
    """
    return F.lower(F.btrim(_col(c), F.lit(EDGE_SPACE)))


def parse_strict_date(c: str | Column) -> Column:
    """A date from ``yyyy-M-d`` text, or NULL when the text is not a real date.

    Other layouts, surrounding spaces and impossible days such as 30 February
    give NULL rather than an error.
    """
    text = _col(c)
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))


def is_numeric_text(c: str | Column) -> Column:
    """Whether text, with outer white space removed, reads as a decimal number."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE)).rlike(_NUMBER_TEXT)


def year_end(year: str | Column) -> Column:
    """31 December of ``year``."""
    return F.make_date(_col(year), F.lit(12), F.lit(31))


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a / b``, or NULL when either is NULL or ``b`` is zero."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def clip_upper(c: str | Column, upper: float) -> Column:
    """Cap from above; NULL stays NULL (``least`` would turn it into the cap)."""
    x = _col(c)
    return F.when(x > upper, F.lit(upper)).otherwise(x)


def _not_positive(c: str | Column) -> Column:
    return F.coalesce(_col(c) <= 0, F.lit(True))


def failed_any_lift(groups: Mapping[str, Sequence[str]]) -> Column:
    """True when, for some lift, every listed column is ``<= 0`` or NULL."""
    clauses = []
    for cols in groups.values():
        clause = _not_positive(cols[0])
        for name in cols[1:]:
            clause = clause & _not_positive(name)
        clauses.append(clause)
    out = clauses[0]
    for clause in clauses[1:]:
        out = out | clause
    return out


def count_positive(cols: Iterable[str]) -> Column:
    """How many of ``cols`` are strictly positive (NULL counts as not)."""
    terms = [F.when(_col(c) > 0, 1).otherwise(0) for c in cols]
    out = terms[0]
    for term in terms[1:]:
        out = out + term
    return out.cast("int")


def class_to_number(c: str | Column) -> Column:
    """Weight class label as a number: ``'84'`` is 84.0, ``'84+'`` is 84.5."""
    text = _col(c)
    open_ended = text.endswith("+")
    stripped = F.regexp_replace(text, r"\+$", "")
    return (stripped.try_cast("double")
            + F.when(open_ended, F.lit(0.5)).otherwise(F.lit(0.0)))


def sex_code(c: str | Column, codes: Sequence[tuple[str, int]]) -> Column:
    """Fixed integer code per sex value; anything else is NULL."""
    pairs = []
    for value, code in codes:
        pairs += [F.lit(value), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), _col(c)).cast("int")


def flag_in(c: str | Column, values: Sequence) -> Column:
    """1 when ``c`` is one of ``values``, else 0 (NULL gives 0)."""
    return F.coalesce(_col(c).isin(*values), F.lit(False)).cast("int")


def bands_right_closed(c: str | Column, edges: Sequence[float]) -> Column:
    """Index of the right-closed band ``(edges[i], edges[i+1]]`` holding ``c``.

    The last band is open above. Values at or below the first edge, and NULL,
    fall in no band (NULL).
    """
    x = _col(c)
    expr = None
    for i in range(len(edges) - 1, -1, -1):
        lower = edges[i]
        upper = edges[i + 1] if i + 1 < len(edges) else None
        cond = x > lower if upper is None else (x > lower) & (x <= upper)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr
