"""Column expressions used across the star build and the analysis.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation with no Python on the data path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Status labels of the income classification.
CONFLICT_ZONE = "Conflict Zone"
HIGH_INCOME = "High Income"
MIDDLE_INCOME = "Middle Income"
LOW_INCOME = "Low Income"
STATUS_LABELS = (CONFLICT_ZONE, HIGH_INCOME, MIDDLE_INCOME, LOW_INCOME)

# Income-per-head tier edges of the study: High is above 13846, Middle lies
# strictly between 1136 and 13845, everything else (the 13845-13846 gap and
# missing incomes included) is Low.
HIGH_INCOME_ABOVE = 13846
MIDDLE_INCOME_ABOVE = 1136
MIDDLE_INCOME_BELOW = 13845

# Pattern of a plain decimal number after decimal commas became points.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(*cols: ColumnLike, sep: str = "_") -> Column:
    """Join parts with ``sep``; NULL when any part is NULL (unlike concat_ws)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def strip_unicode_space(c: ColumnLike) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalize_key(c: ColumnLike) -> Column:
    """Name key for fuzzy joins: lower-cased, outer white space removed."""
    return F.lower(strip_unicode_space(c))


def fix_decimal_comma(c: ColumnLike) -> Column:
    """Replace every decimal comma with a point."""
    return F.translate(_col(c).cast("string"), ",", ".")


def parse_decimal_text(c: ColumnLike) -> Column:
    """Read spending text as a number.

    Commas become points and outer white space is dropped; anything that is
    then not a plain decimal number (``..``, empty or blank text) is NULL.
    """
    text = strip_unicode_space(fix_decimal_comma(c))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def is_unreadable_number(c: ColumnLike) -> Column:
    """True for non-NULL text that :func:`parse_decimal_text` turns into NULL."""
    return _col(c).isNotNull() & parse_decimal_text(c).isNull()


def whole_number(c: ColumnLike) -> Column:
    """Nearest whole number as a long (halves away from zero); NULL stays NULL.

    Revised counts can carry fractions; they are rounded, not truncated.
    """
    return F.round(_col(c).cast("double"), 0).cast("long")


def row_mean(*cols: ColumnLike) -> Column:
    """Unweighted mean of the given columns; NULL if any of them is NULL."""
    total = None
    for c in cols:
        term = _col(c).cast("double")
        total = term if total is None else total + term
    return total / F.lit(float(len(cols)))


def round_half_even(c: ColumnLike, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves to even, on the scaled binary value.

    ``rint(x * 10^d) / 10^d`` agrees with pandas' ``round`` where Spark's
    ``round``/``bround`` on decimals do not.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def income_status(
    income: ColumnLike,
    overridden: ColumnLike,
    high_above: float = HIGH_INCOME_ABOVE,
    middle_above: float = MIDDLE_INCOME_ABOVE,
    middle_below: float = MIDDLE_INCOME_BELOW,
) -> Column:
    """First match wins: the override flag, then the income tiers, then Low."""
    gni = _col(income)
    return (
        F.when(_col(overridden), F.lit(CONFLICT_ZONE))
        .when(gni > F.lit(float(high_above)), F.lit(HIGH_INCOME))
        .when((gni > F.lit(float(middle_above))) & (gni < F.lit(float(middle_below))), F.lit(MIDDLE_INCOME))
        .otherwise(F.lit(LOW_INCOME))
    )


def cut(c: ColumnLike, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]``; values outside are NULL."""
    if len(edges) != len(labels) + 1:
        raise ValueError("cut needs one more edge than labels")
    col = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > F.lit(float(lo))) & (col <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def verdict(p: ColumnLike, alpha: float = 0.05, below: str = "significant",
            otherwise: str = "not significant") -> Column:
    """Label a p-value by ``p < alpha``; NULL when p is NULL."""
    pv = _col(p)
    return F.when(pv.isNull(), F.lit(None).cast("string")).when(pv < F.lit(alpha), F.lit(below)).otherwise(F.lit(otherwise))


def format_stat(c: ColumnLike, digits: int = 2) -> Column:
    """Fixed-point text of a statistic, e.g. r to two decimals, p to four; NULL stays NULL."""
    return F.when(_col(c).isNotNull(), F.format_string(f"%.{digits}f", _col(c)))
