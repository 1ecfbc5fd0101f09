"""Column expressions used across the jobs.

All of them are native Spark expressions, so they stay inside whole-stage code
generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business segments as typed in contract schedules, and their short codes.
SEGMENT_CODES = {
    "GOVERNMENT": "DoD",
    "US POSTAL SERVICE": "USPS",
    "DISTRIBUTION CENTER": "DC",
    "HEALTHCARE": "HC",
    "LAS VEGAS": "LV",
    "ST. LOUIS": "STL",
}
OTHER_SEGMENT = "Other"
ALL_SEGMENT_CODES = list(SEGMENT_CODES.values()) + [OTHER_SEGMENT]

# Ledger revenue markers: 0 means not recorded, 1 marks a future December.
PLACEHOLDER_REVENUE = (0.0, 1.0)

# Month names as they appear in published dates, full and abbreviated.
MONTH_NUMBERS = {
    "JAN": 1, "FEB": 2, "MAR": 3, "APR": 4, "MAY": 5, "JUN": 6,
    "JUL": 7, "AUG": 8, "SEP": 9, "OCT": 10, "NOV": 11, "DEC": 12,
    "JANUARY": 1, "FEBRUARY": 2, "MARCH": 3, "APRIL": 4, "JUNE": 6,
    "JULY": 7, "AUGUST": 8, "SEPTEMBER": 9, "OCTOBER": 10, "NOVEMBER": 11, "DECEMBER": 12,
}


def c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def month_from_text(text: str | Column) -> Column:
    """First day of the month named by the leading ``YYYY-MM`` of ``text``; null when invalid."""
    t = c(text)
    head = F.substring(t, 1, 7)
    valid = head.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    return F.when(
        valid,
        F.make_date(
            F.substring(head, 1, 4).cast("int"), F.substring(head, 6, 2).cast("int"), F.lit(1)
        ),
    )


def segment_code(segment: str | Column) -> Column:
    """Short segment code: known names (ignoring case and blanks) to codes, other text to ``Other``.

    Null or blank-only input stays null.
    """
    key = F.upper(F.trim(c(segment)))
    mapping = F.create_map(*[x for k, v in SEGMENT_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.when(key.isNull() | (key == ""), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_element_at(mapping, key), F.lit(OTHER_SEGMENT))
    )


def is_placeholder(revenue: str | Column) -> Column:
    """True when revenue is one of the ledger markers; false otherwise, also when null."""
    return F.coalesce(c(revenue).isin(*PLACEHOLDER_REVENUE), F.lit(False))


def is_recorded(revenue: str | Column) -> Column:
    """Revenue that is present and not a marker."""
    r = c(revenue)
    return r.isNotNull() & ~r.isin(*PLACEHOLDER_REVENUE)


def weighted_amount(amount: str | Column, probability: str | Column) -> Column:
    """Amount weighted by the chance of award in percent; null if either is null."""
    return c(amount) * c(probability) / F.lit(100.0)


def horizon_sum(plan: str | Column, n: int) -> Column:
    """Sum of the first ``n`` plan elements, skipping nulls; 0 when all are null."""
    return F.aggregate(
        F.slice(c(plan), 1, n), F.lit(0.0).cast("double"), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
    )


def clean_number(text: str | Column) -> Column:
    """Number from published text: drops blanks, ``$``, commas, a trailing ``trillion`` and ``%``.

    Text that is not a number afterwards becomes null (``NaN`` too).
    """
    t = F.regexp_replace(c(text), r"\s+", "")
    t = F.regexp_replace(t, r"(?i)trillion$", "")
    t = F.regexp_replace(t, r"[$,%]", "")
    num = F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.cast("double"))
    return num


def parse_published_date(text: str | Column) -> Column:
    """Date from ``YYYY-MM-DD``, ``MM/DD/YYYY``, ``Month D, YYYY`` or ``Mon YYYY`` (day 1).

    Month names are matched ignoring case, full or three-letter. Anything else is null.
    """
    t = F.trim(c(text))
    iso = F.regexp_extract(t, r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", 0) != ""
    us = F.regexp_extract(t, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 0) != ""
    long_re = r"^([A-Za-z]+)\.?\s+([0-9]{1,2}),?\s+([0-9]{4})$"
    short_re = r"^([A-Za-z]+)\.?,?\s+([0-9]{4})$"
    names = F.create_map(*[x for k, v in MONTH_NUMBERS.items() for x in (F.lit(k), F.lit(v))])

    def safe_date(y: Column, m: Column, d: Column) -> Column:
        ok = (
            y.isNotNull() & m.between(1, 12) & d.between(1, 31)
            & (d <= F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1)))))
        )
        return F.when(m.between(1, 12) & d.between(1, 31) & y.isNotNull(),
                      F.when(ok, F.make_date(y, m, d)))

    iso_d = safe_date(
        F.regexp_extract(t, r"^([0-9]{4})-", 1).cast("int"),
        F.regexp_extract(t, r"^[0-9]{4}-([0-9]{1,2})-", 1).cast("int"),
        F.regexp_extract(t, r"-([0-9]{1,2})$", 1).cast("int"),
    )
    us_d = safe_date(
        F.regexp_extract(t, r"/([0-9]{4})$", 1).cast("int"),
        F.regexp_extract(t, r"^([0-9]{1,2})/", 1).cast("int"),
        F.regexp_extract(t, r"^[0-9]{1,2}/([0-9]{1,2})/", 1).cast("int"),
    )
    long_m = F.try_element_at(names, F.upper(F.regexp_extract(t, long_re, 1)))
    long_d = safe_date(
        F.regexp_extract(t, long_re, 3).cast("int"), long_m,
        F.regexp_extract(t, long_re, 2).cast("int"),
    )
    short_m = F.try_element_at(names, F.upper(F.regexp_extract(t, short_re, 1)))
    short_d = safe_date(F.regexp_extract(t, short_re, 2).cast("int"), short_m, F.lit(1))
    return (
        F.when(iso, iso_d)
        .when(us, us_d)
        .when(t.rlike(long_re), long_d)
        .when(t.rlike(short_re), short_d)
    )


def expected_closing_month(as_of: str | Column) -> Column:
    """Last closed month for a run date: one month back from day 5 on, else two months back."""
    d = c(as_of)
    return F.add_months(F.trunc(d, "month"), F.when(F.dayofmonth(d) >= 5, -1).otherwise(-2))


def sheet_name(month: str | Column) -> Column:
    """Plan workbook sheet name ``MM.YY`` for a month."""
    return F.date_format(c(month), "MM.yy")


def sheet_month(sheet: str | Column) -> Column:
    """First day of month 20YY-MM named by an ``MM.YY`` sheet; null when malformed."""
    s = F.trim(c(sheet))
    ok = s.rlike(r"^(0[1-9]|1[0-2])\.[0-9]{2}$")
    return F.when(
        ok,
        F.make_date(
            F.lit(2000) + F.substring(s, 4, 2).cast("int"), F.substring(s, 1, 2).cast("int"), F.lit(1)
        ),
    )


def label_month(label: str | Column) -> Column:
    """First day of the month named by an ``M, YYYY`` label, blanks ignored; null when malformed."""
    t = F.regexp_replace(c(label), r"\s+", "")
    ok = t.rlike(r"^(0?[1-9]|1[0-2]),[0-9]{4}$")
    return F.when(
        ok,
        F.make_date(
            F.regexp_extract(t, r",([0-9]{4})$", 1).cast("int"),
            F.regexp_extract(t, r"^([0-9]{1,2}),", 1).cast("int"),
            F.lit(1),
        ),
    )


def clamp_to_band(value: str | Column, reference: str | Column, lo: float = 0.5, hi: float = 1.5) -> Column:
    """Keep ``value`` between ``lo`` and ``hi`` times ``reference``, for either sign.

    When either side is null the value passes unchanged.
    """
    v, r = c(value), c(reference)
    a, b = r * F.lit(lo), r * F.lit(hi)
    low, high = F.least(a, b), F.greatest(a, b)
    return F.when(v.isNull() | r.isNull(), v).otherwise(F.least(F.greatest(v, low), high))


def months_between_int(later: str | Column, earlier: str | Column) -> Column:
    """Whole months from ``earlier`` to ``later`` for first-of-month dates."""
    a, b = c(later), c(earlier)
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))


def interactions(pairs: list[tuple[str, str]]) -> list[Column]:
    """Products of feature pairs, named ``a_x_b``."""
    return [(c(a) * c(b)).alias(f"{a}_x_{b}") for a, b in pairs]
