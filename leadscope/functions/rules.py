"""Business rules: commercial segment, propensity score, labels, bands and LTV."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadscope.functions.codes import col_, strip_blanks
from leadscope.params import Params

INACTIVE = "Inativa"
HIGH_TICKET = "High Ticket"
LOW_TICKET = "Low Ticket"

# Score labels on right-closed bands: (label, lowest score, highest score, order).
SCORE_LABELS = (
    ("Frio", 0, 30, 1),
    ("Morno", 31, 60, 2),
    ("Quente", 61, 80, 3),
    ("Hot Lead", 81, 100, 4),
)
HOT_LEAD = "Hot Lead"


def is_active(status: Column | str, p: Params, upper: bool) -> Column:
    """Status, stripped (and upper-cased if asked), is an active spelling; null is not."""
    s = strip_blanks(status)
    if upper:
        s = F.upper(s)
    return F.coalesce(s.isin(*p.active_statuses), F.lit(False))


def segment(status, legal_form, capital, size, p: Params) -> Column:
    """Inativa, High Ticket or Low Ticket; the first matching rule wins.

    ``legal_form`` and ``size`` are normalised codes, ``capital`` parsed capital.
    """
    return (
        F.when(~is_active(status, p, upper=True), F.lit(INACTIVE))
        .when(
            col_(legal_form).isin(*p.high_ticket_legal_forms)
            & (col_(capital) >= F.lit(p.high_ticket_capital)),
            F.lit(HIGH_TICKET),
        )
        .when(col_(size).isin(*p.high_ticket_sizes), F.lit(HIGH_TICKET))
        .otherwise(F.lit(LOW_TICKET))
    )


def propensity_score(status, years, section, partners, segment_, p: Params) -> Column:
    """Sum of weighted criteria; a null input earns nothing for its criterion."""
    w = p.weights

    def points(cond: Column, weight: int) -> Column:
        return F.when(cond, F.lit(weight)).otherwise(F.lit(0))

    return (
        points(is_active(status, p, upper=False), w.active)
        + points(col_(years) >= F.lit(p.min_years), w.age)
        + points(col_(section).isin(*p.interest_sections), w.sector)
        + points(col_(partners) >= F.lit(p.min_partners), w.partners)
        + points(col_(segment_) == F.lit(HIGH_TICKET), w.high_ticket)
    ).cast("int")


def score_label(score: Column | str) -> Column:
    """Frio, Morno, Quente or Hot Lead; null outside 0..100."""
    s = col_(score)
    expr = None
    for label, lo, hi, _ in SCORE_LABELS:
        cond = (s >= lo) & (s <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def score_ordinal(label: Column | str) -> Column:
    """1 for Frio up to 4 for Hot Lead; null for a null or unknown label."""
    lab = col_(label)
    expr = None
    for name, _, _, order in SCORE_LABELS:
        cond = lab == F.lit(name)
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr.cast("int")


def score_band(score: Column | str, width: int = 10, top: int = 100) -> Column:
    """Right-closed bands '00-10', '11-20', ..., '91-100'; null outside 0..top."""
    s = col_(score)
    expr = F.when((s >= 0) & (s <= width), F.lit(f"00-{width:02d}"))
    for lo in range(width, top, width):
        expr = expr.when((s > lo) & (s <= lo + width), F.lit(f"{lo + 1}-{lo + width}"))
    return expr


def lifetime_value(segment_: Column | str, p: Params) -> Column:
    """Declared lifetime value of the segment; 0 for any other or null segment."""
    seg = col_(segment_)
    expr = None
    for name, value in p.ltv:
        cond = seg == F.lit(name)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(0)).cast("long")
