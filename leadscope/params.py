"""Run parameters: every business code, threshold and weight in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ScoreWeights:
    """Points earned by each propensity criterion; the defaults sum to 100."""

    active: int = 30
    age: int = 20
    sector: int = 25
    partners: int = 15
    high_ticket: int = 10


@dataclass(frozen=True)
class Params:
    """Parameters of a run. Override with ``dataclasses.replace`` or :meth:`with_`."""

    # Extraction: the raw status and head-office flag compared exactly.
    extract_status: str = "02"
    head_office_flag: str = "1"
    closed_status: str = "08"
    # Spellings of an active registration status after stripping (and upper-casing
    # for segmentation).
    active_statuses: tuple[str, ...] = ("02", "2", "ATIVA", "ACTIVE")
    # Legal forms left out of the market: public bodies, condominiums, associations.
    excluded_legal_forms: tuple[str, ...] = (
        "1031", "1120", "1244", "1333", "3069", "3085", "3999", "4014",
    )
    # High Ticket: a company legal form with enough capital, or the large size class.
    high_ticket_legal_forms: tuple[str, ...] = ("2054", "2062")
    high_ticket_capital: float = 500_000.0
    high_ticket_sizes: tuple[str, ...] = ("5",)
    # Sections of interest (CNAE section letters) for the score and sector names.
    interest_sections: tuple[str, ...] = ("C", "F", "G", "H", "I", "J", "K", "M", "N", "Q")
    weights: ScoreWeights = field(default_factory=ScoreWeights)
    min_years: float = 2.0
    min_partners: int = 2
    qualification_cut: int = 61
    # Declared lifetime value per segment (placeholders until real figures exist).
    ltv: tuple[tuple[str, int], ...] = (("High Ticket", 48_000), ("Low Ticket", 3_600))
    census_year: str = "2026"
    segment_share_bounds: tuple[float, float] = (2.0, 25.0)
    as_of: dt.date = dt.date(2026, 5, 1)
    # Date of the snapshot before, which a month's changes are measured from.
    previous_as_of: dt.date = dt.date(2026, 4, 1)
    # Years after which the survival of a year's openings is measured, 365 days each.
    survival_years: tuple[int, ...] = (1, 3, 5)
    top_sectors_k: int = 10
    top_hot_leads_k: int = 100

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)


DEFAULT_PARAMS = Params()
