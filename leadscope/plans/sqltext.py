"""DuckDB expression text used by the reference SQL of the jobs.

The reference SQL states what each job returns over views named like the input
tables (``estabelecimento``, ``empresas``, ...). These helpers spell the
shared rules once, as SQL text, so the statements stay readable.
"""

from __future__ import annotations

from leadscope import taxonomy
from leadscope.params import DEFAULT_PARAMS as P

DECIMAL_RE = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def norm_code(x: str) -> str:
    return f"regexp_replace({strip(x)}, '^0+', '')"


def decimal(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{DECIMAL_RE}') THEN TRY_CAST({s} AS DOUBLE) END)"


def capital(x: str) -> str:
    d = decimal(f"replace({x}, ',', '.')")
    return f"coalesce(round_even({d} * 100, 0) / 100, 0.0)"


def code(x: str) -> str:
    d = decimal(x)
    return f"coalesce(CASE WHEN {d} = floor({d}) THEN CAST(CAST({d} AS BIGINT) AS VARCHAR) END, '')"


def phone(x: str) -> str:
    s = strip(rf"regexp_replace({x}, '\.0$', '')")
    return rf"(CASE WHEN regexp_full_match({s}, '[+-]?\d+') THEN TRY_CAST({s} AS BIGINT) END)"


def pad(x: str, n: int) -> str:
    h = f"split_part({x}, '.', 1)"
    return f"(CASE WHEN length({h}) < {n} THEN lpad({h}, {n}, '0') ELSE {h} END)"


def opening_date(x: str) -> str:
    return rf"(CASE WHEN regexp_full_match({x}, '\d{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END)"


def years(d: str) -> str:
    return f"(date_diff('day', {d}, DATE '{P.as_of.isoformat()}') / 365.0)"


def _case(x: str, pairs) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in pairs)
    return f"(CASE {x} {whens} END)"


def section(cnae: str) -> str:
    return _case(f"substr({cnae}, 1, 2)", sorted(taxonomy.division_to_section().items()))


def census_name(cnae: str) -> str:
    pairs = sorted(taxonomy.division_to_census_name().items())
    return f"coalesce({_case(f'substr({cnae}, 1, 2)', pairs)}, 'Outros')"


def interest_name(sec: str) -> str:
    return f"coalesce({_case(sec, taxonomy.INTEREST_SECTOR_NAMES)}, 'Outros')"


def is_active(status: str, upper: bool) -> str:
    s = strip(status)
    if upper:
        s = f"upper({s})"
    return f"coalesce({s} IN ({quoted(P.active_statuses)}), false)"


def segment(status: str, nat: str, cap: str, size: str) -> str:
    return (
        f"(CASE WHEN NOT {is_active(status, True)} THEN 'Inativa' "
        f"WHEN {nat} IN ({quoted(P.high_ticket_legal_forms)}) AND {cap} >= {P.high_ticket_capital} THEN 'High Ticket' "
        f"WHEN {size} IN ({quoted(P.high_ticket_sizes)}) THEN 'High Ticket' ELSE 'Low Ticket' END)"
    )


def score(status: str, years_: str, sec: str, partners: str, seg: str) -> str:
    w = P.weights
    return (
        f"CAST((CASE WHEN {is_active(status, False)} THEN {w.active} ELSE 0 END)"
        f" + (CASE WHEN {years_} >= {P.min_years} THEN {w.age} ELSE 0 END)"
        f" + (CASE WHEN {sec} IN ({quoted(P.interest_sections)}) THEN {w.sector} ELSE 0 END)"
        f" + (CASE WHEN {partners} >= {P.min_partners} THEN {w.partners} ELSE 0 END)"
        f" + (CASE WHEN {seg} = 'High Ticket' THEN {w.high_ticket} ELSE 0 END) AS INTEGER)"
    )


def label(s: str) -> str:
    return (
        f"(CASE WHEN {s} BETWEEN 0 AND 30 THEN 'Frio' WHEN {s} BETWEEN 31 AND 60 THEN 'Morno' "
        f"WHEN {s} BETWEEN 61 AND 80 THEN 'Quente' WHEN {s} BETWEEN 81 AND 100 THEN 'Hot Lead' END)"
    )


def ordinal(lab: str) -> str:
    return (
        f"CAST((CASE {lab} WHEN 'Frio' THEN 1 WHEN 'Morno' THEN 2 WHEN 'Quente' THEN 3 "
        f"WHEN 'Hot Lead' THEN 4 END) AS INTEGER)"
    )


def band(s: str) -> str:
    parts = [f"WHEN {s} BETWEEN 0 AND 10 THEN '00-10'"]
    parts += [f"WHEN {s} BETWEEN {lo + 1} AND {lo + 10} THEN '{lo + 1}-{lo + 10}'" for lo in range(10, 100, 10)]
    return "(CASE " + " ".join(parts) + " END)"


def ltv(seg: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {v}" for k, v in P.ltv)
    return f"CAST((CASE {seg} {whens} ELSE 0 END) AS BIGINT)"
