"""Normalisation of registry text: ids, dates, money, codes and phones.

Every function maps Columns to a Column with built-in Spark expressions only,
so each stays inside whole-stage code generation. Invalid text never raises
(ANSI mode included): it becomes null, zero or empty text as documented.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, and an
# optional exponent. 'NaN', 'Infinity' and thousands separators do not match.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding whitespace of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def parse_decimal(c: Column | str) -> Column:
    """Stripped text read as a double when it is a plain decimal number, else null."""
    s = strip_blanks(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def pad_id(c: Column | str, width: int) -> Column:
    """Text before the first '.', left-padded with zeros to ``width``; never truncated."""
    head = F.substring_index(col_(c), ".", 1)
    return F.when(F.length(head) < width, F.lpad(head, width, "0")).otherwise(head)


def normalize_tax_id(cnpj: Column | str) -> Column:
    """Stored 14-digit site id -> clean text ('191.0' -> '00000000000191')."""
    return pad_id(cnpj, 14)


def compose_tax_id(root: Column | str, branch: Column | str, check: Column | str) -> Column:
    """Site id from root, branch number and check digits, padded to 8, 4 and 2."""
    return F.concat(pad_id(root, 8), pad_id(branch, 4), pad_id(check, 2))


def parse_opening_date(c: Column | str) -> Column:
    """Exactly eight digits forming a real yyyyMMdd date -> date, else null."""
    c = col_(c)
    return F.when(c.rlike(r"^\d{8}$"), F.try_to_date(c, "yyyyMMdd"))


def years_in_operation(date: Column | str, as_of: dt.date) -> Column:
    """Whole days from ``date`` to ``as_of`` divided by 365 (negative if later)."""
    return F.datediff(F.lit(as_of), col_(date)) / F.lit(365.0)


def parse_capital(c: Column | str) -> Column:
    """Capital text with a decimal comma -> double to two decimals, halves to even.

    Unreadable text ('1.234,56', 'abc', 'NaN'), empty text and null give 0.0.
    """
    x = parse_decimal(F.translate(col_(c), ",", "."))
    return F.coalesce(F.rint(x * 100.0) / 100.0, F.lit(0.0))


def normalize_code(c: Column | str) -> Column:
    """Whole-number code -> integer text without zeros or decimals, else ''."""
    x = parse_decimal(c)
    whole = x.isNotNull() & (x == F.floor(x))
    return F.coalesce(F.when(whole, x.try_cast("long").cast("string")), F.lit(""))


def normalize_phone(c: Column | str) -> Column:
    """Area code or phone text -> nullable long ('13.0', '013' -> 13; '3222-1234' -> null)."""
    s = strip_blanks(F.regexp_replace(col_(c), r"\.0$", ""))
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("long"))


def normalize_municipality_code(c: Column | str) -> Column:
    """Municipality code without surrounding blanks and leading zeros ('0926' -> '926')."""
    return F.regexp_replace(strip_blanks(c), r"^0+", "")
