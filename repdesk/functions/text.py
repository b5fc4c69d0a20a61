"""Normalization of contact data and free text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcomes that mean the call or visit never reached the customer.
UNREACHED_OUTCOMES = ("no_answer", "busy", "wrong_number")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm_outcome(col: str | Column = "outcome") -> Column:
    """Outcome trimmed and lower-cased; case and blanks never matter."""
    return F.lower(F.trim(_c(col)))


def is_reached(outcome_norm: Column) -> Column:
    return ~outcome_norm.isin(*UNREACHED_OUTCOMES)


def norm_email(col: str | Column) -> Column:
    """Trimmed, lower-case email, or null unless it has exactly one '@' with
    text on both sides and no blank."""
    e = F.lower(F.trim(_c(col)))
    ok = e.rlike(r"^[^@\s]+@[^@\s]+$")
    return F.when(ok, e)


def trimmed_lower_email(col: str | Column) -> Column:
    """Email trimmed and lower-cased without validation; empty becomes null."""
    e = F.lower(F.trim(_c(col)))
    return F.when(e != "", e)


def norm_tax_id(col: str | Column) -> Column:
    """Tax number with everything but digits and the letter K removed, upper case."""
    return F.regexp_replace(F.upper(_c(col)), r"[^0-9K]", "")


def phone_digits(col: str | Column) -> Column:
    return F.regexp_replace(_c(col), r"[^0-9]", "")


def collapse_blanks(col: str | Column) -> Column:
    """Trim and collapse inner runs of blanks to one, case kept."""
    return F.regexp_replace(F.trim(_c(col)), r" {2,}", " ")


def blank_to_null(col: Column) -> Column:
    return F.when(col != "", col)
