"""Predicates on airport codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolag.config import MISSING_CODE_TOKENS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(s) -> Column:
    """Empty or made only of white space (spaces, tabs, ...)."""
    return ~_col(s).rlike(r"\S")


def is_clean_code(s) -> Column:
    """A usable airport code: present, not a missing-value token, and holding a
    non-white-space character. Codes are compared as written: no trimming and
    no case folding, so 'NAN' is a real code."""
    s = _col(s)
    return s.isNotNull() & ~s.isin(*MISSING_CODE_TOKENS) & s.rlike(r"\S")
