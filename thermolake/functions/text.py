"""Text normalisation used where the logs and registers are inconsistent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding blanks: space and tab.
BLANKS = " \t"


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(BLANKS))


def norm_lower(c: Column | str) -> Column:
    """Strip surrounding blanks and lower-case: ``'OK '`` becomes ``'ok'``."""
    return F.lower(strip_blanks(c))


def norm_upper(c: Column | str) -> Column:
    """Strip surrounding blanks and upper-case: ``'Installed'`` becomes ``'INSTALLED'``."""
    return F.upper(strip_blanks(c))
