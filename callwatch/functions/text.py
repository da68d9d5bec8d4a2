"""Text normalisation used to group spellings of the same value."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_type(text: Column) -> Column:
    """Trim, collapse inner runs of white space to one space and lower-case
    (Unicode white space and case rules)."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def is_blank(text: Column) -> Column:
    """Empty or only white space (null stays null)."""
    return text.rlike(r"(?U)^\s*$")
