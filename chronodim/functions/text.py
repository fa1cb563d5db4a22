"""Text helpers that stay in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space, as Java regular expressions name the property.
WHITE_SPACE = r"\p{IsWhite_Space}"


def strip_white_space(col: Column) -> Column:
    """The value without leading and trailing Unicode white space (not only spaces)."""
    return F.regexp_replace(col, f"^{WHITE_SPACE}+|{WHITE_SPACE}+\\z", "")


def is_padded(col: Column) -> Column:
    """A non-empty value that starts or ends with Unicode white space."""
    return (col != "") & col.rlike(f"^{WHITE_SPACE}|{WHITE_SPACE}\\z")


def is_all_upper(col: Column) -> Column:
    """Has a cased letter, also one without a lower-case form, and equals its upper-case form."""
    return (F.upper(col) == col) & col.rlike(r"[\p{Lu}\p{Ll}\p{Lt}]")


def simple_lower(col: Column) -> Column:
    """Every character lower-cased on its own, to one character.

    Lower-casing whole words turns a final sigma into another letter and a dotted
    capital I into two characters; only values with these letters are taken apart.
    """
    each = F.transform(F.split(col, ""), lambda c: F.substring(F.lower(c), 1, 1))
    return F.when(col.rlike("[\u0130\u03a3]"), F.array_join(each, "")).otherwise(F.lower(col))
