"""String predicates and name normalization."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, exists, java_method, lit, trim, when


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def array_or_empty(array_col: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array_col, array())


def has_blank(array_col: Column) -> Column:
    """Check whether any array element is blank. Return false for a null array."""
    return exists(array_or_empty(array_col), is_blank)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none is true."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(default))


def _call_icu(class_name: str, method: str, *args: Column) -> Column:
    return java_method(lit(f"com.ibm.icu.{class_name}"), lit(method), *args)


def normalize_name(name: Column) -> Column:
    """Trim surrounding spaces, normalize to Unicode NFC and convert to lowercase.

    Spark has no built-in Unicode normalization, so this calls its bundled ICU library.
    """
    nfc_name = _call_icu("text.Normalizer", "compose", trim(name), lit(False))
    return when(name.isNotNull(), _call_icu("lang.UCharacter", "toLowerCase", nfc_name))
