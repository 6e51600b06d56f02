"""String predicates and normalisation helpers."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from txlake.functions.columns import ColumnOrName, as_column

# Unicode blocks covered by accent folding: Latin, Greek and Cyrillic, their extensions, and full-width forms.
_FOLDED_BLOCKS = (range(0x00A0, 0x0530), range(0x1E00, 0x2000), range(0xFF01, 0xFF5F))

# Unicode does not decompose letters with a stroke, so map them to their base letters explicitly.
_STROKED_LETTERS = {"ł": "l", "ø": "o", "đ": "d"}


def is_non_empty(column: ColumnOrName) -> Column:
    """Return whether the string is neither null nor empty. A single space counts as non-empty."""
    column = as_column(column)
    return column.isNotNull() & (column != "")


def is_non_blank(column: ColumnOrName) -> Column:
    """Return whether the string contains any character other than a space."""
    return is_non_empty(F.trim(column))


def ascii_lower(column: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so that Unicode homoglyphs stay distinct."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(column: ColumnOrName) -> Column:
    """Uppercase ASCII letters only, so that Unicode homoglyphs stay distinct."""
    return F.translate(column, string.ascii_lowercase, string.ascii_uppercase)


def pad_right(column: ColumnOrName, width: int) -> Column:
    """Right-pad with spaces to ``width`` characters. Unlike ``rpad``, this never truncates."""
    return F.concat(column, F.repeat(F.lit(" "), width - F.length(column)))


def fold_case_and_accents(column: ColumnOrName) -> Column:
    """Case-fold the string and strip accents, whether precomposed or written as combining marks."""
    accented_chars, base_chars = _build_accent_table()
    folded = F.translate(F.lower(F.upper(column)), accented_chars, base_chars)
    return F.regexp_replace(folded, r"\p{InCombiningDiacriticalMarks}", "")


def quote_sql_string(text: str) -> str:
    """Quote a string literal for Spark SQL clauses that cannot be parameterised, such as ``LOCATION``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the characters that decompose to one base character, and those bases, as strings for ``translate``."""
    base_by_char = dict(_STROKED_LETTERS)
    for block in _FOLDED_BLOCKS:
        for char in map(chr, block):
            base = "".join(
                part
                for part in unicodedata.normalize("NFKD", char)
                if not unicodedata.combining(part)
            )
            if len(base) == 1 and base != char:
                base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())
