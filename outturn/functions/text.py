"""Normalize ids and labels for comparison. Case conversion is ASCII-only and locale-independent."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr


def normalize_id(text: str) -> Column:
    """Trim and uppercase a project id."""
    return expr(f"translate(trim({text}), '{ascii_lowercase}', '{ascii_uppercase}')")


def replace_lookalike_letters(text: str) -> Column:
    """Replace O with 0 and I with 1 to correct common typos in manually entered ids."""
    return expr(f"translate({text}, 'OI', '01')")


def normalize_label(text: str) -> Column:
    """Lowercase and trim a label, collapsing runs of regular or non-breaking spaces into one."""
    collapsed = rf"trim(regexp_replace({text}, r'[ \xA0]+', ' '))"
    return expr(f"translate({collapsed}, '{ascii_uppercase}', '{ascii_lowercase}')")


def is_blank(text: str) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return expr(f"coalesce(trim({text}), '') = ''")
