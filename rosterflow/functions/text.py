"""Column expressions for emails and other profile text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or only spaces. Null input yields null."""
    return F.trim(text) == ""


def is_filled(text: Column | str) -> Column:
    """Return whether the text contains a non-space character. Null input yields false."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only. Other characters are unchanged, so the result is locale-independent."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_email(email: Column | str) -> Column:
    """Trim surrounding spaces from the email and lowercase A-Z."""
    return ascii_lower(F.trim(email))


def data_subject_key(email: Column | str) -> Column:
    """Return the key that identifies a data subject in privacy jobs: the normalized email, or null if blank."""
    return F.when(F.trim(email) != "", normalize_email(email))


def email_domain(email: Column | str) -> Column:
    """Return the text after the last '@', or the whole email if it has none."""
    return F.substring_index(email, "@", -1)


def concat_with_spaces(first: Column, *others: Column) -> Column:
    """Concatenate the columns with single spaces, returning null if any of them is null."""
    parts = [first.cast("string")]
    for column in others:
        parts += [F.lit(" "), column.cast("string")]
    return F.concat(*parts)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names whose condition is true as a sorted, comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )
