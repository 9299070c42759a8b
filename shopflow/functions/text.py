"""Text cleaning and e-mail rules, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed anywhere in a value: C0 controls, DEL and C1 controls,
# the no-break space U+00A0 and U+00C2 ("Â", left over from mis-decoded UTF-8).
JUNK_CHARS = "[\\x{00}-\\x{1F}\\x{7F}-\\x{9F}\\x{A0}\\x{C2}]+"

# A local part of letters, digits and ._%+-, one @, a domain of letters,
# digits, dots and hyphens, then a dot and two or more letters.  \z rather
# than $ so that a trailing line break never passes.
EMAIL_PATTERN = "^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Delete control characters, U+00A0 and U+00C2 anywhere, then trim spaces at both ends.

    Inner spaces, letters and case stay; NULL stays NULL.
    """
    return F.trim(F.regexp_replace(_col(c), JUNK_CHARS, ""))


def cut(c, n: int) -> Column:
    """Keep the first ``n`` characters, as a VARCHAR(n) assignment would."""
    return F.substring(_col(c), 1, n)


def is_blank(c) -> Column:
    """True for NULL or the empty string."""
    c = _col(c)
    return c.isNull() | (c == "")


def email_matches(c, ignore_case: bool = False) -> Column:
    """Whole-value match of the e-mail pattern."""
    pattern = ("(?i)" if ignore_case else "") + EMAIL_PATTERN
    return _col(c).rlike(pattern)


def email_domain(c) -> Column:
    """Lower-cased text after the last '@'."""
    return F.lower(F.substring_index(_col(c), "@", -1))
