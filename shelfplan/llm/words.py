"""Words of a text: runs of characters other than space and the control characters 9 to 13."""

from __future__ import annotations

import string

#: The same words as a Java regular expression, for Spark's own functions.
WORD = r"[^\x20\x09-\x0D]+"

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8, A-Z lower-cased; none for a null text.

    ``bytes.split`` separates at exactly the six bytes that ``WORD`` leaves out.
    """
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).split() if text else []
