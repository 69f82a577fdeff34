"""The two ways in which this package takes words from a text in UTF-8.

``data.split()`` gives the runs without ASCII white space. ``plain_words`` gives the runs of
letters and digits, A-Z lowered; every character beyond ASCII counts as a letter.
"""

from __future__ import annotations

_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256))


def plain_words(data: bytes) -> list[bytes]:
    """Lower-case runs of letters and digits in order."""
    return data.translate(_PLAIN).split()
