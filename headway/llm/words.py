"""Plain words of a text, as the phrase and passage searches compare them."""

from __future__ import annotations

#: Letters and digits stay, A-Z lower-cased; other ASCII characters become spaces; other bytes stay.
_TABLE = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def plain_words(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased, in UTF-8."""
    return (text or "").encode().translate(_TABLE).split()
