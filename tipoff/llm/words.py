"""Words of UTF-8 texts, split the same way by every operator on words."""

from __future__ import annotations

# Letters a-z, digits and everything beyond ASCII belong to words; A-Z are
# lower-cased; any other byte separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))


def separated(text: bytes | None) -> bytes:
    """The text with word bytes only, and a space for every other byte."""
    return (text or b"").translate(_WORD_BYTES)


def split_words(text: bytes | None) -> list[bytes]:
    return separated(text).split()
