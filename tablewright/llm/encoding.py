"""Fast token ids of whole texts, encoding each distinct word once per worker.

Subword tokenizers first cut a text into short pieces, such as a word or the
marks after it, and encode every piece alone. No piece goes on past a space, so
texts are split at spaces, which is much faster than cutting them. Texts repeat
most of their words, so the ids of words are remembered and a text is put
together from them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from struct import pack

import regex
from tokenizers import Tokenizer

# Words and pieces remembered per Python worker, about 200 bytes each.
CACHED_PIECES = 1_000_000
# Characters of the longest word remembered, as some scripts have no spaces.
LONGEST_WORD = 40

# How the two kinds of vocabulary cut a text into pieces.
BYTE_LEVEL_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LOWER_CASE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Characters that are composed and whose lower case depends on nothing else.
_simple = regex.compile(r"[\x00-į]*").fullmatch
# Rare scripts, where the library may not know the newest letters as letters.
_rare = regex.compile("[\U00010d40-\U0001efff]").search
# A space amid white space, whose pieces depend on all of it.
_amid_white_space = re.compile(r" (?<=\s\s)(?!\S)").search


def bytes_by_letter() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files:
    printable bytes stand for themselves, the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


class PieceIds(dict):
    """Ids of pieces, as ``encode_piece`` gives them."""

    def __init__(self, encode_piece: Callable[[str], bytes]):
        self._encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self._encode_piece(piece)
        return ids


class TextEncoder(dict):
    """Ids of texts, and of words after a space, as little-endian unsigned
    32-bit integers.

    ``encode_piece`` gives the ids of one piece as ``pieces`` cuts them.
    """

    def __init__(self, pieces: str, encode_piece: Callable[[str], bytes]):
        self._cut, self._encode_piece = regex.compile(pieces).findall, encode_piece
        self._pieces = PieceIds(encode_piece)

    def __missing__(self, word: str) -> bytes:
        first, *others = [" " + word] if word.isascii() and word.isalpha() else self._cut(" " + word) or [""]
        ids = self[first.removeprefix(" ")] + self._join(others) if others else self._encode_piece(first)
        if len(word) <= LONGEST_WORD:
            self[word] = ids
        return ids

    def _join(self, pieces: list[str]) -> bytes:
        return b"".join(map(self._pieces.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """The ids of the whole text."""
        if len(self) + len(self._pieces) > CACHED_PIECES:
            self.clear()
            self._pieces.clear()
        if _amid_white_space(text):
            return self._join(self._cut(text))
        first, *words = text.split(" ")
        return self._join(self._cut(first)) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def library_encoder(vocabulary: str) -> Callable[[str | None], bytes]:
    """A function from texts to ids, for a vocabulary in the ``tokenizers``
    library's JSON format. A null text has no ids."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def encode_text(text: str) -> bytes:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    model, letters = tokenizer.model, {byte: letter for letter, byte in bytes_by_letter().items()}

    def encode_bytes(piece: str) -> bytes:
        ids = [token.id for token in model.tokenize(piece.encode().decode("latin-1").translate(letters))]
        return pack(f"<{len(ids)}I", *ids)

    lower = tokenizer.normalizer is not None
    pieces = TextEncoder(LOWER_CASE_PIECES, encode_text) if lower else TextEncoder(BYTE_LEVEL_PIECES, encode_bytes)

    def encode(text: str | None) -> bytes:
        text = text or ""
        simple = not lower or _simple(text)
        if any(token in text for token in special) or not simple and _rare(text):
            return encode_text(text)
        if lower:
            text = text.lower() if simple else tokenizer.normalizer.normalize_str(text)
        return pieces.encode(text)

    return encode
