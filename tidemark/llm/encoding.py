"""Byte-level BPE through the ``tokenizers`` library, piece by piece.

This kind of tokenizer never joins a character with white space that follows it,
nor a letter with a sign or digit that follows it, so a text may be cut there
without changing its ids.  The pieces are mostly words, and most words have been
seen before: their ids come from a table, and only new pieces reach the library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

#: White space as Unicode defines it: Python's also has the four separators 1C to 1F.
_SPACE, _SOLID = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_RUN = re.compile(f"{_SPACE}*{_SOLID}+|{_SPACE}+")
#: Latin letters, or ASCII signs and digits with the letters after them; other scripts stay whole.
_LETTER, _SIGN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af", r"[\x00-\x08\x0e-\x1f!-@\[-`{-\x7f]"
_PIECE = re.compile(f"{_SPACE}*+(?:[{_LETTER}]++|{_SIGN}++[{_LETTER}]*+)(?![^\\x00-\\x7f])|{_SPACE}*{_SOLID}+|{_SPACE}+")
_KNOWN, _STEP = 1_000_000, 1 << 20
_encoders: dict[int, PieceEncoder] = {}


class _Pieces(dict):
    """Piece -> its ids as bytes; a new piece is encoded when it is first looked up."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> bytes:
        found = self[piece] = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, np.uint32).tobytes()
        return found


class PieceEncoder:
    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known = _Pieces(self.tokenizer)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    @classmethod
    def shared(cls, tokenizer: str) -> PieceEncoder:
        """One encoder per Python worker and tokenizer, so later tasks start with its table."""
        key = hash(tokenizer)
        if key not in _encoders:
            _encoders[key] = cls(tokenizer)
        return _encoders[key]

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """The text's ids (uint32) in parts of bounded size."""
        # Special tokens hold letters and signs, and must stay whole.
        form = _RUN if any(token in text for token in self.special) else _PIECE
        pieces, size = [], 0
        for match in form.finditer(text) if len(text) > _STEP else ():
            pieces.append(match[0])
            size += len(match[0])
            if size >= _STEP:
                yield self._ids(pieces)
                pieces, size = [], 0
        if len(text) <= _STEP:
            pieces = form.findall(text)
        if pieces:
            yield self._ids(pieces)

    def _ids(self, pieces: list[str]) -> np.ndarray:
        if len(self.known) > _KNOWN:
            self.known.clear()
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.uint32)
