"""Byte-level BPE token ids of whole texts, with a cache of encoded pieces.

Encoding a text costs far more than finding its pieces in a table, and pieces repeat. A
text is cut before each space that a visible character follows. The tokenizer always
starts a new token there, so the ids of the pieces in a row are the ids of the text.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np

# A space before more white space, or at the end: white space runs need the exact cut.
_LOOSE_SPACE = re.compile(r" (?:\s|$)")
_CUT = re.compile(r"(?= [^\s\x1c-\x1f\x85])")
# Pieces kept of late, and as many that were kept before them.
MAX_CACHED = 250_000
# Longer pieces, such as whole texts without spaces, are not kept.
MAX_PIECE = 64

# Pieces of Latin letters, digits and ASCII signs, and the words into which byte-level BPE
# cuts them. "<" is left out, as special tokens start with it.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af"
_PLAIN = re.compile(f" ?[!-;=-~{_LETTERS}]+")
_WORDS = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[0-9]+| ?[!-/:-@\\[-`{{-~]+")


class _ByteSigns(dict):
    """For ``str.translate``: the visible signs that stand for a character's bytes in the vocabulary."""

    _visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    _signs = {b: chr(b) for b in _visible} | {
        b: chr(0x100 + i) for i, b in enumerate(sorted(set(range(0x100)) - set(_visible)))}

    def __missing__(self, char: int) -> str:
        self[char] = signs = "".join(self._signs[b] for b in chr(char).encode())
        return signs


class _PieceIds(dict):
    """The ids of pieces, encoded when first asked for.

    When it is full, it starts anew and takes from the pieces kept before those that it
    meets again. So frequent pieces stay, and rare ones take a bounded room.
    """

    def __init__(self, tokenizer):
        self._encode, self._word = tokenizer.encode, tokenizer.model.tokenize
        self._before: dict[str, bytes] = {}
        self._signs = _ByteSigns()

    def __missing__(self, piece: str) -> bytes:
        ids = self._before.get(piece)
        if ids is None:
            if _PLAIN.fullmatch(piece):  # its words are known, which spares the tokenizer most of its work
                words = _WORDS.findall(piece)
                if len(words) > 1:
                    ids = b"".join([self[w] for w in words])
                else:
                    found = [t.id for t in self._word(piece.translate(self._signs))]
                    ids = struct.pack(f"<{len(found)}I", *found)
            else:
                ids = np.array(self._encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
            if len(piece) > MAX_PIECE:
                return ids
        if len(self) >= MAX_CACHED:
            self._before = dict(self)
            self.clear()
        self[piece] = ids
        return ids


_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """Encodes texts with a tokenizer file; ids are little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._cache = _PieceIds(self._tokenizer)

    @staticmethod
    def pieces(text: str) -> list[str]:
        if "\0" in text or _LOOSE_SPACE.search(text):
            return [p for p in _CUT.split(text) if p]
        found = text.replace(" ", "\0 ").split("\0")  # keeps each space with its piece, without joining them one by one
        return found if found[0] else found[1:]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text counts as empty."""
        ids_of = self._cache.__getitem__
        return [b"".join(map(ids_of, self.pieces(t))) if t else b"" for t in texts]


def encoder(path: str) -> Encoder:
    """The encoder of this worker process for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
