"""Token ids of whole texts, with each distinct piece of text encoded once.

Both byte-level and word-level BPE vocabularies never join a character with
white space that follows it, nor a letter with a full stop or comma.  So a
text can be cut there, and its ids are those of its pieces, one after another.
Natural text repeats its pieces, so remembering their ids saves most of the
merging.  Texts with white space beyond ASCII are encoded in one call instead,
as libraries differ on what counts as white space there.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Sequence
from functools import cache

from tokenizers import Tokenizer

PIECE = re.compile(r"[ \t-\r]*[0-9A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+(?=[.,])"
                   r"|[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0 ᠎ -​   "
                         r" 　﻿]")

LETTERS = re.compile(r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
# Byte-level vocabularies write a byte as the character of that number if it prints, and the
# others, in order, as the characters from 256 on.
PRINTS = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - PRINTS))}

#: Pieces of so many characters of text are held at once.
CHARS_AT_ONCE = 1 << 20


class TextEncoder:
    """Encodes texts to 32-bit unsigned ids, as bytes in little-endian order.

    ``max_pieces`` bounds the remembered pieces, and so the memory (about
    200 bytes each); past it the encoder starts to remember anew.  Strings of
    special tokens inside a text are ordinary text.  The vocabulary is a
    byte-level one, or one of lower-case words, which has a normalizer.
    """

    def __init__(self, path: str, max_pieces: int = 600_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.lowers = self.tokenizer.normalizer is not None
        self.max_pieces = max_pieces
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in found]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of pieces; a plain word goes straight to the vocabulary's merges."""
        merge, words = self.tokenizer.model.tokenize, set(filter(LETTERS.fullmatch, pieces))
        for piece in words:
            word = piece.strip().lower() if self.lowers else piece
            letters = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            self.known[piece] = array("I", [token.id for token in merge(letters)]).tobytes()
        others = list(pieces - words)
        self.known.update(zip(others, self._encode(others)))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; a null text counts as empty."""
        done, start, held = [], 0, 0
        for i, text in enumerate(texts, 1):
            held += len(text or "")
            if held >= CHARS_AT_ONCE or i == len(texts):
                done += self._encode_some(texts[start:i])
                start, held = i, 0
        return done

    def _encode_some(self, texts: Sequence[str | None]) -> list[bytes]:
        if len(self.known) > self.max_pieces:
            self.known = {}
        whole = [i for i, text in enumerate(texts) if text and OTHER_SPACE.search(text)]
        done = dict(zip(whole, self._encode([texts[i] for i in whole])))
        pieces = [() if i in done else PIECE.findall(text or "") for i, text in enumerate(texts)]
        self._learn(set().union(*pieces).difference(self.known))
        return [done[i] if i in done else b"".join(map(self.known.__getitem__, own))
                for i, own in enumerate(pieces)]


@cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, loaded once per Python process."""
    return TextEncoder(path)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
