"""Encode texts with a byte-level BPE tokenizer file, remembering words already seen.

A byte-level BPE splits a text into words with their leading space before it merges
bytes, and encodes each word on its own.  So the ids of a text are the ids of its
words, and a word that comes back costs a dictionary look-up.  It also always splits
after a letter that a sign or digit follows, so words are remembered without the
punctuation behind them.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# One space or line feed, signs and letters; a run with other than ASCII characters is left whole.
# Or the white space that no word takes.
_PIECE = re.compile(r"[ \n]?(?:(?=[^ \n])[^ \nA-Za-z\x80-\U0010ffff]*+[A-Za-z]*+(?![^\x00-\x7f])|[^ \n]+)"
                    r"|[ \n]+(?![^ \n])")
# All other white space, which may join a run with its neighbours: such texts are encoded whole.
_OTHER_SPACE = [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"]
_REMEMBERED = 1_000_000
_LONGEST = 40


class Encoder:
    """Ids of texts as packed bytes: two for each id if the vocabulary allows, else four."""

    def __init__(self, file: str):
        self._tokenizer = Tokenizer.from_file(file)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._whole = [*_OTHER_SPACE, *(token.content for token in added)]
        self._known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=self.dtype).tobytes() for x in found]

    def encode(self, text: str) -> bytes:
        if any(x in text for x in self._whole):
            return self._encode([text])[0]
        known, pieces = self._known, _PIECE.findall(text)
        if len(known) > _REMEMBERED:
            known.clear()
        new = list(set(pieces).difference(known))
        if new:
            known.update(zip(new, self._encode(new)))
        out = b"".join(map(known.__getitem__, pieces))
        for piece in new:
            if len(piece) > _LONGEST:
                del known[piece]
        return out


@lru_cache(maxsize=1)
def encoder(file: str) -> Encoder:
    """The encoder of this Python process for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores already
    return Encoder(file)
