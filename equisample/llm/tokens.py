"""Token ids of whole texts under a word-based BPE vocabulary file of ``tokenizers``.

The ids are those of the file's own tokenizer. Texts are split at white space,
which no token spans, and each distinct stretch is encoded once per task and
remembered. Most stretches take a fast route: the vocabulary as ranks, with the
byte 0xFF, which UTF-8 never uses, as the mark of a word's end. It gives the same
ids because every entry of the vocabulary is what its own letters merge into,
which is checked when the file is loaded. Stretches with letters beyond U+02FF or with
a special token go through the tokenizer itself.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

ODD_SPACE = re.compile("[\x1c-\x1f]")
BEYOND = re.compile("[̀-\U0010ffff]")
END = b"\xff"


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves and the others as letters from U+0100."""
    seen = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(seen)]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder(dict):
    """Stretch of text to the bytes of its ids (little-endian, 32 bits each); remembers up to ``most`` stretches."""

    def __init__(self, path: str, most: int = 400_000):
        super().__init__()
        self.most, self.slow = most, Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"] for t in spec["added_tokens"]}
        self.special = re.compile("|".join(re.escape(t) for t in special) or "(?!)", re.IGNORECASE)
        letters, end = _byte_of_letter(), spec["model"]["end_of_word_suffix"] or ""
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split).findall
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                last = bool(end) and token.endswith(end)
                ranks[bytes(letters[c] for c in (token[:-len(end)] if last else token)) + END * last] = i
        self.piece = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.fast = bool(end) and all(self.piece(token) == [i] for token, i in ranks.items())

    def __missing__(self, stretch: str) -> bytes:
        if not self.fast or BEYOND.search(stretch) or self.special.search(stretch):
            ids = self.slow.encode(stretch, add_special_tokens=False).ids
        else:
            ids = [i for word in self.words(stretch.lower()) for i in self.piece(word.encode() + END)]
        if len(self) >= self.most:
            self.clear()
        self[stretch] = found = np.array(ids, dtype="<u4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text, as bytes."""
        if ODD_SPACE.search(text):
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once per Python process."""
    return Encoder(path)
