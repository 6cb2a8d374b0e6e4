"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Texts repeat their words, and a word's ids don't depend on its neighbours as
long as the tokenizer splits at white space. So each Python worker keeps the ids
of the words it has met, and a text's ids are those of its words, joined.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKENIZER_FILE = "word_bpe_49k.json"

# Words kept per Python worker, about 200 bytes each. Past half of them, those not met again go.
CACHED_WORDS = 1_000_000

# Letters, then punctuation: two pieces that the tokenizer's model takes as they are, once in lower
# case. An apostrophe (contractions) or "<" (special tokens) leaves a word to the whole tokenizer.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:;=-@\[-`{-~]*)")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordIds(dict):
    """UTF-8 word -> its ids as little-endian unsigned 32-bit integers, filled on demand."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.older: dict[bytes, bytes] = {}
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}

    def __missing__(self, word: bytes) -> bytes:
        if found := self.older.get(word):
            self[word] = found
            return found
        text = word.decode("utf-8", "replace")
        if plain := PLAIN_WORD.fullmatch(text):
            letters = plain[1].lower()
            pieces = [letters if letters.isascii() else letters.translate(self.letters), plain[2]]
            ids = [token.id for piece in pieces if piece for token in self.model.tokenize(piece)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a whole UTF-8 text; none for null."""
        if len(self) > CACHED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.split())) if text else b""


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The worker's own cache for a tokenizer file."""
    return WordIds(path)
