"""Token ids of whole texts under a word-level BPE vocabulary.

The vocabulary's normaliser folds white space and its splitter never joins
characters across it, so the ids of a text are the ids of its words in order.
Words repeat, so each Spark worker encodes a word once and then looks it up.
"""

from __future__ import annotations

import os
import unicodedata
from array import array

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# ASCII punctuation except the apostrophe, which can start a token ('s, 're).
MARKS = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordIds(dict):
    """UTF-8 word without white space -> its ids as little-endian 32-bit integers."""

    def __init__(self, definition: str, limit: int = 750_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        self.limit = limit

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        if not word.isalpha():
            ids = self._encode(word)
        elif (lower := word.lower()) != word:
            ids = self[lower]
        else:
            ids = self._merge(word.decode())
        self[word] = ids
        return ids

    def _merge(self, symbols: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(symbols)]).tobytes()

    def _encode(self, word: bytes) -> bytes:
        """The ids of a word that isn't all ASCII letters."""
        stem = word.rstrip(MARKS)
        if len(stem) < len(word) and stem[-1:].isalpha():
            return self[stem] + self[word[len(stem) :]]
        text = word.decode("utf-8", "replace")
        if text.isalpha() and unicodedata.is_normalized("NFC", text):
            lower = "".join(map(str.lower, text))
            if lower == text:
                return self._merge("".join([self.characters[b] for b in word]))
            if lower.isalpha() and unicodedata.is_normalized("NFC", lower):
                return self[lower.encode()]
        elif (stem := text.rstrip(MARKS.decode()).encode()) != word and text[len(stem.decode()) - 1].isalpha():
            return self[stem] + self[word[len(stem) :]]
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of(self, text: bytes | None) -> bytes:
        """The ids of a whole text (null: none)."""
        return b"".join(map(self.__getitem__, text.split())) if text else b""


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a ``tokenizers`` file to the workers. ``path`` defaults to
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast({"definition": f.read()})


def word_ids(shared: Broadcast) -> WordIds:
    """The worker's encoder. A broadcast value stays in its worker between
    tasks, and so do the words encoded so far."""
    state = shared.value
    if "words" not in state:
        state["words"] = WordIds(state["definition"])
    return state["words"]
