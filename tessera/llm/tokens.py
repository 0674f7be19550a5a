"""Token ids of whole texts from a tokenizer file of the ``tokenizers`` library.

Words recur, so each worker keeps the ids of the pieces it has met and asks the
library only for new ones. A piece ends where a letter meets white space, a full
stop or a comma, or where another character meets white space. Tokenizers whose
pre-tokenizer splits there too (byte-level ones and those that drop white space)
give the same ids as for the whole text. Texts with white space outside ASCII
are given to the library whole.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array

from pyspark import Broadcast
from pyspark.sql import SparkSession

from tessera.session import ship_package

_PIECE = re.compile(r"[\t-\r ]*[A-Za-z]++(?=[\t-\r .,]|\Z)|[\t-\r ]*[^\t-\r ]+|[\t-\r ]+").findall
_PLAIN_WORD = re.compile(" ?[A-Za-z]+").fullmatch
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0 ᠎ -​    ⁠　﻿]").search


class _Known(dict):
    """Ids of the pieces met so far; a new piece is encoded when it is first looked up."""

    def __init__(self, tokenizer):
        super().__init__()
        self.encode = tokenizer.encode
        self.tokenize = tokenizer.model.tokenize
        # How the model sees a word at the start of a text, and after a space.
        self.start, self.after_space = (self._as_seen(tokenizer, first + "Ab") for first in ("", " "))

    @staticmethod
    def _as_seen(tokenizer, text: str) -> tuple[str, bool]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        seen = tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]
        return seen[:-2], seen.endswith("ab")

    def __missing__(self, piece: str) -> bytes:
        if _PLAIN_WORD(piece):
            mark, lower = self.after_space if piece[0] == " " else self.start
            word = piece.lstrip(" ")
            ids = [t.id for t in self.tokenize(mark + (word.lower() if lower else word))]
        else:
            ids = self.encode(piece, add_special_tokens=False).ids
        self[piece] = found = array("I", ids).tobytes()
        return found


class Encoder:
    """Encodes texts without adding special tokens; their strings in a text are plain text.

    ``source`` is the content of a tokenizer file. At most about ``keep``
    pieces are remembered, which bounds memory and never changes ids.
    """

    def __init__(self, source: str, keep: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(source)
        tokenizer.encode_special_tokens = True
        self.known = _Known(tokenizer)
        self.keep = keep

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        if len(self.known) > self.keep:
            self.known.clear()
        ids = self.known.__getitem__
        return [b"".join(map(ids, _PIECE(t or "") if (t or "").isascii() or not _OTHER_SPACE(t) else [t]))
                for t in texts]


_encoders: dict[int, Encoder] = {}


def encoder(source: Broadcast) -> Encoder:
    """This worker's encoder for the content of a tokenizer file."""
    key = zlib.crc32(source.value.encode())
    if key not in _encoders:
        _encoders[key] = Encoder(source.value)
    return _encoders[key]


def tokenizer_source(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file (a few MB, whatever the corpus) to the workers.

    A bare file name is looked up in the folder that TOKENIZER_DIR names.
    """
    ship_package(spark)
    if os.sep not in path:
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
