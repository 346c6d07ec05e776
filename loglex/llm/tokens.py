"""Encoding texts with a public tokenizer, each distinct word once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
REMEMBERED = 1_500_000

#: How the vocabulary splits lower-case ASCII text without apostrophes.
PIECES = re.compile(r"[a-z]+|[0-9]|[^\sa-z0-9]+")


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file's content, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


#: The character that stands for each byte in the vocabulary: itself if it is
#: printable in Latin-1, else the next free one from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: b for b in PRINTABLE} | {
    b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)
}


class WordEncoder:
    """Token ids of texts, encoding each distinct space-separated chunk once.

    The vocabulary drops white space and no token crosses it, so a text's ids
    are those of its chunks in a row. Arrow splits a batch of texts and
    numbers its distinct chunks; the tokenizer sees only chunks that are not
    remembered from earlier batches. Once ``remembered`` chunks are held, the
    memory starts anew.
    """

    def __init__(self, vocabulary: str, remembered: int = REMEMBERED) -> None:
        self.remembered = remembered
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def chunk_ids(self, chunk: str) -> bytes:
        """Ids of one chunk as little-endian 16-bit integers."""
        if chunk.isalpha() and max(chunk) < "\u0130":
            # one run of letters that normalising only lower-cases
            word = chunk.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = [t.id for t in self.model.tokenize(word)]
        elif chunk.isascii() and chunk.isprintable() and "'" not in chunk and "|" not in chunk:
            ids = [t.id for piece in PIECES.findall(chunk.lower()) for t in self.model.tokenize(piece)]
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return pack(f"<{len(ids)}H", *ids)

    def look_up(self, texts: pa.StringArray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Ids of a batch's distinct chunks, the number of each chunk in turn, and where each text's chunks start."""
        spaced = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        # no token holds a letter and a mark after it either, so words need not be learnt with each mark;
        # but the lower case of U+0130 ends in a combining dot, which stays with the mark
        spaced = pc.replace_substring_regex(spaced, r"([^\PL\x{0130}])([.,;:!?])", r"\1 \2")
        lists = pc.split_pattern(spaced, " ")
        chunks = lists.flatten().dictionary_encode()
        if len(self.known) > self.remembered:
            self.known.clear()
        known, found = self.known, []
        for chunk in chunks.dictionary.to_pylist():
            ids = known.get(chunk)
            if ids is None:
                ids = known[chunk] = self.chunk_ids(chunk)
            found.append(ids)
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return found, chunks.indices.to_numpy(zero_copy_only=False), offsets - offsets[0]

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Number of ids of each text."""
        found, codes, starts = self.look_up(texts)
        own = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 2
        return np.diff(np.concatenate([[0], np.cumsum(own[codes])])[starts])

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch in a row, and where each text's ids start, with the end last."""
        found, codes, starts = self.look_up(texts)
        own = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 2
        pool = np.frombuffer(b"".join(found), dtype="<u2")
        lengths = own[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat((np.cumsum(own) - own)[codes] - ends[:-1], lengths)
        at += np.arange(ends[-1])
        return pool[at], ends[starts]


def token_counter(vocabulary: str, remembered: int = REMEMBERED) -> Callable[[pa.StringArray], tuple[np.ndarray]]:
    """A function from texts to their numbers of tokens."""
    encoder = WordEncoder(vocabulary, remembered)
    return lambda texts: (encoder.count(texts),)
