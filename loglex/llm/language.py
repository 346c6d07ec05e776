"""Language identification by cross-parsing texts with suffix automata."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglex.llm.batches import with_computed

UNDETERMINED = "und"
REFERENCE_BYTES = 24_000
SAMPLE_TEXTS = 64
SAMPLE_CHARACTERS = 3_000
SEGMENT = 1024

#: ASCII letters fold to lower case; every other ASCII byte separates words.
FOLD = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))
LETTER = re.compile(r"[^\W\d_]")


def folded(text: str) -> bytes:
    """UTF-8 bytes of the words of ``text`` in lower case, one space apart."""
    return b" ".join(text.encode("utf-8", "replace").translate(FOLD).split())


def suffix_automaton(symbols: np.ndarray, width: int) -> np.ndarray:
    """Transitions of the smallest automaton that accepts every substring of ``symbols``.

    Row 0 is the start. Entry 0 means that no substring goes on this way,
    since nothing leads back to the start.
    """
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in symbols.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p != -1:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    table = np.zeros((len(moves), width), dtype=np.int32)
    for state, out in enumerate(moves):
        for c, to in out.items():
            table[state, c] = to
    return table


@dataclass
class LanguageModel:
    """One suffix automaton per language over a shared alphabet of bytes."""

    languages: list[str]
    symbols: np.ndarray
    tables: list[np.ndarray]
    bits: np.ndarray

    @classmethod
    def fit(cls, samples: Mapping[str, bytes]) -> LanguageModel:
        """Build the automata from one folded reference text per language."""
        languages = sorted(samples)
        used = sorted(set(b"".join(samples.values())))
        symbols = np.zeros(256, dtype=np.uint8 if len(used) < 255 else np.int16)
        symbols[used] = np.arange(1, len(used) + 1)
        width = len(used) + 1
        tables = []
        for name in languages:
            table = suffix_automaton(symbols[np.frombuffer(samples[name], dtype=np.uint8)], width)
            tables.append((table * width).ravel())
        bits = np.array([np.log2(len(samples[name]) + 2) for name in languages])
        return cls(languages, symbols, tables, bits)

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases that each language needs for each text: shape (languages, texts).

        A phrase is the longest match with the reference text from where the
        last one ended; a byte that the reference lacks is one by itself.
        Texts are parsed in segments of ``SEGMENT`` bytes, all side by side.
        """
        pieces = [(len(t[i : i + SEGMENT]), k, i) for k, t in enumerate(texts) for i in range(0, len(t), SEGMENT)]
        out = np.zeros((len(self.languages), len(texts)))
        pieces.sort(reverse=True)
        for first in range(0, len(pieces), 4096):
            group = pieces[first : first + 4096]
            sizes = np.array([p[0] for p in group])
            raw = b"".join(texts[k][i : i + SEGMENT].ljust(int(sizes[0]), b"\0") for _, k, i in group)
            steps = self.symbols[np.frombuffer(raw, dtype=np.uint8)].reshape(len(group), -1).T.astype(np.int32)
            active = np.searchsorted(-sizes, -np.arange(1, len(steps) + 1), side="right")
            owner = np.array([p[1] for p in group])
            for row, table in enumerate(self.tables):
                state = np.zeros(len(group), dtype=np.int32)
                count = np.ones(len(group), dtype=np.int32)
                for symbol, n in zip(steps, active.tolist(), strict=True):
                    symbol = symbol[:n]
                    to = table[state[:n] + symbol]
                    ended = to == 0
                    count[:n] += ended
                    state[:n] = np.where(ended, table[symbol], to)
                out[row] += np.bincount(owner, weights=count, minlength=len(texts))
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language that needs the fewest normalised phrases, and how clearly it wins."""
        known = [i for i, t in enumerate(texts) if t is not None and LETTER.search(t)]
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if not known or not self.languages:
            return names, scores
        cost = self.phrases([folded(texts[i]) for i in known]) * self.bits[:, None]
        best = cost.argmin(axis=0)
        ordered = np.sort(cost, axis=0)
        second = ordered[1] if len(ordered) > 1 else np.full(len(known), np.inf)
        with np.errstate(invalid="ignore", divide="ignore"):
            sure = np.nan_to_num(1 - ordered[0] / second)
        for i, b, s in zip(known, best.tolist(), sure.tolist(), strict=True):
            names[i], scores[i] = self.languages[b], s
        return names, scores


def fit_languages(
    labelled: DataFrame,
    text: str,
    lang: str,
    reference_bytes: int = REFERENCE_BYTES,
    sample_texts: int = SAMPLE_TEXTS,
    sample_characters: int = SAMPLE_CHARACTERS,
) -> LanguageModel:
    """Fit a model on a bounded sample of texts with a known language.

    Each language's reference text holds at most ``reference_bytes`` bytes: the
    first ``sample_characters`` of up to ``sample_texts`` different texts.
    Those with the smallest hashes are taken, so that reruns learn the same and
    copies count once. Rows without a language or a letter teach nothing.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("_lang"), F.xxhash64(text).alias("_hash"), F.substring(text, 1, sample_characters).alias("_sample")
    )
    order = Window.partitionBy("_lang").orderBy("_hash")
    chosen = (
        known.select("_lang", "_hash")
        .distinct()
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= sample_texts)
    )
    # sample_texts rows per language
    rows = known.join(F.broadcast(chosen), ["_lang", "_hash"]).dropDuplicates(["_lang", "_hash"]).orderBy("_lang", "_rank")
    samples: dict[str, bytes] = {}
    for row in rows.collect():
        more = folded(row["_sample"])
        if more:
            samples[row["_lang"]] = (samples.get(row["_lang"], b"") + b" " + more)[:reference_bytes]
    return LanguageModel.fit(samples)


def identify_languages(df: DataFrame, text: str, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the margin over the second language) to ``df``.

    Whole texts are read. Null texts and texts without any letter get ``und``
    and score 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    predict = lambda texts: shared.value.predict(texts.to_pylist())
    return with_computed(df, text, "lang_pred string, score double", lambda: predict, keep)
