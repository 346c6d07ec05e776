"""Toxicity scores learned from confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.llm.batches import with_computed

#: Bytes that separate words: all of ASCII but letters, digits and the apostrophe.
BREAKS = bytes(
    b if b >= 128 or chr(b).isalnum() or b == 39 else 32 for b in (ord(chr(i).lower()) if i < 128 else i for i in range(256))
)


def words(text: str | None) -> set[bytes]:
    """The distinct lower-case words of a text and how they begin.

    Beginnings of 4 and 6 bytes, marked by a ``*``, catch inflected and compound forms.
    """
    found = set((text or "").lower().encode("utf-8", "replace").translate(BREAKS).split())
    begins = {w[:4] + b"*" for w in found} | {w[:6] + b"*" for w in found}
    return found | begins


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class ToxicityModel:
    """A logistic model over the presence of words and word beginnings."""

    weights: dict[bytes, float]
    bias: float

    @classmethod
    def fit(
        cls,
        positive: list[set[bytes]],
        unlabelled: list[set[bytes]],
        prior: float,
        features: int = 512,
        least_gain: float = 5.0,
        steps: int = 600,
        rate: float = 0.05,
        decay: float = 1e-4,
    ) -> ToxicityModel:
        """Minimise the non-negative positive-unlabelled risk.

        With class prior ``p``, the unlabelled texts hold a share ``p`` of
        positives, so the risk of calling negatives positive is their loss
        less ``p`` times that of the confirmed positives. An overfitted model
        drives this estimate below zero; such a step climbs out of it instead
        of descending further.

        Features are the ``features`` words whose share among the positives
        stands out most, by ``least_gain`` standard errors at least, so a small
        sample doesn't learn from chance. At the end the bias is set so that the
        unlabelled texts score ``prior`` on average.
        """
        if not positive or not unlabelled:
            return cls({}, float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
        in_pos, in_unl = Counter(w for t in positive for w in t), Counter(w for t in unlabelled for w in t)
        n_pos, n_unl = len(positive), len(unlabelled)

        def gain(word: bytes) -> float:
            a, b = (in_pos[word] + 0.5) / (n_pos + 1), (in_unl[word] + 0.5) / (n_unl + 1)
            return (a - b) / np.sqrt(b * (1 - min(b, 0.999)) / n_pos)

        frequent = sorted(w for w in in_pos if in_pos[w] >= max(3, n_pos // 500))
        chosen = [w for w in sorted(frequent, key=gain, reverse=True)[:features] if gain(w) >= least_gain]
        index = {w: i for i, w in enumerate(chosen)}

        def matrix(texts: list[set[bytes]]) -> np.ndarray:
            out = np.zeros((len(texts), len(chosen) + 1), dtype=np.float32)
            out[:, -1] = 1
            for row, text in enumerate(texts):
                out[row, [index[w] for w in text if w in index]] = 1
            return out

        xp, xu = matrix(positive), matrix(unlabelled)
        w = np.zeros(len(chosen) + 1, dtype=np.float32)
        mean, square = np.zeros_like(w), np.zeros_like(w)
        for step in range(1, steps + 1):
            sp, su = _sigmoid(xp @ w), _sigmoid(xu @ w)
            negative = -np.log(1 - su + 1e-7).mean() + prior * np.log(1 - sp + 1e-7).mean()
            grad_negative = su @ xu / n_unl - prior * (sp @ xp) / n_pos
            grad_positive = prior * ((sp - 1) @ xp) / n_pos
            grad = grad_positive + grad_negative if negative >= 0 else -grad_negative
            grad[:-1] += decay * w[:-1]
            mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        rest, low, high = xu[:, :-1] @ w[:-1], -40.0, 40.0
        for _ in range(60):
            bias = (low + high) / 2
            low, high = (bias, high) if _sigmoid(rest + bias).mean() < prior else (low, bias)
        return cls({word: float(w[i]) for word, i in index.items()}, bias)

    def score(self, texts: list[str | None]) -> tuple[list[float]]:
        """Probability of being toxic for every text."""
        known = self.weights.keys()
        sums = [self.bias + sum(self.weights[w] for w in sorted(known & words(t))) for t in texts]
        return (_sigmoid(np.array(sums, dtype=np.float64)).tolist(),)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str, text: str, toxic: str, positives: int = 1500, unlabelled: int = 4500
) -> ToxicityModel:
    """Fit on a bounded sample: ``positives`` confirmed toxic texts and ``unlabelled`` others.

    The class prior is the share of toxic rows among ``labels``. Unlabelled
    texts come from all of ``docs``, whatever their label. Rows with the
    smallest key hashes are taken, so that reruns learn the same.
    """
    rated = labels.agg(F.avg(F.when(F.col(toxic).isNotNull(), (F.col(toxic) == 1).cast("int"))).alias("p"))
    prior = rated.first()["p"] or 0.0
    order = F.xxhash64(F.lit("sample"), F.col(key))
    confirmed = labels.where(F.col(toxic) == 1).select(key).orderBy(order, key).limit(positives)
    others = docs.select(key).orderBy(order, key).limit(unlabelled)
    picked = (
        confirmed.withColumn("_kind", F.lit(1))
        .unionByName(others.withColumn("_kind", F.lit(0)))
        .groupBy(key)
        .agg(F.max("_kind").alias("_toxic"), F.min("_kind").alias("_least"), F.count("_kind").alias("_times"))
    )
    rows = docs.select(key, text).join(F.broadcast(picked), key).orderBy(key).toLocalIterator()
    pos, unl = [], []
    for row in rows:
        found = words(row[text])
        if row["_toxic"] == 1:
            pos.append(found)
        if row["_least"] == 0:
            unl.append(found)
    return ToxicityModel.fit(pos, unl, prior)


def score_toxicity(df: DataFrame, text: str, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) to ``df`` from the words of each whole text; null texts count as empty."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    return with_computed(df, text, "score double", lambda: lambda texts: shared.value.score(texts.to_pylist()), keep)
