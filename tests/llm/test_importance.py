"""Importance resampling against plain counting."""

import hashlib
import math
import re
import zlib
from collections import Counter

from loglex.llm import importance
from loglex.llm.importance import RunTable, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, longest=1, buckets=10_000, percent=10, min_words=20, seed=2024):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    count = lambda texts: Counter(bucket(f) for t in texts for f in features(t, longest)[1])
    s, t = count(x for _, x in docs), count(target)
    all_s, all_t = s.total() + buckets, t.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    rows = []
    for key, text in docs:
        words, runs = features(text, longest)
        weight = sum(gain(bucket(f)) for f in runs)
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((key, len(runs), weight, score, len(words) >= min_words))
    drawn = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    drawn = drawn[: percent * len(drawn) // 100]
    ranks = {r[0]: i + 1 for i, r in enumerate(drawn)}
    return {r[0]: (*r[1:4], ranks.get(r[0])) for r in rows}


def rows_of(df):
    return {r.doc_id: tuple(r)[1:] for r in df.collect()}


def test_equal_runs_share_a_slot_and_no_others(monkeypatch):
    runs = [f"w{i % 37}".encode() for i in range(500)]
    # all hashes equal, so only the bytes tell the runs apart
    monkeypatch.setattr(importance.xxhash, "xxh64_intdigest", lambda run: 7)
    table = RunTable(runs, 100)
    assert len({(s, r) for s, r in zip(table.slots.tolist(), runs, strict=True)}) == 37 == len(set(table.slots.tolist()))
    assert all(table.buckets[s] == zlib.crc32(r) % 100 for s, r in zip(table.slots, runs, strict=True))
    assert table.counts.sum() == 500


def test_documents_are_drawn_as_by_brute_force(spark, sf001):
    docs, target = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    got = rows_of(resample(docs, target, "doc_id", "text"))
    assert got == want and sum(r[3] is not None for r in got.values()) >= 10


def test_odd_documents_and_longer_runs(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK", 50)
    target = spark.createDataFrame([("The QUICK brown fox",), (None,)], "text string")
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    got = rows_of(resample(odd_docs, target, "doc_id", "text", percent=60, longest=2, buckets=50))
    assert got == brute_force(docs, ["The QUICK brown fox", None], 2, 50, 60)
    assert resample(no_docs, target, "doc_id", "text").collect() == []


def test_repeated_rows_are_kept_and_ranks_have_no_gaps(spark):
    docs = spark.createDataFrame([(i % 40, "one two three four five " * 5) for i in range(80)], "doc_id int, text string")
    rows = resample(docs, docs, "doc_id", "text", percent=50).collect()
    assert len(rows) == 80 and sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 41))
