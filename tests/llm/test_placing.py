"""Sharding, mixing, packing and numbering."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loglex.llm.mixing import mix_sources, word_tokens
from loglex.llm.numbering import number_within
from loglex.llm.packing import best_boundaries, pack
from loglex.llm.sharding import Shard, assign_shards, even_topology


def test_shares_follow_weights_and_growth_only_fills_the_new_shard(spark):
    ids = spark.range(40_000)
    old = [Shard(0, 0, 0), Shard(1, 0, 0, 2.0), Shard(2, 1, 1), Shard(3, 1, 2, 4.0), Shard(4, 1, 2, 0.0)]
    both = assign_shards(assign_shards(ids, "id", old), "id", [*old, Shard(5, 2, 3)], "grown").collect()
    counts = Counter(r["shard"] for r in both)
    assert {s: round(counts[s] / 5000) for s in counts} == {0: 1, 1: 2, 2: 1, 3: 4}
    assert {r.grown for r in both if r.grown != r["shard"]} == {5}


def test_weight_change_leaves_other_subtrees_alone(spark):
    ids = spark.range(20_000)
    before, after = even_topology(8), [Shard(s.shard, s.region, s.rack, 3.0 if s.shard == 7 else 1.0) for s in even_topology(8)]
    rows = assign_shards(assign_shards(ids, "id", before), "id", after, "now").where("shard != now").collect()
    assert rows
    assert all(r.now >= 4 for r in rows)
    assert not [r for r in rows if r["shard"] in (4, 5) and r.now in (4, 5)]


def test_odd_documents_get_a_shard(odd_docs, no_docs):
    placed = assign_shards(odd_docs, "doc_id", even_topology(8)).collect()
    assert len(placed) == odd_docs.count() and all(0 <= r["shard"] < 8 for r in placed)
    assert assign_shards(no_docs, "doc_id", even_topology(8)).collect() == []


def test_numbers_have_no_gaps(spark):
    rows = spark.range(5000).withColumn("g", F.when(F.col("id") % 3 > 0, F.col("id") % 3))
    seen = defaultdict(list)
    for r in number_within(rows, "g", F.col("id"), "n", slices=7).collect():
        seen[r.g].append(r.n)
    assert len(seen) == 3 and all(sorted(v) == list(range(len(v))) for v in seen.values())


def padding(histogram, ends):
    return sum(n * (min(e for e in ends if e >= x) - x) for x, n in histogram.items())


@pytest.mark.parametrize("buckets", [1, 2, 3, 9])
def test_boundaries_have_the_least_padding(buckets):
    histogram = {1: 50, 2: 3, 5: 9, 6: 1, 11: 20, 12: 2, 30: 1}
    ends = best_boundaries(histogram, buckets)
    every = [c for k in range(1, buckets + 1) for c in combinations(histogram, min(k, 7)) if max(c) == 30]
    assert len(ends) <= buckets and padding(histogram, ends) == min(padding(histogram, c) for c in every)


def test_packing_keeps_every_token_once(spark):
    lengths = [0, None, 1, 7, 64, 65, 200, 1000, 7, 7]
    docs = spark.createDataFrame(list(enumerate(lengths)), "id bigint, n bigint")
    rows = pack(docs, "id", "n", max_length=64, buckets=3, batch_tokens=128).collect()
    for i, n in enumerate(lengths):
        spans = sorted((r.start, r.start + r.piece_length) for r in rows if r.id == i)
        assert sum(b - a for a, b in spans) == (n or 0) and all(x[1] == y[0] for x, y in zip(spans, spans[1:], strict=False))
    batches = Counter((r.bucket_length, r.batch) for r in rows)
    assert all(n * length <= 128 for (length, _), n in batches.items())
    assert pack(docs.limit(0), "id", "n").collect() == []


def test_uses_of_a_document_are_spread_over_batches(spark):
    docs = spark.range(1000).select("id", F.lit(10).alias("n"), F.explode(F.array(F.lit(1), F.lit(2))).alias("pass"))
    rows = pack(docs, "id", "n", batch_tokens=1000, use="pass").collect()
    together = Counter((r.id, r.batch) for r in rows)
    assert len(rows) == 2000 and sum(n == 2 for n in together.values()) < 200


def test_mix_meets_weights_and_drops_nothing(spark):
    docs = spark.range(20_000).select("id", F.when(F.col("id") < 16_000, "big").when(F.col("id") < 19_000, "mid").alias("s"))
    rows = mix_sources(docs, "s", "id", F.lit(10).cast("bigint"), max_repeats=2.0).collect()
    uses, weights = Counter(r.s for r in rows), {r.s: r.mix_weight for r in rows}
    assert len({r.id for r in rows}) == 20_000 and abs(sum(weights.values()) - 1) < 1e-6
    assert all(abs(uses[s] / len(rows) - weights[s]) < 0.01 for s in weights)
    assert abs(uses[None] / 1000 - 2) < 0.02


def test_every_part_of_the_order_holds_the_mixture(spark):
    part = F.when(F.col("id") < 14_000, "big").when(F.col("id") < 17_000, "mid").when(F.col("id") < 19_000, "less").otherwise("few")
    rows = mix_sources(spark.range(20_000).select("id", part.alias("s")), "s", "id", F.lit(10).cast("bigint"), max_repeats=2.0).collect()
    rows.sort(key=lambda r: r.mix_position)
    assert rows[0].mix_position >= 0 and rows[-1].mix_position <= 1
    fifth = len(rows) // 5
    for first in range(0, 5 * fifth, fifth):
        uses = Counter(r.s for r in rows[first : first + fifth])
        assert all(abs(uses[r.s] / fifth - r.mix_weight) < 0.05 for r in rows[::997])


def test_budget_and_entropy_target(spark):
    docs = spark.range(9_000).select("id", F.when(F.col("id") < 6_000, "a").otherwise("b").alias("s"))
    rows = mix_sources(docs, "s", "id", F.lit(1).cast("bigint"), None, target_entropy=0.69, budget_tokens=3_000).collect()
    assert abs(len(rows) - 3_000) < 60 and abs(Counter(r.s for r in rows)["a"] / len(rows) - 0.54) < 0.03


def test_mixing_odd_documents(odd_docs, no_docs):
    rows = mix_sources(odd_docs, "source", "doc_id", word_tokens(F.col("text"))).collect()
    assert {r.doc_id for r in rows} == set(range(12))
    assert mix_sources(no_docs, "source", "doc_id", word_tokens(F.col("text"))).collect() == []


def test_word_tokens_equal_a_plain_split(spark):
    texts = [None, "", " ", "\n\t ", "one", " one", "one ", "\r\n a  b\x0bc\x0c", "a\u00a0b \u2003 c", "x " * 100_000, "y" * 300_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r["id"]: r["n"] for r in rows.select("id", word_tokens(F.col("text")).alias("n")).collect()}
    assert got == {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
