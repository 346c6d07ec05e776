"""Near duplicates, components, nearest vectors, repeated passages and the pipeline."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from loglex.llm import queries, repeats, simhash
from loglex.llm.components import connected_components
from loglex.llm.nearest import Bounds, nearest_vectors
from loglex.llm.simhash import BKTree, fingerprint, near_duplicates, near_links
from loglex.llm.suffixes import suffix_array


def groups(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(50, 60)] + [(1, 2), (2, 3), (3, 1), (4, 4)]
    random.Random(1).shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    want = groups(links, {n for link in links for n in link if link[0] != link[1]} | {4})
    del want[4]
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_fingerprint_counts_votes_per_bit():
    text = "A b\tc d a B c"
    words = ["a", "b", "c", "d", "a", "b", "c"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert fingerprint("X y") == xxhash.xxh64_intdigest("x y", 42) and fingerprint(None) == fingerprint(" ") == 0


def codes():
    draw = random.Random(5)
    base = [draw.getrandbits(64) for _ in range(60)]
    near = [c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))) for c in base for _ in range(6)]
    return list(dict.fromkeys(base + near))


def test_tree_finds_all_codes_within_the_radius():
    tree = BKTree()
    for c in codes():
        tree.add(c)
    for q in codes()[::7]:
        assert sorted(tree.within(q, 3)) == [i for i, c in enumerate(tree.codes) if (c ^ q).bit_count() <= 3]


def test_links_join_what_brute_force_joins(spark):
    all_codes = codes()
    rows = [(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(all_codes)]
    found = near_links(spark.createDataFrame(rows, "n bigint, c bigint"), "c", "n").collect()
    near = [(i, j) for i, a in enumerate(all_codes) for j, b in enumerate(all_codes[:i]) if (a ^ b).bit_count() <= 3]
    assert groups([(r.left, r.right) for r in found], range(len(all_codes))) == groups(near, range(len(all_codes)))


def test_near_duplicates_of_odd_documents(odd_docs, no_docs):
    rows = {r.doc_id: r.component_id for r in near_duplicates(odd_docs, "doc_id", "text").collect()}
    assert rows == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11}
    assert near_duplicates(no_docs, "doc_id", "text").collect() == []


def test_links_lead_through_rows_without_an_id(spark, monkeypatch):
    # one code per text: 0, 1 and 3 form a chain of single bits
    monkeypatch.setattr(simhash, "fingerprints", lambda df, text, shingle, keep: df.select(*keep, F.col(text).cast("bigint").alias("fingerprint")))
    rows = [(None, "0"), (5, "1"), (9, "3"), (9, "3"), (None, "4095"), (7, "1048575")]
    found = near_duplicates(spark.createDataFrame(rows, "id int, t string"), "id", "t", radius=1).collect()
    assert sorted((r.fingerprint, r.component_id) for r in found) == [(0, 5), (1, 5), (3, 5), (3, 5), (4095, None), (1048575, 7)]


def test_nearest_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = [draw.normal(size=6).tolist() for _ in range(400)] + [[1.0] * 6] * 150
    vectors += [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] + [0.0] * 5, [float("inf")] * 6]
    frame = spark.createDataFrame(list(enumerate(vectors)), "id bigint, v array<double>")
    good = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in enumerate(vectors[:550])}
    want = set()
    for q in range(0, 550, 50):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:10]
        want |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    got = nearest_vectors(frame, "id", "v", F.col("id") % 50 == 0, pivots=4).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    small = nearest_vectors(frame, "id", "v", F.col("id") % 50 == 0, pivots=4, block_rows=150).collect()
    assert {tuple(r) for r in small} == want and len(small) == len(want)
    few = nearest_vectors(frame.limit(3), "id", "v", F.col("id") == 0)
    assert few.count() == 2 and nearest_vectors(frame.limit(0), "id", "v", F.col("id") == 0).collect() == []


def test_bounds_keep_what_can_win_and_leave_far_cells_out():
    draw = np.random.default_rng(4)
    pivots = 9000 * np.eye(8)
    cell = np.arange(800) % 8
    rows = np.floor(pivots[cell] + draw.normal(size=(800, 8)) * 40)
    far = np.linalg.norm(rows - pivots[cell], axis=1)
    reach = np.array([far[cell == c].max() for c in range(8)])
    nearest = [{"id": i, "cell": c, "far": far[i]} for c in range(8) for i in np.flatnonzero(cell == c)[:11]]
    bounds = Bounds.of(pivots, reach, reach, nearest, k=10)
    assert (bounds.open_cells() == np.eye(8, dtype=bool)).all()
    wanted = bounds.wanted(rows)
    for q in range(800):
        assert wanted[np.argsort(-(rows @ rows[q]))[:11], cell[q]].all()


def test_nearest_vectors_of_repeated_and_missing_keys(spark):
    rows = [(0, [1.0]), (0, [1.0]), (0, [2.0, 0.0]), (1, [3.0]), (1, [3.0]), (2, [1.0]), (2, [4.0]), (None, [9.0]), (3, [])]
    frame = spark.createDataFrame(rows, "id int, v array<double>")
    got = nearest_vectors(frame, "id", "v", F.col("id") == 0, k=3, scale=1).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(2, 8), (1, 6), (2, 4)]


def test_scores_beyond_64_bits_take_the_nearest_number(spark):
    frame = spark.createDataFrame([(0, [5e6] * 3), (1, [5e6] * 3), (2, [-5e6] * 3)], "id int, v array<double>")
    got = [(r.vec_id, r.score) for r in nearest_vectors(frame, "id", "v", F.col("id") == 0).orderBy("rank").collect()]
    assert got == [(1, 2**63 - 1), (2, -(2**63))]


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffix_array(letters):
    draw = np.random.default_rng(letters)
    for n in [*range(12), 100, 301]:
        text = draw.integers(1, letters + 1, n)
        assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def digest(texts, length=200):
    """Per text, what stays without repeated strings, by counting them all."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        covered = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                covered[i : i + length] = True
        runs = int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        kept = bytes(b for b, c in zip(d, covered, strict=True) if not c)
        yield len(d), int(covered.sum()), runs, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeated_passages(spark, scratch, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    draw = random.Random(3)
    prose = lambda n: " ".join("".join(draw.choices("abcdeé", k=5)) for _ in range(n))
    passage, copy = prose(60), prose(80)
    texts = [None, "", "short", prose(90), copy, copy, copy.replace("a", "x", 1), passage + prose(40), prose(40) + passage]
    texts += [prose(5) + passage[k : k + 230] + prose(5) for k in range(0, 60, 7)] + ["z" * 450, passage[:205], passage[1:200]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = queries.repeated_passages(spark, scratch).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == list(digest(texts))


def test_crowded_keys_join_like_all_others(spark):
    k = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 5_000)
    rows = spark.range(30_000).select("id", k.alias("a"))
    facts = spark.range(0, 5_000, 7).select(F.col("id").alias("a"), (F.col("id") * 2).alias("fact"))
    assert len(repeats.crowded_keys(rows, "a")) == 1
    assert repeats.crowded_keys(rows.limit(0), "a") == []
    got = repeats.join_facts(rows, facts, "a").select("id", "fact").collect()
    want = rows.join(facts, "a").select("id", "fact").collect()
    assert len(want) > 10_000 and Counter(got) == Counter(want)


def test_passages_are_found_whatever_the_ids(spark, scratch):
    draw = random.Random(8)
    prose = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    passage = prose(60)
    # made-up documents: two without an id share a passage, two different texts have one id
    rows = [(None, passage + prose(9)), (None, prose(9) + passage), (1, prose(70)), (1, passage), (1, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    got = Counter(tuple(r)[1:] for r in queries.repeated_passages(spark, scratch).collect())
    assert got == Counter(digest([t for _, t in rows]))


def test_language_stage_keeps_documents_and_columns(spark):
    docs = spark.createDataFrame(
        [(1, "good words", "a", 0.5), (2, "gute worte", "b", 0.7), (3, "12 ?", "c", 0.1), (4, None, "d", 0.2)],
        "doc_id bigint, text string, repeats string, score double",
    ).select("doc_id", "text", F.lit(None).cast("string").alias("lang"), F.lit("s").alias("source"), F.lit(9).alias("n_chars"), "repeats", "score")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "").persist()
    assert {(r.doc_id, r.lang, r.repeats, r.score) for r in docs.collect()} == {(1, None, "a", 0.5), (2, None, "b", 0.7)}


def test_language_of_the_text_decides_how_often_a_document_is_used(spark):
    draw = random.Random(7)
    english = "the and with house water people should through little morning which there".split()
    german = "der und mit haus wasser leute sollte durch kleine morgen welche dort nicht schön".split()
    text = lambda words: " ".join(draw.choices(words, k=40))
    # made-up documents of one source; ten German ones have no label, and one that teaches nothing has a wrong one
    rows = [(i, text(english), "en") for i in range(300)]
    rows += [(i, text(german), "de" if i < 320 else None) for i in range(300, 330)]
    rows.append((330, text(german), "en"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("source", F.lit("a"))
    known = corpus_pipeline.known_language(spark, docs, "").persist()
    assert {r.doc_id: r.lang for r in known.collect()} == {i: "en" if i < 300 else "de" for i in range(331)}
    uses = Counter(r.doc_id for r in corpus_pipeline.mixed_sources(spark, known, "").collect())
    assert {uses[i] for i in range(300)} == {1}
    # twice as often, but for the last block of the second pass
    assert sorted(uses[i] for i in range(300, 331))[1:] == [2] * 30


def test_repeated_rows_and_missing_ids_pass_all_stages(spark):
    draw = random.Random(4)
    text = lambda: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(60))
    rows = [(1, text()), (2, text()), (2, text()), (None, text()), (None, text())]
    rows += [rows[0], (3, rows[0][1]), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("a").alias("source"), F.lit(1).alias("n_chars")
    )
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "").persist()
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(rows[:5])
    assert Counter(r.doc_id for r in corpus_pipeline.packed(spark, docs, "").collect()) == {1: 1, 2: 2, None: 2}


def test_pipeline_stages(spark, odd_docs, no_docs, sf0001):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    frames = [queries.read_table(spark, sf0001, "documents")]
    frames += [d.select("doc_id", "text", F.lit(None).cast("string").alias("lang"), "source", F.lit(1).alias("n_chars")) for d in (odd_docs, no_docs)]
    for docs in frames:
        for _, stage in corpus_pipeline.STAGES:
            assert docs.columns == columns
            docs = stage(spark, docs, sf0001).persist()
            docs.count()
        assert "batch" in docs.columns
