"""Languages, quality measures, toxicity, tokens and wavelet matrices."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglex.llm import queries
from loglex.llm.language import LanguageModel, fit_languages, identify_languages, suffix_automaton
from loglex.llm.line_quality import frequent_lines, judge_lines, text_measures
from loglex.llm.token_files import document_tokens, write_token_files
from loglex.llm.tokens import WordEncoder, read_vocabulary
from loglex.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from loglex.llm.wavelet import WaveletMatrix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_automaton_accepts_exactly_the_substrings():
    text = np.array([1, 2, 1, 1, 2, 3, 1, 2])
    table = suffix_automaton(text, 4)
    inside = {tuple(text[i:j]) for i in range(8) for j in range(i + 1, 9)}
    for word in [(a, b, c) for a in (1, 2, 3) for b in (1, 2, 3) for c in (1, 2, 3)]:
        state = 0
        for c in word:
            state = table[state, c] if state >= 0 else -1
            state = state or -1
        assert (state > 0) == (word in inside)


def test_phrases_are_longest_matches():
    model = LanguageModel.fit({"x": b"abracadabra"})
    assert model.phrases([b"abrabra", b"cadz", b"a"])[0].tolist() == [2, 2, 1]


def test_held_out_languages_are_found(spark, sf001):
    docs = queries.read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.95


def test_languages_of_odd_documents(odd_docs, no_docs):
    model = fit_languages(odd_docs.withColumn("lang", F.when(F.col("doc_id") == 7, "de").when(F.col("doc_id") == 8, "en")), "text", "lang")
    rows = {r.doc_id: r for r in identify_languages(odd_docs, "text", model).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 2, 3, 7, 9)] == ["und"] * 4 + ["de", "en"]
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[11].text.startswith("ünï")
    assert identify_languages(no_docs, "text", LanguageModel.fit({})).collect() == []


def measures(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often, inside = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            inside.update(range(i, i + 5))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside))


def test_text_measures(odd_docs):
    for r in text_measures(odd_docs, "text", ["doc_id"]).collect():
        text = odd_docs.where(F.col("doc_id") == r.doc_id).first().text
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(text), r.doc_id


def test_frequent_lines_deplete_documents_but_copies_do_not(spark):
    shared, own = "Subscribe  to our letter", "{} " * 12
    rows = [(i, "a", f"{shared}\n" + own.format(*range(i, i + 12))) for i in range(30)]
    rows += [(100 + i, "a", "an exact copy of one clean text that was stored many times over") for i in range(30)]
    rows += [(200, "a", f"{shared.upper()}\nbye"), (201, None, None), (202, "b", shared)]
    docs = spark.createDataFrame(rows, "id bigint, host string, text string")
    assert frequent_lines(docs, "id", "host", "text").count() == 1
    judged = {r.id: r for r in judge_lines(docs, "id", "host", "text").collect()}
    assert judged.keys() == {*range(30), 200} and [i for i, r in judged.items() if r.depleted] == [200]


def test_copies_do_not_hide_frequent_lines(spark):
    rows = [(i, f"text number {i}" + "\nread our letter" * (i < 20)) for i in range(40)]
    rows += [(100 + i, "one text stored many times") for i in range(100)]
    docs = spark.createDataFrame(rows, "id bigint, text string").withColumn("host", F.lit("a"))
    assert frequent_lines(docs, "id", "host", "text", max_share=0.4).count() == 1


def test_repeated_rows_keep_their_verdicts(spark, scratch):
    shared = "subscribe to our letter and read it every single week my friend"
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    rows = [(i, f"{shared}\n{own(i, 12)}") for i in range(20)]
    # a row stored twice, two texts under one id, and two without an id
    rows += [rows[0], (1, shared), (None, shared), (None, own(99, 12))]
    spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("source", F.lit("a")).write.parquet(
        f"{scratch}/documents.parquet"
    )
    found = Counter((r.doc_id, r.n_words, r.kept) for r in queries.document_quality(spark, scratch).collect())
    assert found == Counter((i, len(t.split()), t != shared) for i, t in rows)


def test_toxic_words_are_learned_from_positives_and_unlabelled():
    noise = np.random.default_rng(0)
    plain = lambda: {b"w%d" % i for i in noise.integers(0, 300, 20)}
    positive = [plain() | {b"nasty"} for _ in range(200)]
    unlabelled = [plain() | ({b"nasty"} if i % 10 == 0 else set()) for i in range(1000)]
    model = ToxicityModel.fit(positive, unlabelled, 0.1)
    bad, good = model.score(["w1 w2 Nasty! w3", "w1 w2 w3"])[0]
    assert bad > 0.5 > 0.2 > good


def test_toxicity_of_odd_documents(odd_docs, no_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    scores = score_toxicity(odd_docs, "text", fit_toxicity(odd_docs, labels, "doc_id", "text", "toxic"))
    assert all(0 <= r.score <= 1 for r in scores.collect()) and scores.count() == 12
    assert 0 <= ToxicityModel.fit([], [], 0.0).score([None])[0][0] <= 1
    assert fit_toxicity(no_docs, labels.limit(0), "doc_id", "text", "toxic").weights == {}


def test_held_out_toxicity(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = queries.read_table(spark, tables, "labels")
    rows = queries.document_toxicity(spark, tables).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    caught = [r.predicted for r in rows if r.toxic]
    assert sum(caught) >= 0.8 * len(caught) and sum(r.predicted for r in rows if not r.toxic) <= 0.05 * len(rows)


def test_words_encode_like_whole_texts():
    tokenizer, encoder = Tokenizer.from_str(read_vocabulary()), WordEncoder(read_vocabulary())
    texts = ["a<|endoftext|> b", "it's don't IT'S", "é́ ÀB\tc\x0bd", "ΑΣ ΣΑΣ İ", "VALİ, İ. aİ!b", "\x00a\x01", "12a3.4 $%&x_y", "a.b,c...d.) x?!", "ªb. ﬁ µm ſt."]
    ids, starts = encoder.encode(pa.array([None, *texts, ""]))
    for i, text in enumerate(texts, 1):
        assert ids[starts[i] : starts[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    assert starts[1] == 0 and starts[-1] == starts[-2] == len(ids)
    assert encoder.count(pa.array([None, *texts, ""])).tolist() == np.diff(starts).tolist()


def test_wavelet_matrix():
    ids = np.random.default_rng(0).integers(0, 50, 3000) * 997
    built = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.from_bytes(built.to_bytes(), built.size)
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in range(0, 3000, 71)] == ids[::71].tolist()
    for token in {*ids[:9].tolist(), 1}:
        places = np.flatnonzero(ids == token).tolist()
        assert [matrix.find(token, i) for i in range(len(places) + 1)] == [*places, -1]
        assert matrix.count(token, 500, 2500) == sum(500 <= p < 2500 for p in places)


def test_token_files_round_trip(spark, odd_docs, scratch):
    path, tokenizer = os.path.join(scratch, "ids"), Tokenizer.from_str(read_vocabulary())
    write_token_files(odd_docs, "doc_id", "text", path, shard_tokens=500)
    start = 0
    for r, doc in zip(document_tokens(spark, path, "doc_id").orderBy("doc_id").collect(), odd_docs.orderBy("doc_id").collect(), strict=True):
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_keep_missing_and_repeated_keys(spark, scratch):
    path, keys = os.path.join(scratch, "ids"), [None, None, None, 1, 2, 2, 2, 3]
    docs = spark.createDataFrame([(k, "one two three") for k in keys], "id bigint, text string")
    write_token_files(docs, "id", "text", path, shard_tokens=1)
    rows = document_tokens(spark, path, "id").orderBy("start").collect()
    assert [r.id for r in rows] == keys
    assert [r.start for r in rows] == [i * rows[0].n_tokens for i in range(len(keys))]
