"""Licence phrases and notices against a plain scan."""

import re
from collections import defaultdict

from loglex.llm import queries
from loglex.llm.licenses import NOTICES, PHRASES, VERSIONS, license_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def phrase_places(text, phrases):
    found = words(text)
    for phrase, label in phrases.items():
        own = phrase.split()
        yield from ((label, i) for i in range(len(found)) if found[i : i + len(own)] == own)


def test_named_licences_equal_a_scan(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    got = {r.doc_id: r for r in queries.document_licenses(spark, sf001).collect()}
    assert len(got) == len(docs) and sum(r.n_base for r in got.values()) > 0
    for doc in docs:
        places, row = list(phrase_places(doc.text, PHRASES)), got[doc.doc_id]
        starts = [i for _, i in places]
        assert (row.n_words, row.n_base) == (len(words(doc.text)), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for label, _ in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def spans(spark, texts):
    out = defaultdict(set)
    for r in license_spans(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), ["id"], "text").collect():
        out[r.id].add((r.label, r.notice, r.start, r.stop))
    return out


def test_notices_survive_small_edits_but_not_large_ones(spark):
    mit = NOTICES["mit"].split()
    added = " ".join([*mit[:12], "hereby", *mit[12:]])
    half = " ".join(mit[: len(mit) // 2])
    found = spans(spark, ["a b " + NOTICES["mit"].upper(), added, half, "of the software " * 300, None, "", "license"])
    assert found == {0: {("mit", True, 2, 2 + len(mit))}, 1: {("mit", True, 0, len(mit) + 1)}}


def test_phrases_need_all_words_side_by_side(spark):
    texts = [
        "CC-BY-NC 4.0, cc by; cc / by",
        "mit the license, mIt_License",
        "MIT LICENSE K",
        "tooK mit license",
        "gnu general public license version 3 " * 2,
        "mit license " * 3,
    ]
    found = spans(spark, texts)
    for i, text in enumerate(texts):
        assert {(label, at) for label, _, at, _ in found[i]} == set(phrase_places(text, PHRASES | VERSIONS)), text


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "Apache License", "x"), (1, "Apache License", "x"), (None, "cc by", None)]
    table = spark.createDataFrame(rows, "template int, text string, label string")
    found = license_spans(table.withColumnRenamed("template", "id"), ["id"], "text").collect()
    assert sorted((r.id or 0, r.label, r.start) for r in found) == [(0, "cc-by", 0), (1, "apache", 0)]


def test_texts_are_split_once_for_phrases_and_notices(spark):
    table = spark.createDataFrame([(1, "cc by " + NOTICES["mpl-2.0"])], "id int, text string")
    found = license_spans(table, ["id"], "text")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Generate posexplode") == 1
    assert {(r.label, r.start, r.share) for r in found.collect()} == {("cc-by", 0, 1.0), ("mpl-2.0", 2, 1.0)}


def test_odd_rows_keep_their_words_and_licences(spark, scratch):
    # made-up rows: ids repeat or are missing, texts are missing, blank or full of unusual letters
    texts = [None, "", " -- ", "\tMIT License\n", "İK ſ MIT_LICENSE", "a\x7fb\x00c é-É 漢字 1٣ ", "cc by, CC-BY"]
    rows = [(i % 3 or None, text) for i, text in enumerate(texts)] + [(1, texts[3]), (1, texts[3])]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    got = queries.document_licenses(spark, scratch).select("doc_id", "n_words", "n_base").collect()
    want = [(key, len(words(text)), len(list(phrase_places(text, PHRASES)))) for key, text in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
