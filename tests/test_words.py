"""Word counting against plain-Python counting on made-up lines with awkward separators."""

import math
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglex.operators import words as wd
from loglex.plans import words as jobs
from loglex.sources import files

# Made-up text lines; they mix case, glued punctuation and unusual white space.
LINES = [
    "The cat's hat -- the CAT, the hat.",
    "",
    "   ",
    "tab\tseparated\t\twords and  double  spaces",
    "no break thin　ideographic​zero-width",
    "Ελληνικά ΚΕΙΜΕΝΟ κείμενο ελληνικά",
    "emoji 😀 and 𝔘𝔫𝔦𝔠𝔬𝔡𝔢 letters",
    "don't stop; don't STOP... \"quoted\" words",
    "mail@example.com https://www.example.com/path?q=1",
    "numbers 123 4,567 and 8.9",
    " leading and trailing \r",
    "averylongword averylongword averylongword, averylongword",
]
STOP = ["the", "and", "don't", "dont"]

ASCII_SPACE = re.compile(r"[ \t\n\x0b\f\r]+")
PUNCT = str.maketrans("", "", string.punctuation)


def clean_tokens(line):
    return line.lower().translate(PUNCT).split()


def raw_tokens(line):
    return [t for t in ASCII_SPACE.split(line.lower()) if t]


def brute_counts(tokenizer, stop, min_length=1):
    return Counter(
        t for line in LINES for t in tokenizer(line) if t not in stop and len(t) >= min_length
    )


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f1" if i % 2 else "f2", i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


@pytest.fixture(scope="module")
def stop(spark):
    return spark.createDataFrame([(w,) for w in STOP], "word string")


def as_counter(df):
    return Counter({r["word"]: r["count"] for r in df.collect()})


def test_clean_counts_match_python(lines, stop):
    assert as_counter(wd.word_counts(lines, stop, "clean")) == brute_counts(clean_tokens, set(STOP))


def test_raw_counts_match_python(lines, stop):
    assert as_counter(wd.word_counts(lines, stop, "raw")) == brute_counts(raw_tokens, set(STOP))


def test_raw_long_words_count_code_points(lines, stop):
    got = as_counter(wd.word_counts(lines, stop, "raw", min_length=7))
    assert got == brute_counts(raw_tokens, set(STOP), min_length=7)
    assert got["averylongword"] == 3 and got["averylongword,"] == 1


def test_tokenize_positions(lines):
    toks = wd.tokenize(lines.where("line_no = 1"), "clean").orderBy("token_no").collect()
    assert [t["token"] for t in toks] == clean_tokens(LINES[0])
    assert [t["token_no"] for t in toks] == list(range(1, len(toks) + 1))


def test_top_words_tie_order(spark, stop):
    # Made-up lines: 'b' and 'a' tie on count, 'c' is most frequent.
    tie_lines = spark.createDataFrame([("a b c c",), ("b a c",)], "value string")
    top = wd.top_words(tie_lines, stop, 3).collect()
    assert [(r["word"], r["count"]) for r in top] == [("c", 3), ("a", 2), ("b", 2)]
    later_first = wd.top_long_words(tie_lines, stop, 3, min_length=1).collect()
    assert [r["word"] for r in later_first] == ["c", "b", "a"]
    earlier_first = wd.top_long_words_alphabetical(tie_lines, stop, 3, min_length=1).collect()
    assert [r["word"] for r in earlier_first] == ["c", "a", "b"]


def test_merge_of_shards_equals_whole(lines, stop):
    whole = wd.word_counts(lines, stop, "raw")
    shards = [wd.word_counts(lines.where(f"file_name = '{f}'"), stop, "raw") for f in ("f1", "f2")]
    assert as_counter(wd.merge_word_counts(*shards)) == as_counter(whole)


def test_stored_counts_round_trip(spark, lines, stop, scratch):
    counts = wd.word_counts(lines, stop, "raw")
    path = f"{scratch}/counts"
    files.write_word_counts(counts, path)
    back = files.read_word_counts(spark, path)
    assert as_counter(back) == as_counter(counts)
    ranked = wd.top_words_from_counts(back, 5).collect()
    direct = wd.top_long_words(lines, stop, 5, min_length=1).collect()
    assert ranked == direct


def test_top_words_per_group_is_per_file(lines, stop):
    got = wd.top_words_per_group(lines, stop, "file_name", n=2, min_length=1).collect()
    for f in ("f1", "f2"):
        file_lines = [v for i, v in enumerate(LINES) if ("f1" if i % 2 else "f2") == f]
        c = Counter(t for line in file_lines for t in raw_tokens(line) if t not in STOP)
        want = sorted(c.items(), key=lambda kv: (-kv[1], [-ord(ch) for ch in kv[0]]))[:2]
        assert sorted((r["word"], r["count"]) for r in got if r["file_name"] == f) == sorted(want)


def test_stop_word_normalising(spark):
    # Made-up stop-word file lines with padding, case and blanks.
    raw = spark.createDataFrame([(" The\r",), ("the",), ("",), ("  ",), ("DON'T ",)], "value string")
    assert sorted(r["word"] for r in files.stop_word_table(raw, "raw").collect()) == ["don't", "the"]


def test_parse_stored_counts_odd_lines(spark):
    # Made-up stored count lines, including the damaged forms.
    rows = ["w\t3", "notab", "w\t", "w\tx", "w\t-2", "w\t1\textra", "w\t99999999999", ""]
    df = files.parse_word_counts(spark.createDataFrame([(r,) for r in rows], "value string"))
    got = [(r["word"], r["count"]) for r in df.collect()]
    assert got == [("w", 3), ("notab", None), ("w", None), ("w", None), ("w", -2), ("w", 1), ("w", 99999999999)]


@pytest.mark.parametrize("common", [wd.COMMON_WORD, 3])
def test_distinctive_words_keep_rows_with_common_words_in_place(spark, scratch, monkeypatch, common):
    monkeypatch.setattr(wd, "COMMON_WORD", common)
    # Ids repeat or are missing: their rows count as one document.
    rows = [(i % 9 if i % 4 else None, f"{a} {b} {a}") for i, (a, b) in enumerate(zip(LINES, LINES[3:] + LINES[:3]))]
    rows += [(20 + i, line) for i, line in enumerate(LINES)] + [(50, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(w,) for w in STOP], "value string").write.parquet(f"{scratch}/stop_words.parquet")
    counts = {}
    for key, text in rows:
        for token in clean_tokens(text or ""):
            if token not in STOP:
                counts.setdefault(key, Counter())[token] += 1
    held = Counter(w for c in counts.values() for w in c)
    want = Counter()
    for key, c in counts.items():
        best = sorted((-n * math.log(len(counts) / held[w]), w, n) for w, n in c.items())[:10]
        want.update((key, w, n, held[w]) for _, w, n in best)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = jobs.distinctive_words(spark, scratch)
        assert Counter(tuple(r)[:4] for r in got.collect()) == want
        assert "BroadcastHashJoin" in got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_rows_that_can_be_among_the_best_are_ranked(spark):
    # Scores repeat, one document has fewer words than wanted, and one has no id.
    rows = [(doc, f"w{i}", float(i // 2)) for doc, size in ((1, 40), (2, 3), (None, 9)) for i in range(size)]
    scored = spark.createDataFrame(rows, "doc_id bigint, word string, score double").coalesce(1)
    want = {(doc, word, score) for doc, word, score in rows if score >= {1: 18, 2: 0, None: 3}[doc]}
    assert {tuple(r) for r in wd.drop_outranked(scored, 3, "doc_id").collect()} == want
    assert wd.drop_outranked(scored.where("score < 0"), 3, "doc_id").collect() == []


def test_word_index_gathers_words_without_moving_lines(spark, scratch):
    # File names and line numbers are shared or missing: such rows count as one line.
    rows = [("f", i, line) for i, line in enumerate(LINES)] + [("f", 2, LINES[0]), ("f", 50, None), ("f", 51, "a b " * 300)]
    rows += [(None, 1, LINES[0]), (None, 1, LINES[0]), (None, 2, LINES[7]), ("g", None, LINES[5]), ("g", None, LINES[11])]
    spark.createDataFrame(rows, "file_name string, line_no bigint, value string").write.parquet(f"{scratch}/corpus_lines.parquet")
    spark.createDataFrame([(w,) for w in STOP], "value string").coalesce(1).write.parquet(f"{scratch}/stop_words.parquet")
    want = {}
    for file_name, line_no, line in rows:
        for token_no, token in enumerate(clean_tokens(line or ""), 1):
            if token not in STOP:
                want.setdefault((token, file_name, line_no), []).append(token_no)
    got = jobs.word_index(spark, scratch).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:3]: r.positions for r in got} == {k: sorted(v) for k, v in want.items()}

    lines, keys = jobs.corpus(spark, scratch), [*wd.LINE_KEYS]
    repeated = jobs.stored(spark, wd.repeated_keys(lines, keys), "repeated-lines")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        index = wd.word_index(lines.where("line_no > 2"), jobs.stop_list(spark, scratch, "raw"), repeated)
        places = index.groupBy("file_name", "line_no", F.spark_partition_id().alias("place")).count()
        assert places.count() == places.select(keys).distinct().count() > 5
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
