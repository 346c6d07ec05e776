"""Word-frequency jobs over the ``corpus_lines`` text collection and its ``stop_words`` file.

Two stop-list forms match the two tokenizer profiles: the ``clean`` jobs
strip white space and keep case (an entry must equal a token exactly); the
``raw`` jobs trim control characters and spaces and lower-case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglex.functions.text import strip_punctuation as strip_punct
from loglex.operators import words
from loglex.plans.tables import load, load_for_parsing
from loglex.sources.files import parse_word_counts, read_word_counts, stop_word_table, write_word_counts
from loglex.workspace import fresh_path

MIN_LENGTH = 7


def corpus(spark: SparkSession, tables: str) -> DataFrame:
    return load_for_parsing(spark, tables, "corpus_lines")


def stop_list(spark: SparkSession, tables: str, profile: str) -> DataFrame:
    return stop_word_table(load(spark, tables, "stop_words"), profile)


def tokenize_clean(spark, tables):
    return words.tokenize(corpus(spark, tables), "clean")


def tokenize_raw(spark, tables):
    return words.tokenize(corpus(spark, tables), "raw")


def strip_punctuation(spark, tables):
    return corpus(spark, tables).select("file_name", "line_no", strip_punct("value").alias("value"))


def remove_stop_words(spark, tables):
    return words.remove_stop_words(words.tokenize(corpus(spark, tables), "clean"), stop_list(spark, tables, "clean"))


def long_tokens(spark, tables):
    return words.long_tokens(words.tokenize(corpus(spark, tables), "raw"), MIN_LENGTH)


def stop_word_list(spark, tables):
    return stop_list(spark, tables, "raw")


def parse_stored_counts(spark, tables):
    return parse_word_counts(load(spark, tables, "count_lines"))


def merge_word_counts(spark, tables):
    return words.merge_word_counts(parse_word_counts(load(spark, tables, "count_lines")))


def word_counts_clean(spark, tables):
    return words.word_counts(corpus(spark, tables), stop_list(spark, tables, "clean"), "clean")


def word_counts_raw(spark, tables):
    return words.word_counts(corpus(spark, tables), stop_list(spark, tables, "raw"), "raw")


def approx_distinct_words(spark, tables, rsd: float = 0.05):
    """HyperLogLog++ estimate of the clean vocabulary after stop-word removal."""
    w = words.remove_stop_words(words.words(corpus(spark, tables), "clean"), stop_list(spark, tables, "clean"), "word")
    return w.agg(F.approx_count_distinct("word", rsd).alias("approx_words"))


def top_words(spark, tables):
    return words.top_words(corpus(spark, tables), stop_list(spark, tables, "clean"), 10)


def top_long_words(spark, tables):
    return words.top_long_words(corpus(spark, tables), stop_list(spark, tables, "raw"), 100, MIN_LENGTH)


def top_words_overall(spark, tables):
    return words.top_words_overall(corpus(spark, tables), stop_list(spark, tables, "raw"), 100)


def top_words_per_file(spark, tables):
    return words.top_words_per_group(corpus(spark, tables), stop_list(spark, tables, "raw"), "file_name", 100, MIN_LENGTH)


def top_long_words_alphabetical(spark, tables, n: int = 100):
    return words.top_long_words_alphabetical(corpus(spark, tables), stop_list(spark, tables, "raw"), n, MIN_LENGTH)


def long_word_counts(spark, tables):
    return words.word_counts(corpus(spark, tables), stop_list(spark, tables, "raw"), "raw", min_length=MIN_LENGTH)


def store_word_counts(spark, tables):
    """Write the long-word count table as ``word<TAB>count`` text and return the lines read back."""
    path = fresh_path(spark, "word_counts")
    write_word_counts(long_word_counts(spark, tables), path)
    return spark.read.text(path)


def top_words_from_stored_counts(spark, tables):
    """Two steps: store the whole long-word count table as text, then rank what is read back."""
    path = fresh_path(spark, "word_counts")
    write_word_counts(long_word_counts(spark, tables), path)
    return words.top_words_from_counts(read_word_counts(spark, path), 100)


def ranked_long_words_with_counts(lines: DataFrame, stop: DataFrame, output: str, n: int = 100):
    """Run the long-word ranking, write it to ``output`` as text and count records at both ends.

    Returns ``(input_records, output_records)``: lines read and rows written,
    both measured with ``observe`` during the one job that writes the result.
    Tasks that run again after a lost executor count their lines again.
    """
    seen_in, seen_out = Observation("input_records"), Observation("output_records")
    counted = lines.observe(seen_in, F.count(F.lit(1)).alias("n"))
    top = words.top_long_words(counted, stop, n, MIN_LENGTH).observe(seen_out, F.count(F.lit(1)).alias("n"))
    write_word_counts(top, output)
    return int(seen_in.get["n"]), int(seen_out.get["n"])


def word_job_counts(spark, tables):
    """Record counts of the long-word ranking job as one row ``input_records, output_records``."""
    n_in, n_out = ranked_long_words_with_counts(
        corpus(spark, tables), stop_list(spark, tables, "raw"), fresh_path(spark, "top_long_words")
    )
    return spark.createDataFrame([(n_in, n_out)], "input_records bigint, output_records bigint")


def top_phrases(spark, tables):
    """The hundred most frequent two-word phrases of the text collection."""
    return words.top_phrases(corpus(spark, tables), stop_list(spark, tables, "raw"), 100)


def stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """``table`` written to a fresh path and read back."""
    path = fresh_path(spark, name)
    table.write.parquet(path)
    return spark.read.parquet(path)


def distinctive_words(spark, tables):
    """The ten most distinctive words of every document."""
    docs = load(spark, tables, "documents")
    repeated = stored(spark, words.repeated_keys(docs), "repeated-documents")
    per_document = words.document_word_counts(docs, stop_list(spark, tables, "raw"), repeated)
    counts = stored(spark, per_document, "document-word-counts")
    return words.distinctive_words(counts, stored(spark, words.document_frequencies(counts), "document-frequencies"), 10)


def word_index(spark, tables):
    """Write the search index of the text collection and return it read back."""
    lines, path = corpus(spark, tables), fresh_path(spark, "word-index")
    repeated = stored(spark, words.repeated_keys(lines, [*words.LINE_KEYS]), "repeated-lines")
    index = words.word_index(lines, stop_list(spark, tables, "raw"), repeated)
    # sorting reads its input twice, the first time to find out how to divide the alphabet
    words.write_word_index(stored(spark, index, "word-positions"), path)
    return spark.read.parquet(path)
