"""From raw documents to training batches in five stages.

Each stage takes ``(spark, docs, tables)``, works on all that the stage before
it kept, and returns documents with the columns they came with; the last one
returns the packed pieces. ``run`` applies them in order and writes every
result to the work folder, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglex.llm.batches import with_computed
from loglex.llm.language import UNDETERMINED, fit_languages, identify_languages
from loglex.llm.mixing import mix_sources, word_tokens
from loglex.llm.numbering import numbered_rows
from loglex.llm.packing import pack
from loglex.llm.repeats import remove_repeats
from loglex.llm.simhash import near_duplicates
from loglex.llm.tokens import read_vocabulary, token_counter
from loglex.workspace import fresh_path, temporary_tables

TEXTS_AT_ONCE = 2_000
REMEMBERED_WORDS = 400_000


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with ``in_`` before every name, so that no column an operator adds replaces one of them."""
    return docs.toDF(*[f"in_{c}" for c in docs.columns])


def taken_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return rows.select(*[F.col(f"`in_{c}`").alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Set ``lang`` to the language that each text is in, which source mixing goes by.

    Labels teach the languages, but the text decides: a label can be missing or
    wrong. ``lang`` stays missing if there is no label to learn from. Documents
    without any language are dropped: null texts and texts without a letter.
    """
    rows = set_aside(docs.where(F.col("text").rlike(r"\p{L}")))
    found = identify_languages(rows, "in_text", fit_languages(rows, "in_text", "in_lang"))
    predicted = F.nullif(F.col("lang_pred"), F.lit(UNDETERMINED))
    return taken_back(found.withColumn("in_lang", F.coalesce(predicted, "in_lang")), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of every near-duplicate group: that with the smallest id, or any if none has an id."""
    rows = numbered_rows(set_aside(docs), "_row")
    groups = near_duplicates(rows, "_row", "in_text").select("_row", "component_id")
    order = F.struct(F.col("in_doc_id").isNull(), "in_doc_id", "_row")
    known = rows.select("_row", "in_doc_id").join(groups, "_row")
    first = known.groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return taken_back(rows.join(first, "_row", "left_semi"), docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 200 bytes or more that several documents share; drop documents left without a word."""
    left = remove_repeats(numbered_rows(set_aside(docs), "_row"), "_row", "in_text")
    left = left.where(word_tokens(F.col("in_text")) > 0)
    return taken_back(left.withColumn("in_n_chars", F.char_length("in_text").cast("bigint")), docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat documents of small sources and languages; none is dropped.

    What a source holds in one language is mixed as a source of its own, none over twice as often as another.
    """
    rows = set_aside(docs).withColumn("_part", F.struct("in_source", "in_lang"))
    mixed = mix_sources(rows, "_part", "in_doc_id", word_tokens(F.col("in_text")), max_repeats=2.0)
    return taken_back(mixed, docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack all documents into batches of 65,536 tokens with the least padding, uses of one document apart."""
    vocabulary = spark.sparkContext.broadcast(read_vocabulary())
    hashed = docs.withColumn("_copy", F.xxhash64("text"))
    counted = with_computed(
        hashed, "text", "n_tokens bigint", lambda: token_counter(vocabulary.value, REMEMBERED_WORDS), ["doc_id", "_copy"]
    )
    path = fresh_path(spark, "token-counts")
    counted.write.parquet(path)
    # the text hash deals documents without an id to many tasks
    uses = Window.partitionBy("doc_id", "_copy").orderBy("n_tokens")
    again = spark.read.parquet(path).withColumn("_use", F.struct("_copy", F.row_number().over(uses)))
    return pack(again, "doc_id", "n_tokens", use="_use")


def frugal(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage in a session set up for whole texts.

    Python gets ``TEXTS_AT_ONCE`` rows at a time, since Spark's usual 10,000
    whole texts fill much of an executor. Shuffle files go as soon as a query
    ends: what later steps need is stored as a table.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
        spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
        return stage(spark, docs, tables)

    return run_stage


STAGES = [
    ("language identification", frugal(known_language)),
    ("near-duplicate removal", frugal(one_of_each_group)),
    ("repeated passage removal", frugal(without_repeats)),
    ("source mixing", frugal(mixed_sources)),
    ("packing", frugal(packed)),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents`` in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
