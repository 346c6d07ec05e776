"""The operators applied to whole tables of a folder, each as a function of (spark, tables folder)."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglex.llm.batches import with_computed
from loglex.llm.importance import resample
from loglex.llm.language import fit_languages, identify_languages
from loglex.llm.licenses import PHRASES, license_spans, words_of
from loglex.llm.line_quality import judge_lines, text_measures
from loglex.llm.mixing import mix_sources, word_tokens
from loglex.llm.nearest import nearest_vectors
from loglex.llm.numbering import number_within, numbered_rows
from loglex.llm.packing import pack
from loglex.llm.repeats import cut_spans, merge_spans, with_repeats
from loglex.llm.sharding import Shard, assign_shards, even_topology
from loglex.llm.simhash import near_duplicates
from loglex.llm.token_files import document_tokens, write_token_files
from loglex.llm.tokens import read_vocabulary, token_counter
from loglex.llm.toxicity import fit_toxicity, score_toxicity
from loglex.workspace import fresh_path

SHARDS = 8
TOXIC_FROM = 0.3


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def held_out(key: str) -> Column:
    """True for the quarter of the documents that models never learn from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard, its slot there, and its shard once a ninth one joins.

    The ninth shard forms a region of its own, so it takes documents only
    into itself.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    topology = even_topology(SHARDS)
    grown = [*topology, Shard(SHARDS, max(s.region for s in topology) + 1, max(s.rack for s in topology) + 1)]
    placed = assign_shards(assign_shards(docs, "doc_id", topology), "doc_id", grown, "grown_shard")
    return number_within(placed, "shard", F.col("doc_id"), "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents cut to 2,048 tokens and packed into batches of 65,536 with the least padding."""
    vocabulary = spark.sparkContext.broadcast(read_vocabulary())
    docs = read_table(spark, tables, "documents")
    counted = with_computed(docs, "text", "n_tokens bigint", lambda: token_counter(vocabulary.value), ["doc_id"])
    path = fresh_path(spark, "token-counts")
    counted.write.parquet(path)
    return pack(spark.read.parquet(path), "doc_id", "n_tokens")


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Uses of every document in a mix that repeats no source over twice as often as another."""
    docs = read_table(spark, tables, "documents")
    path = fresh_path(spark, "word-counts")
    docs.select("doc_id", "source", word_tokens(F.col("text")).alias("n_tokens")).write.parquet(path)
    return mix_sources(spark.read.parquet(path), "source", "doc_id", F.col("n_tokens"), max_repeats=2.0)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, tables, "documents")
    model = fit_languages(docs.where(~held_out("doc_id")), "text", "lang")
    return identify_languages(docs, "text", model, ["doc_id"]).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text measures of every document and whether it survives the removal of frequent lines."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    document = ["doc_id", "source", "text_hash"]
    measured = text_measures(docs.withColumn("text_hash", F.xxhash64("text")), "text", document).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    )
    judged = judge_lines(docs, "doc_id", "source", "text")
    path = fresh_path(spark, "line-verdicts")
    judged.where("depleted").select(*[F.col(c).alias(f"_{c}") for c in document]).write.parquet(path)
    depleted = spark.read.parquet(path).withColumn("_depleted", F.lit(True))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in document]
    return measured.join(depleted, same, "left").select(
        *[c for c in measured.columns if c not in ("source", "text_hash")],
        (~F.col("base_failed") & F.col("_depleted").isNull()).alias("kept"),
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector, over all others."""
    rows = read_table(spark, tables, "embeddings")
    return nearest_vectors(rows, "vec_id", "embedding", F.col("vec_id") % 100 == 0, k=10, scale=1024)


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token-id files, read them back and describe each document's ids."""
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"), "doc_id", "text", path)
    return document_tokens(spark, path, "doc_id")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables, "documents"), "doc_id", "text").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from labels that are not held out."""
    docs, labels = (read_table(spark, tables, t) for t in ("documents", "labels"))
    learn = ~held_out("doc_id")
    model = fit_toxicity(docs.where(learn), labels.where(learn), "doc_id", "text", "toxic")
    return score_toxicity(docs, "text", model, ["doc_id"]).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document without the 200-byte strings that occur elsewhere too."""

    def digest(rows: pa.Array) -> tuple[list, ...]:
        out = []
        for row in rows.to_pylist():
            data, spans = (row["text"] or "").encode(), merge_spans(row["repeats"])
            removed = sum(stop - start for start, stop in spans)
            out.append((len(data), removed, len(spans), hashlib.sha256(cut_spans(data, spans)).hexdigest()))
        return tuple(zip(*out, strict=True)) if out else ([], [], [], [])

    docs = numbered_rows(read_table(spark, tables, "documents").select("doc_id", "text"), "_row")
    found = with_repeats(docs, "_row", "text").withColumn("_pair", F.struct("text", "repeats"))
    schema = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return with_computed(found, "_pair", schema, lambda: digest, ["doc_id"])


def draw_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark items."""
    docs, benchmark = (read_table(spark, tables, t) for t in ("documents", "benchmark"))
    return resample(docs, benchmark, "doc_id", "text", percent=10, min_words=20, seed=2024)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that every document names or whose notice it holds, and where the first and last name stand."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text").withColumn("_copy", F.xxhash64("text"))
    named = F.col("template").isin(list(PHRASES))
    labels = lambda label: F.array_join(F.sort_array(F.collect_set(label)), ",")
    path = fresh_path(spark, "licenses")
    license_spans(docs, ["doc_id", "_copy"], "text").groupBy("doc_id", "_copy").agg(
        F.count_if(named).alias("n_base"),
        F.min(F.when(named, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(named, F.col("start"))).cast("bigint").alias("last_word"),
        labels(F.when(named, F.col("label"))).alias("base_labels"),
        labels("label").alias("labels"),
        F.max("share").alias("score"),
    ).write.parquet(path)
    found = spark.read.parquet(path).withColumnsRenamed({"doc_id": "_id", "_copy": "_of"})
    counted = docs.select("doc_id", "_copy", F.size(words_of("text")).cast("bigint").alias("n_words"))
    none = {"n_base": F.lit(0).cast("bigint"), "base_labels": F.lit(""), "labels": F.lit(""), "score": F.lit(0.0)}
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("_copy").eqNullSafe(F.col("_of"))
    return counted.join(found, same, "left").select(
        "doc_id",
        "n_words",
        *[
            F.coalesce(c, none[c]).alias(c) if c in none else F.col(c)
            for c in ("n_base", "first_word", "last_word", "base_labels", "labels", "score")
        ],
    )
