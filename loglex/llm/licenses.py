"""Licence phrases and notices in texts, found by votes on diagonals.

A place where a text holds a template's words shows as matches whose position
in the text minus that in the template is one number: a diagonal. A word added
or lost moves the rest of the notice to a diagonal nearby.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Phrases that tell more about it.
VERSIONS = {
    "apache license version 2 0": "apache-2.0",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by sa": "cc-by-sa",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
}
#: Opening sentences of common licence notices, which often stand without the licence's name.
NOTICES = {
    "apache-2.0": (
        "you may not use this file except in compliance with the license you may obtain a copy of the license at"
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met"
    ),
    "gpl": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation"
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction"
    ),
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
GRAM = 4
DRIFT = 3
SHARE = 0.8


def words_of(text: str) -> Column:
    """Words of a text: runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case."""
    # the Kelvin sign is the one character outside ASCII whose lower case is an ASCII letter
    lower = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(lower, NOT_WORD), "")


def _templates(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """One row per place in a template: the hash of two words there and, for notices, of the two after them."""
    rows = []
    for wide, texts in ((False, phrases.items()), (True, [(t, label) for label, t in notices.items()])):
        for text, label in texts:
            words = text.split()
            last = len(words) - (GRAM if wide else 2)
            rows += [
                (text, label, wide, last + 1, i, words[i : i + 2], words[i + 2 : i + GRAM] if wide else None)
                for i in range(last + 1)
            ]
    schema = "template string, label string, notice boolean, grams int, at int, head array<string>, tail array<string>"
    pair = lambda c: F.xxhash64(F.get(c, F.lit(0)), F.get(c, F.lit(1)))
    return spark.createDataFrame(rows, schema).select(
        "template", "label", "notice", "grams", "at", pair("head").alias("t_head"), F.when(F.col("notice"), pair("tail")).alias("t_tail")
    )


def license_spans(
    df: DataFrame,
    keys: Sequence[str],
    text: str,
    phrases: Mapping[str, str] = PHRASES | VERSIONS,
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """Places where a text holds a licence phrase, or most of a licence notice.

    Returns ``keys``, ``template``, ``label``, ``notice``, ``start`` and
    ``stop`` (words from 0, ``stop`` excluded) and ``share``, the part of the template found.
    All rolling hashes of the texts' words (pairs for phrases, runs of four for
    notices) are joined to the places of the templates, a fixed list of a few
    hundred rows that is broadcast. Matches are counted by diagonal before
    they are shuffled, in one pass over the texts for phrases and notices. Phrases
    need every word on one diagonal. Diagonals of a notice at most ``DRIFT`` words
    apart are merged, and ``SHARE`` of the notice must be found in a span of little
    more than its length.

    ``keys`` should tell different texts apart; rows that agree in them and
    in their text count once. Null and empty texts hold nothing.
    """
    spark = df.sparkSession
    at = lambda i: F.get("_words", F.col("_pos") + i)
    grams = df.select(*keys, words_of(text).alias("_words")).select(
        *keys, "_words", F.posexplode("_words").alias("_pos", "_word")
    )
    tail = F.col("t_tail").isNull() | (F.col("t_tail") == F.xxhash64(at(2), at(3)))
    votes = (
        grams.join(F.broadcast(_templates(spark, phrases, notices)), (F.xxhash64("_word", at(1)) == F.col("t_head")) & tail)
        .groupBy(*keys, "template", "label", "notice", "grams", (F.col("_pos") - F.col("at")).alias("diagonal"))
        .agg(F.count_distinct("at").alias("votes"), F.min("_pos").alias("first"), F.max("_pos").alias("last"))
    )
    whole = votes.where(F.col("notice") | (F.col("votes") == F.col("grams")))
    near = Window.partitionBy(*keys, "template").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > DRIFT, F.lit(True))
    last_words = F.when(F.col("notice"), GRAM).otherwise(2)
    return (
        whole.withColumn("_new", (~F.col("notice") | far).cast("int"))
        .withColumn("_group", F.sum("_new").over(near))
        .groupBy(*keys, "template", "label", "notice", "grams", "_group")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("start"), (F.max("last") + last_words).alias("stop"))
        .withColumn("share", F.least(F.col("votes") / F.col("grams"), F.lit(1.0)))
        .where((F.col("share") >= SHARE) & (F.col("stop") - F.col("start") <= (F.col("grams") + GRAM) / SHARE))
        .select(*keys, "template", "label", "notice", "start", "stop", "share")
    )
