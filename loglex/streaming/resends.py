"""Leaving out messages that a producer sent again because it missed the acknowledgement."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from loglex.functions.logfields import STRICT_GROUPS
from loglex.operators.parse import parse_strict
from loglex.streaming.ingest import decode_messages

REACH = 1_000
SHARES = 16


def without_resends(messages: DataFrame, reach: int = REACH, shares: int = SHARES) -> DataFrame:
    """Log lines of a message stream as ``partition, offset`` and strict fields, each request once.

    A line is a resend if its partition holds an equal one at an offset lower
    by 1 to ``reach``, be that a resend or not. Lines that don't match the
    strict grammar carry no time to tell them apart and all stay.

    What the stream remembers are the digests of the last ``reach`` offsets,
    however long it runs. Each partition is dealt to ``shares`` groups by the
    payload, which spreads a busy one. Batches must follow each other by
    offset, as those of a topic do; inside a batch any order will do.
    """
    lines = parse_strict(decode_messages(messages).withColumn("digest", F.sha2("line", 256)), "line")
    parsed = F.col("response_code") != ""
    keyed = lines.withColumn("digest", F.when(parsed, F.col("digest"))).withColumn(
        "share", F.when(parsed, F.crc32("digest")).otherwise(F.col("offset")) % shares
    )
    columns = ["partition", "offset", *STRICT_GROUPS]

    def first_sent(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = dict(zip(*state.get, strict=True)) if state.exists else {}
        rows = pd.concat(list(parts)).sort_values("offset")
        new = []
        for digest, offset in zip(rows["digest"], rows["offset"].tolist(), strict=True):
            new.append(digest is None or offset - last.get(digest, offset - reach - 1) > reach)
            if digest is not None:
                last[digest] = offset
        recent = {d: o for d, o in last.items() if o >= int(rows["offset"].iloc[-1]) - reach}
        state.update((list(recent), list(recent.values())))
        yield rows.loc[new, columns]

    return keyed.groupBy("partition", "share").applyInPandasWithState(
        first_sent, lines.select(*columns).schema, "digests array<string>, offsets array<bigint>", "append", "NoTimeout"
    )
