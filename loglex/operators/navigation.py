"""How visitors move through a site: pages opened in one visit, pages that others lead to, and where visitors leave.

All reports read the requests of :func:`loglex.operators.visits.numbered_requests`,
stored once. Requests without an endpoint should be left out before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.operators.visits import session_pieces

Store = Callable[[str, DataFrame], DataFrame]


def pages_visited_together(requests: DataFrame, store: Store, min_share: float = 0.01, minutes: int = 30) -> DataFrame:
    """Pairs of endpoints that occur together in at least ``min_share`` of all sessions with two or more endpoints.

    Returns ``first_endpoint``, ``second_endpoint``, ``sessions``, ``share``
    and ``lift``, how many times as often as by chance. A pair can't be more
    frequent than its endpoints, so only endpoints in ``min_share`` of the
    sessions are paired. At most mean session size / ``min_share`` endpoints
    reach that, which also bounds the pairs of a crawler's long session.
    ``store`` writes an intermediate table and returns the stored copy.
    """
    pieces = session_pieces(requests, minutes).select("host", "hour", F.col("piece").alias("run"), "session")
    opened = store(
        "opened-pages",
        requests.select("host", "hour", "run", "endpoint")
        .distinct()
        .join(pieces, ["host", "hour", "run"])
        .select("host", "session", "endpoint")
        .distinct(),
    )
    several = opened.groupBy("host", "session").count().where("count > 1").select("host", "session")
    wide = store("wide-sessions", opened.join(several, ["host", "session"]))
    n = wide.select("host", "session").distinct().count()
    often = lambda df: df.withColumn("share", F.col("sessions") / F.lit(max(n, 1))).where(F.col("share") >= min_share)
    frequent = store("frequent-pages", often(wide.groupBy("endpoint").agg(F.count(F.lit(1)).alias("sessions"))))
    baskets = (
        wide.join(frequent.select("endpoint"), "endpoint")
        .groupBy("host", "session")
        .agg(F.sort_array(F.collect_list("endpoint")).alias("pages"))
        .select("pages", F.posexplode("pages").alias("at", "first_endpoint"))
        .select("first_endpoint", F.explode(F.expr("slice(pages, at + 2, size(pages))")).alias("second_endpoint"))
    )
    pairs = often(baskets.groupBy("first_endpoint", "second_endpoint").agg(F.count(F.lit(1)).alias("sessions")))
    alone = lambda side: frequent.select(F.col("endpoint").alias(f"{side}_endpoint"), F.col("share").alias(f"_{side}"))
    return (
        pairs.join(alone("first"), "first_endpoint")
        .join(alone("second"), "second_endpoint")
        .select(
            "first_endpoint",
            "second_endpoint",
            "sessions",
            "share",
            (F.col("share") / (F.col("_first") * F.col("_second"))).alias("lift"),
        )
    )


def page_moves(requests: DataFrame, minutes: int = 30) -> DataFrame:
    """How often visitors went from one endpoint straight to another: ``source``, ``target``, ``moves``."""
    within = requests.select(F.col("previous").alias("source"), F.col("endpoint").alias("target"))
    across = session_pieces(requests, minutes).select(F.col("previous").alias("source"), F.col("entry").alias("target"))
    # a null source, where a session starts, fails the comparison too
    return within.union(across).where("source != target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("moves"))


def page_importance(
    pages: DataFrame, moves: DataFrame, store: Store, damping: float = 0.85, tolerance: float = 1e-5, most_rounds: int = 200
) -> DataFrame:
    """Rank ``pages`` (``endpoint``) by the moves between them: ``endpoint``, ``moves_in``, ``importance``.

    A page passes ``damping`` of its importance on to the pages that visitors
    move to, in proportion to the moves; the rest, and all of a page that
    nobody leaves, goes to every page alike. Rounds repeat until no page
    changes by over ``tolerance`` of its importance. Each round is stored, so a
    lost executor costs one round at most; only two sums reach the driver.
    """
    out = moves.groupBy("source").agg(F.sum("moves").alias("_out"))
    links = store("page-links", moves.join(out, "source").select("source", "target", (F.col("moves") / F.col("_out")).alias("part")))
    into = moves.groupBy(F.col("target").alias("endpoint")).agg(F.sum("moves").alias("moves_in"))
    leaves = out.select(F.col("source").alias("endpoint"), F.lit(True).alias("left"))
    facts = store(
        "pages",
        pages.select("endpoint")
        .distinct()
        .join(into, "endpoint", "left")
        .join(leaves, "endpoint", "left")
        .select("endpoint", F.coalesce("moves_in", F.lit(0).cast("bigint")).alias("moves_in"), F.col("left").isNull().alias("stuck")),
    )
    n = max(facts.count(), 1)
    ranks = facts.withColumn("importance", F.lit(1.0 / n))
    lost = facts.where("stuck").count() / n
    for _ in range(most_rounds):
        received = (
            links.join(ranks.select(F.col("endpoint").alias("source"), "importance"), "source")
            .groupBy(F.col("target").alias("endpoint"))
            .agg(F.sum(F.col("importance") * F.col("part")).alias("_received"))
        )
        base = (1 - damping) / n + damping * lost / n
        ranks = store(
            "page-ranks",
            ranks.withColumnRenamed("importance", "_before")
            .join(received, "endpoint", "left")
            .withColumn("importance", F.lit(base) + F.lit(damping) * F.coalesce("_received", F.lit(0.0)))
            .withColumn("_change", F.abs(F.col("importance") / F.col("_before") - 1))
            .drop("_received", "_before"),
        )
        facts_now = ranks.agg(F.sum(F.when(F.col("stuck"), F.col("importance"))).alias("lost"), F.max("_change").alias("change")).first()
        lost = facts_now["lost"] or 0.0
        ranks = ranks.drop("_change")
        if (facts_now["change"] or 0.0) <= tolerance:
            break
    return ranks.select("endpoint", "moves_in", "importance")


def common_path(moves: DataFrame, length: int = 4) -> list[str]:
    """The path that starts with the commonest move and goes on by the commonest move to a page not yet on it."""
    order = [F.desc("moves"), "source", "target"]
    first = moves.orderBy(*order).first()
    path = [first["source"], first["target"]] if first else []
    while path and len(path) < length:
        onward = moves.where((F.col("source") == path[-1]) & ~F.col("target").isin(path)).orderBy(*order).first()
        if onward is None:
            break
        path.append(onward["target"])
    return path[:length]


def session_funnel(requests: DataFrame, steps: Sequence[str], store: Store, minutes: int = 30) -> DataFrame:
    """How many sessions open the pages ``steps`` one after the other, other pages in between allowed.

    Returns one row per step: ``step`` from 1, ``endpoint``, ``sessions`` that
    came so far, ``share`` of those that opened the first page and ``left``,
    the sessions that went no further. Shares are null if none opened it.
    Per session only the earliest place of each step is kept, so a crawler's
    long session is reduced inside each task; one number per step reaches the
    driver.
    """
    schema = "step int, endpoint string, sessions bigint, share double, left bigint"
    spark = requests.sparkSession
    if not steps:
        return spark.createDataFrame([], schema)
    pieces = session_pieces(requests, minutes).select("host", "hour", F.col("piece").alias("run"), "session")
    on_path = store(
        "path-requests",
        requests.where(F.col("endpoint").isin(list(steps)))
        .join(pieces, ["host", "hour", "run"])
        .select("host", "session", "endpoint", "place"),
    )
    counts, reached = [], None
    for endpoint in steps:
        opened = on_path.where(F.col("endpoint") == endpoint)
        if reached is not None:
            opened = opened.join(reached, ["host", "session"]).where("place > reached")
        reached = store("path-reached", opened.groupBy("host", "session").agg(F.min("place").alias("reached")))
        counts.append(reached.count())
    rows = [
        (i, endpoint, n, n / counts[0] if counts[0] else None, n - after)
        for i, (endpoint, n, after) in enumerate(zip(steps, counts, [*counts[1:], 0], strict=True), 1)
    ]
    return spark.createDataFrame(rows, schema)
