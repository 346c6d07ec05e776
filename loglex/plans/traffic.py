"""Jobs on how a site is used and kept: nightly loads, hosts, sessions' pages, response sizes and broken links.

They read the ``access_lines`` table. A job that reads the log more than once
stores the part it needs first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglex.functions.logfields import link_source
from loglex.operators import clustering, hosts, navigation, reports
from loglex.operators.parse import clean_logs
from loglex.operators.visits import numbered_requests
from loglex.plans.access import access_lines, clean_log
from loglex.sources.partitioned import load_deliveries, loaded_rows
from loglex.workspace import fresh_path


def storing(spark: SparkSession) -> Callable[[str, DataFrame], DataFrame]:
    """A function that writes a named intermediate table to a new path and returns the stored copy."""

    def store(name: str, df: DataFrame) -> DataFrame:
        path = fresh_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    return store


def load_partitioned_log(spark: SparkSession, tables: str) -> DataFrame:
    """Load every log file into a new date-partitioned table; lines stored per file and date, null for quarantine."""
    table = fresh_path(spark, "request-table")
    load_deliveries(access_lines(spark, tables), table)
    return loaded_rows(spark, table).groupBy("log_file", "date").agg(F.count(F.lit(1)).alias("lines"))


def broken_link_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Pages that link to missing endpoints, with the requests that followed each link and the latest of them."""
    lines = access_lines(spark, tables).withColumn("referrer", link_source("value"))
    linked = clean_logs(lines.where(~F.col("referrer").isin("", "-")))
    return (
        reports.not_found_requests(linked)
        .groupBy("endpoint", "referrer")
        .agg(F.count(F.lit(1)).alias("requests"), F.max("time").alias("last_seen"))
    )


def endpoint_size_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median, 95th and 99th percentile of every endpoint's response sizes."""
    return reports.endpoint_size_percentiles(clean_log(spark, tables))


def not_found_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Each host's densest hour of 404 responses."""
    return hosts.densest_hours(storing(spark)("not-found-pages", hosts.not_found_pages(clean_log(spark, tables))))


def active_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Hosts active in the last 1, 7 and 30 days of every date, from one stored sketch per date."""
    return hosts.active_hosts(storing(spark)("daily-hosts", hosts.daily_host_sketches(clean_log(spark, tables))))


def host_behaviour_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Three groups of hosts by request volume, failures, variety and size of what they ask for."""
    behaviour = storing(spark)("host-behaviour", hosts.host_behaviour(clean_log(spark, tables)))
    scaled = clustering.scale_features(clustering.assemble_features(behaviour, hosts.BEHAVIOUR))
    if behaviour.isEmpty():
        return behaviour.withColumn("cluster", F.lit(None).cast("int"))
    # k-means reads its input once per iteration
    scaled.persist(StorageLevel.MEMORY_AND_DISK)
    model = clustering.fit_kmeans(scaled, 3, 123)
    scaled.unpersist()
    return clustering.assign_clusters(model, scaled, "cluster").select("host", *hosts.BEHAVIOUR, "cluster")


def _page_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Stored requests with an endpoint and the piece of a session they belong to."""
    return storing(spark)("session-requests", numbered_requests(clean_log(spark, tables).where("endpoint != ''")))


def pages_visited_together(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of pages that at least one in a hundred sessions open together."""
    return navigation.pages_visited_together(_page_requests(spark, tables), storing(spark))


def page_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's importance by the moves of visitors between pages."""
    requests = _page_requests(spark, tables)
    moves = storing(spark)("page-moves", navigation.page_moves(requests))
    return navigation.page_importance(requests, moves, storing(spark))


def session_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """How many sessions follow the site's commonest path of four pages, and where the others leave it."""
    requests = _page_requests(spark, tables)
    moves = storing(spark)("page-moves", navigation.page_moves(requests))
    return navigation.session_funnel(requests, navigation.common_path(moves), storing(spark))
