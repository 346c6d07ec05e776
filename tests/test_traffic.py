"""Jobs on hosts, sizes and page importance against plain-Python results."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from loglex.operators import clustering, hosts, navigation, visits
from loglex.plans import traffic
from loglex.plans.access import clean_log


@pytest.fixture(scope="module")
def logs(spark, sf0001):
    return clean_log(spark, sf0001).collect()


def test_percentiles_lie_within_the_stated_ranks(spark, sf0001, logs):
    sizes = defaultdict(list)
    for r in logs:
        if r.content_size > 0:
            sizes[r.endpoint].append(r.content_size)
    rows = traffic.endpoint_size_percentiles(spark, sf0001).collect()
    assert {r.endpoint: r.responses for r in rows} == {e: len(s) for e, s in sizes.items()}
    for r in rows:
        own = sizes[r.endpoint]
        assert r.p50 <= r.p95 <= r.p99
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert value in own
            assert sum(s < value for s in own) <= (q + 0.01) * len(own)
            assert sum(s <= value for s in own) >= (q - 0.01) * len(own)


def test_active_hosts_of_any_range(spark, sf0001, logs):
    seen = defaultdict(set)
    for r in logs:
        if r.time and r.host:
            seen[r.time.date()].add(r.host)
    rows = traffic.active_hosts(spark, sf0001).collect()
    assert {r.date for r in rows} == set(seen)
    for r in rows:
        for days, estimate in ((1, r.hosts_1), (7, r.hosts_7), (30, r.hosts_30)):
            exact = len(set().union(*(seen.get(r.date - dt.timedelta(i), ()) for i in range(days))))
            assert abs(estimate - exact) <= 0.15 * exact and (exact >= 7 or estimate == exact)


def test_hosts_belong_to_the_nearest_group(spark, sf0001, logs):
    own = defaultdict(list)
    for r in logs:
        if r.host:
            own[r.host].append(r)
    rows = traffic.host_behaviour_clusters(spark, sf0001).collect()
    assert len(rows) == len(own)
    for r in rows:
        seen = own[r.host]
        want = (
            math.log(len(seen)),
            sum(x.status != 200 for x in seen) / len(seen),
            len({x.endpoint for x in seen}) / len(seen),
            math.log(1 + sum(x.content_size for x in seen) / len(seen)),
        )
        assert tuple(r)[1:5] == pytest.approx(want)
    columns = list(zip(*[tuple(r)[1:5] for r in rows], strict=True))
    spread = [math.sqrt(sum((x - sum(c) / len(c)) ** 2 for x in c) / (len(c) - 1)) for c in columns]
    points = defaultdict(list)
    for r in rows:
        points[r.cluster].append([x / s for x, s in zip(tuple(r)[1:5], spread, strict=True)])
    assert len(points) == 3
    means = {c: [sum(x) / len(p) for x in zip(*p, strict=True)] for c, p in points.items()}
    for c, members in points.items():
        for p in members:
            assert math.dist(p, means[c]) <= 1.001 * min(math.dist(p, m) for m in means.values())


@pytest.mark.parametrize("rows", [1, 5])
def test_rows_all_alike_form_one_cluster(spark, rows):
    feats = spark.createDataFrame([(1.0, 200.0, 5.0)] * rows, "ip_num double, response_code double, content_size double")
    data = clustering.scale_features(clustering.assemble_features(feats))
    summary = clustering.cluster_summary(clustering.assign_clusters(clustering.fit_kmeans(data), data)).collect()
    assert [r["size"] for r in summary] == [rows]


def test_importance_solves_its_equation(spark, sf0001, logs):
    sessions = defaultdict(list)
    for r in logs:
        if r.time and r.host and r.endpoint:
            sessions[r.host].append((r.time, r.log_file, r.line_no, r.endpoint))
    moves = Counter()
    for seen in sessions.values():
        seen.sort()
        for a, b in zip(seen, seen[1:], strict=False):
            if b[0] - a[0] <= dt.timedelta(minutes=30) and a[3] != b[3]:
                moves[a[3], b[3]] += 1
    rows = {r.endpoint: r for r in traffic.page_importance(spark, sf0001).collect()}
    assert set(rows) == {x[3] for seen in sessions.values() for x in seen}
    assert sum(r.importance for r in rows.values()) == pytest.approx(1)
    out, into = Counter(), Counter()
    for (a, b), n in moves.items():
        out[a] += n
        into[b] += n
    assert all(r.moves_in == into[e] for e, r in rows.items())
    rank = dict.fromkeys(rows, 1 / len(rows))
    for _ in range(200):
        stuck = sum(x for e, x in rank.items() if not out[e])
        new = dict.fromkeys(rows, (0.15 + 0.85 * stuck) / len(rows))
        for (a, b), n in moves.items():
            new[b] += 0.85 * rank[a] * n / out[a]
        rank = new
    assert all(r.importance == pytest.approx(rank[e], rel=1e-3) for e, r in rows.items())


# Made-up requests of one host around midnight.
NIGHT = [
    ("a", "2024-01-01 23:10:00", "/1"), ("a", "2024-01-01 23:10:00", "/1"), ("a", "2024-01-01 23:40:00", "/2"),
    ("a", "2024-01-02 00:09:59", "/3"), ("a", "2024-01-02 00:10:00", "/4"), ("b", "2024-01-02 00:10:00", ""),
]


def test_bursts_reach_over_midnight(spark):
    rows = [(h, dt.datetime.fromisoformat(t), e, 404) for h, t, e in NIGHT] + [("c", None, "/", 404), ("", dt.datetime(2024, 1, 1), "/", 404)]
    logs = spark.createDataFrame(rows, "host string, time timestamp_ntz, endpoint string, status int")
    got = {r.host: tuple(r)[1:] for r in hosts.densest_hours(hosts.not_found_pages(logs)).collect()}
    assert got == {"a": (dt.datetime(2024, 1, 1, 23, 10), 4, 3, 5), "b": (dt.datetime(2024, 1, 2, 0, 10), 1, 1, 1)}


def test_moves_reach_over_the_hour(spark):
    rows = [(h, dt.datetime.fromisoformat(t), e, "f", i) for i, (h, t, e) in enumerate(NIGHT)]
    logs = spark.createDataFrame(rows, "host string, time timestamp_ntz, endpoint string, log_file string, line_no int")
    moves = navigation.page_moves(visits.numbered_requests(logs)).collect()
    assert {tuple(r) for r in moves} == {("/1", "/2", 1), ("/2", "/3", 1), ("/3", "/4", 1)}


def follows(pages, steps):
    """How many of ``steps`` occur in ``pages`` in this order."""
    done = 0
    for page in pages:
        done += done < len(steps) and page == steps[done]
    return done


def test_funnel_counts_sessions_that_keep_the_order(spark):
    # made-up visits: one reaches over the hour, one opens the pages in the wrong order, one comes back an hour later
    visits_of = {
        "a": [(10, 50, "/in"), (10, 58, "/x"), (11, 5, "/cart"), (11, 6, "/pay")],
        "b": [(9, 0, "/cart"), (9, 1, "/in"), (9, 2, "/pay")],
        "c": [(9, 0, "/in"), (10, 0, "/cart")],
        "d": [(9, 0, "/x"), (9, 1, "/pay")],
        "e": [(9, 0, "/in"), (9, 0, "/cart"), (9, 0, "/in")],
    }
    rows = [
        (host, dt.datetime(2023, 1, 2, h, m), "f", i, page)
        for host, seen in visits_of.items()
        for i, (h, m, page) in enumerate(seen)
    ]
    frame = spark.createDataFrame(rows, "host string, time timestamp_ntz, log_file string, line_no int, endpoint string")
    store = traffic.storing(spark)
    funnel = lambda steps: [tuple(r) for r in navigation.session_funnel(visits.numbered_requests(frame), steps, store).collect()]
    assert funnel(["/in", "/cart", "/pay"]) == [(1, "/in", 4, 1.0, 2), (2, "/cart", 2, 0.5, 1), (3, "/pay", 1, 0.25, 1)]
    assert funnel(["/in", "/in"]) == [(1, "/in", 4, 1.0, 3), (2, "/in", 1, 0.25, 1)]
    assert funnel(["/none", "/in"]) == [(1, "/none", 0, None, 0), (2, "/in", 0, None, 0)] and funnel([]) == []


def test_funnel_of_the_log(spark, sf0001, logs):
    seen = defaultdict(list)
    for r in logs:
        if r.time and r.host and r.endpoint:
            seen[r.host].append((r.time, r.log_file, r.line_no, r.endpoint))
    sessions = []
    for rows in seen.values():
        last = None
        for row in sorted(rows):
            if last is None or row[0] - last > dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(row[3])
            last = row[0]
    got = traffic.session_funnel(spark, sf0001).orderBy("step").collect()
    steps = [r.endpoint for r in got]
    depth = [follows(pages, steps) for pages in sessions]
    assert len(set(steps)) == len(steps) >= 2
    assert [r.sessions for r in got] == [sum(d >= i for d in depth) for i in range(1, len(steps) + 1)]
    assert sum(r.left for r in got) == got[0].sessions
