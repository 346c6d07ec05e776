"""Sessions, returning hosts and phrases against plain-Python counting."""

from collections import Counter, defaultdict
from datetime import timedelta

from loglex.operators import words as w
from loglex.plans import access, words


def visitors(spark, tables):
    rows = access.clean_log(spark, tables).where("time is not null and host != ''")
    hosts = defaultdict(list)
    for r in rows.collect():
        hosts[r.host].append((r.time, r.log_file, r.line_no, r.endpoint))
    return hosts


def test_sessions(spark, sf0001):
    want = []
    for host, seen in visitors(spark, sf0001).items():
        seen.sort()
        runs = [[seen[0]]]
        for before, row in zip(seen, seen[1:], strict=False):
            if row[0] - before[0] > timedelta(minutes=30):
                runs.append([])
            runs[-1].append(row)
        want += [(host, r[0][0], r[-1][0], len(r), r[0][3], r[-1][3]) for r in runs]
    assert Counter(tuple(r) for r in access.visitor_sessions(spark, sf0001).collect()) == Counter(want)


def test_retention(spark, sf0001):
    active = defaultdict(set)
    for host, seen in visitors(spark, sf0001).items():
        months = {t.year * 12 + t.month for t, *_ in seen}
        for m in months:
            active[min(months), m - min(months)].add(host)
    want = {k: (len(v), len(v) / len(active[k[0], 0])) for k, v in active.items()}
    rows = access.host_retention(spark, sf0001).collect()
    got = {(r.first_month.year * 12 + r.first_month.month, r.months_later): (r.hosts, r.share) for r in rows}
    assert got == want and len(rows) == len(want)


def test_phrases(spark, sf0001):
    stop = {r.word for r in words.stop_list(spark, sf0001, "raw").collect()}
    lines = defaultdict(list)
    for r in w.tokenize(words.corpus(spark, sf0001), "clean").collect():
        lines[r.file_name, r.line_no].append((r.token_no, r.token))
    counts = Counter()
    for tokens in lines.values():
        line = [t for _, t in sorted(tokens)]
        counts.update((a, b) for a, b in zip(line, line[1:], strict=False) if a not in stop and b not in stop)
    want = sorted(((-n, a.encode(), b.encode()) for (a, b), n in counts.items()))[:100]
    got = [(-r["count"], r.first_word.encode(), r.second_word.encode()) for r in words.top_phrases(spark, sf0001).collect()]
    assert got == want
