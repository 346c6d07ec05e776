"""Late-line profile: the two-level running maximum against a brute-force scan of each file."""

import random
from datetime import datetime, timedelta

import pytest

from loglex.operators.arrival import late_line_profile

START = datetime(2024, 3, 1, 12, 0, 0)


def brute_force(rows):
    """Walk each file in (line_no, time) order, keeping the latest time seen so far."""
    by_file = {}
    for f, n, t in rows:
        if f is None or n is None or t is None:
            continue
        by_file.setdefault(f, []).append((n, t))
    out = {}
    for f, lines in by_file.items():
        lines.sort()
        latest, lags = None, []
        for _, t in lines:
            if latest is not None and t < latest:
                lags.append(int((latest - t).total_seconds()))
            latest = t if latest is None else max(latest, t)
        out[f] = (
            len(lines),
            len(lags),
            len(lags) / len(lines),
            max(lags) if lags else None,
            sum(lags) / len(lags) if lags else None,
        )
    return out


def made_up_rows():
    """Made-up lines: one hot file with most rows, small files, nulls and repeated line numbers."""
    rng = random.Random(7)
    rows = []
    for n in range(400):
        # Mostly increasing times with occasional jumps back.
        step = n * 5 - (rng.randint(0, 120) if rng.random() < 0.2 else 0)
        rows.append(("hot.log", n, START + timedelta(seconds=step)))
    for n in range(9):
        rows.append(("small.log", n, START + timedelta(seconds=(9 - n) * 10)))
    rows.append(("ordered.log", 0, START))
    rows.append(("ordered.log", 1, START + timedelta(seconds=1)))
    # Same line number twice, and a repeated row.
    rows.append(("ordered.log", 2, START + timedelta(seconds=3)))
    rows.append(("ordered.log", 2, START + timedelta(seconds=2)))
    rows.append(("ordered.log", 2, START + timedelta(seconds=2)))
    # Rows without a file, line number or time have no place in a time order.
    rows.append((None, 3, START))
    rows.append(("small.log", None, START))
    rows.append(("small.log", 20, None))
    return rows


@pytest.mark.parametrize("block_lines", [1, 3, 64, 1 << 16])
def test_profile_matches_brute_force(spark, block_lines):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "log_file string, line_no long, time timestamp")
    got = late_line_profile(df, block_lines=block_lines).collect()
    assert [r.log_file for r in got] == sorted(r.log_file for r in got)
    expected = brute_force(rows)
    assert {r.log_file for r in got} == set(expected)
    for r in got:
        timed, late, share, max_lag, mean_lag = expected[r.log_file]
        assert (r.timed_lines, r.late_lines, r.max_lag_seconds) == (timed, late, max_lag)
        assert r.late_share == pytest.approx(share)
        if mean_lag is None:
            assert r.mean_lag_seconds is None
        else:
            assert r.mean_lag_seconds == pytest.approx(mean_lag)


def test_ordered_file_has_no_late_lines(spark):
    rows = [("a.log", n, START + timedelta(minutes=n)) for n in range(50)]
    df = spark.createDataFrame(rows, "log_file string, line_no long, time timestamp")
    (r,) = late_line_profile(df, block_lines=8).collect()
    assert (r.timed_lines, r.late_lines, r.late_share, r.max_lag_seconds, r.mean_lag_seconds) == (50, 0, 0.0, None, None)
