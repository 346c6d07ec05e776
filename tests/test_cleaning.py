"""The one-pass cleaning job equals the lazy clean log, the quarantine query and the null profile."""

import os
from collections import Counter

import pytest

from loglex.operators import parse, quality
from loglex.plans.access import prepare_clean_log


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_pass_cleaning_matches_separate_steps(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    lines = spark.read.parquet(os.path.join(tables, "access_lines.parquet"))
    run = prepare_clean_log(lines, os.path.join(scratch, "clean"))
    lazy_clean = parse.clean_logs(lines)
    assert run.clean.columns == lazy_clean.columns
    assert bag(run.clean) == bag(lazy_clean)
    quarantine = quality.rejected_lines(lines)
    assert run.rejected.columns == quarantine.columns
    assert bag(run.rejected) == bag(quarantine)
    assert bag(run.null_profile) == bag(quality.cleaning_null_profile(lines))


def test_cleaning_never_replaces_a_table(spark, scratch):
    from pyspark.errors import AnalysisException

    # Made-up raw lines: one clean, one without status, one null.
    lines = spark.createDataFrame(
        [("f", 1, '1.2.3.4 - - [01/Jan/2023:00:00:00 +0000] "GET / HTTP/1.0" 200 5'), ("f", 2, "junk"), ("f", 3, None)],
        "log_file string, line_no bigint, value string",
    )
    out = os.path.join(scratch, "clean")
    run = prepare_clean_log(lines, out)
    assert run.clean.count() == 1 and run.rejected.count() == 1
    with pytest.raises(AnalysisException):
        prepare_clean_log(lines, out)
