import os
import tempfile

import pytest

from dayroll.__main__ import main, resolve
from dayroll.jobs import merged
from dayroll.plans.layout import Layout, read_summary


def test_resolve_names_jobs_only():
    assert resolve("merged.summarize_by_nation") is merged.summarize_by_nation
    with pytest.raises(SystemExit):
        resolve("os.system")
    with pytest.raises(SystemExit):
        resolve("merged.no_such_job")


def test_writes_result_to_a_new_path(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="dayroll-cli-"), "leading")
    main(["merged.leading_nation_label", sf001, "--output", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["merged.leading_nation_label", sf001, "--output", out])  # never overwrites


def test_runs_chosen_days_into_a_given_root(spark, odd, tmp_path):
    root = str(tmp_path / "root")
    for day in ("20240318", "20240319", "20240318"):
        main(["publishing.run_day", odd, "--root", root, "--days", day, "--show", "1"])
    stored = read_summary(spark, Layout(root), "repNationCd")
    assert sorted({r.load_dt for r in stored.collect()}) == [20240318, 20240319]
    with pytest.raises(SystemExit):
        main(["merged.summarize_by_nation", odd, "--root", root])
