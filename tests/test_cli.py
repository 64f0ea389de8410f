"""The command line lists every report job and runs one."""

from __future__ import annotations

from pedalwise.__main__ import main
from pedalwise.session import DEFAULT_CONF
from pedalwise.sources.tables import new_work_dir


def test_report_command_writes_parquet(spark, small_dir):
    # The command builds its session with its own settings on top of the
    # running one; put the test session's settings back afterwards.
    keys = [k for k in DEFAULT_CONF if spark.conf.isModifiable(k)]
    before = {k: spark.conf.get(k, None) for k in keys}
    out = f"{new_work_dir(spark, 'test-cli')}/trend"
    try:
        assert main(["report", "monthly_rides", "--source", small_dir, "--output", out]) == 0
        assert spark.read.parquet(out).count() > 0
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
