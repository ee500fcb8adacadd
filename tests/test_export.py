"""Text export round trips: exact weights, rejected rows, order across part files."""

import os
import shutil
import tempfile


def _new_path():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")


def test_rerun_replaces_without_deleting(spark):
    from termsift.session import read_latest, write_attempt

    folder = _new_path()
    first = write_attempt(spark.createDataFrame([(1, "a")], "k int, v string"), folder)
    second = write_attempt(spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string"), folder)
    # A made-up stopped run: some part files in place, but not yet marked as finished.
    stopped = os.path.join(folder, "attempt=99999999999999999999-stopped")
    os.makedirs(stopped)
    part = next(name for name in os.listdir(first) if name.endswith(".parquet"))
    shutil.copy(os.path.join(first, part), stopped)
    assert sorted(tuple(r) for r in read_latest(spark, folder).collect()) == [(2, "b"), (3, "c")]
    assert os.path.isdir(first) and os.path.isdir(second)
