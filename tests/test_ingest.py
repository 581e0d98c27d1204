"""Landing day folders: file selection, reruns, missing days and corrupt files.

The source trees are made up for the tests."""

import datetime as dt
import gzip
import os
import tempfile

import pytest
from aerolake.sources.files import direct_child_day


def _gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(gzip.compress("".join(l + "\n" for l in lines).encode()))


@pytest.fixture()
def tree():
    root = tempfile.mkdtemp(prefix="source-")
    _gz(f"{root}/2020-01-18/a.gz", ['{"d":18}'])
    _gz(f"{root}/2020-01-19/a.gz", ['{"d":19,"f":"a"}', "", "broken{"])
    _gz(f"{root}/2020-01-19/with space.gz", ['{"d":19,"f":"space"}'])
    _gz(f"{root}/2020-01-19/retry/r.gz", ['{"d":19,"f":"retry"}'])
    open(f"{root}/2020-01-19/empty.gz", "wb").close()
    open(f"{root}/2020-01-19/_SUCCESS", "wb").close()
    _gz(f"{root}/2020-01-21/b.gz", ['{"d":21}', '{"d":21,"n":2}'])
    return root


def test_folder_day_of_a_path(spark):
    want = {
        "file:///lake/in/2020-01-20/a.gz": "2020-01-20",
        "store://bucket/lake/in/2020-01-20/a.gz": "2020-01-20",
        "/lake/in//2020-01-20/a b.gz": "2020-01-20",
        "/lake/in/2020-01-20/retry/a.gz": None,
        "/lake/in/2020-02-30/a.gz": None,
        "/lake/in/2020-01-20/": None,
        "/other/lake/in/2020-01-20/a.gz": None,
        "/lake/min/2020-01-20/a.gz": None,
    }
    paths = spark.createDataFrame([(p,) for p in want], "path string")
    for root in ("/lake/in", "store://bucket/lake/in/"):
        got = paths.select("path", direct_child_day(paths.path, root).cast("string").alias("day")).collect()
        assert {r.path: r.day for r in got} == want
