"""Test that the package is shipped to Python workers without its source directory on their path."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import thumbscope
from tests.conftest import FAST_JVM_OPTIONS

DRIVER_SCRIPT = """
import sys

source, jvm_options = sys.argv[1:]
sys.path.insert(0, source)

from thumbscope.operators.title_search import best_matches
from thumbscope.runtime import session_builder

settings = {"spark.sql.shuffle.partitions": "1", "spark.driver.extraJavaOptions": jvm_options}
spark = session_builder().master("local[2]").config(map=settings).getOrCreate()


def origin(_):
    import importlib.util

    found = importlib.util.find_spec("thumbscope")
    return found and found.origin


wanted = spark.sql("select 'the ledger of segaz' as expected")
listed = spark.sql("select 7L as match_id, 'the ledger of segas' as actual")
print(best_matches(wanted, listed, 0.85).first().match_id)
print(spark.sparkContext.range(1).map(origin).first())
print(*spark.sparkContext.listFiles)
"""


def test_title_search_runs_on_workers_from_shipped_archive(tmp_path):
    source_dir = Path(thumbscope.__file__).parents[1]
    result = subprocess.run(
        [sys.executable, "-c", DRIVER_SCRIPT, str(source_dir), FAST_JVM_OPTIONS],
        cwd=tmp_path,
        env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr[-3000:]
    match_id, origin, archives = result.stdout.splitlines()[-3:]
    (archive,) = archives.split()
    assert match_id == "7"
    assert origin.endswith(f"{Path(archive).name}/thumbscope/__init__.py")
