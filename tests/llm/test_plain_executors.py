"""The jobs run where executors lack this package, as on a cluster that only has Spark."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from slotmill.llm import queries
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
for job in (queries.document_languages, queries.benchmark_hits, queries.page_texts, queries.toxic_documents, queries.vector_codes,
            queries.personal_data_spans, queries.page_archives, queries.near_duplicate_groups):
    assert job(spark, {tables!r}).count() > 0, job
print("all ran")
"""


def test_jobs_run_without_the_package_on_executors(sf_tiny, tmp_path):
    root = str(Path(__file__).parents[2])
    script = tmp_path / "run.py"
    script.write_text(SCRIPT.format(root=root, tables=os.path.abspath(sf_tiny)))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and Path(p).resolve() != Path(root)]
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env={**os.environ, "PYTHONPATH": os.pathsep.join(paths)},
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0 and "all ran" in done.stdout, done.stderr[-3000:]
