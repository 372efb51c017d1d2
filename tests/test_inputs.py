"""Odd catalog bodies, white space around values, and sessions without a checkpoint folder."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from tempora.functions.versions import normalized

# Made-up catalog responses.
GOOD = '{"id": 1, "title": "a", "price": %s, "category": "b"}'


def test_all_white_space_is_stripped(spark):
    df = spark.createDataFrame([("Narva\t",), ("\n narva\r",)], "city string")
    assert [r[0] for r in df.select(normalized(F.col("city"))).collect()] == ["narva", "narva"]


def test_jobs_that_write_run_without_a_checkpoint_setting(small_dir):
    code = f"""
from pyspark.sql import SparkSession
from tempora.plans import batch, reports
spark = SparkSession.builder.master('local[4]').config('spark.sql.shuffle.partitions', 4).config('spark.ui.enabled', 'false').getOrCreate()
assert batch.apply_batch_users(spark, {small_dir!r}).count() and reports.rfm_scores(spark, {small_dir!r}).count()
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code], check=True, cwd=root, timeout=600)
