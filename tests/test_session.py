"""Session settings that reading a table brings along, and stored results."""

from pyspark.sql import functions as F

from tempora.session import cut
from tempora.sources.tables import read_table

SHUFFLE, FILES = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"


def test_tasks_read_little_at_a_time(spark, small_dir):
    session = spark.newSession()
    read_table(session, small_dir, "item_versions")
    assert (session.conf.get(SHUFFLE), session.conf.get(FILES)) == ("8m", "16m")


def test_sizes_that_a_session_sets_itself_stay(spark, small_dir):
    session = spark.newSession()
    session.conf.set(SHUFFLE, "4m")
    read_table(session, small_dir, "item_versions")
    assert (session.conf.get(SHUFFLE), session.conf.get(FILES)) == ("4m", "16m")


def test_a_small_result_is_read_by_one_task(spark):
    rows = cut(spark.range(100).groupBy(F.col("id") % 50).count())
    assert (rows.count(), rows.rdd.getNumPartitions()) == (50, 1)
