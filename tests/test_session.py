from loomkit.session import fresh_dir, shared_work_dir
from loomkit.sources.tables import spread_small_scan


def test_work_dir_is_the_checkpoint_folder(spark):
    folder = shared_work_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir()
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(folder.rstrip("/") + "/x-")


def test_small_scans_are_spread_and_large_ones_kept(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    spread = spread_small_scan(one)
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread.collect()) == list(range(100))
    many = spark.range(100).repartition(cores + 3)
    assert spread_small_scan(many).rdd.getNumPartitions() == cores + 3
