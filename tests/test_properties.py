"""Properties of the maintained tables: an empty delta changes nothing and
results do not depend on partitioning."""

from compare import diff, spark_rows
from conftest import data_dir
from vidpulse.operators import relation as R
from vidpulse.plans import engagement as ENG
from vidpulse.sources import store
from vidpulse.sources import tables as TB


def test_second_refresh_with_nothing_new_changes_nothing(spark, folder):
    events = TB.read_app_events(spark, f"{data_dir()}/sf0.001/app_events.parquet")
    ENG.refresh_chain(spark, events, folder)
    before = {t: spark_rows(store.read_table(spark, ENG.table_in(folder, t))) for t in ENG.CHAIN}
    ENG.refresh_chain(spark, events, folder)
    for t in ENG.CHAIN:
        problem = diff(spark_rows(store.read_table(spark, ENG.table_in(folder, t))), before[t])
        assert problem is None, (t, problem)


def test_relation_does_not_depend_on_partitioning(spark):
    events = TB.read_app_events(spark, f"{data_dir()}/sf0.01/app_events.parquet")
    original = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(R.build_relation(events.repartition(5)))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = spark_rows(R.build_relation(events.repartition(11)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
    assert diff(few, many) is None
