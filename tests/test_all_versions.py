"""The join of all versions, whose rows nearly all belong to one busy account."""

from datetime import datetime

from pyspark.sql import functions as F

from acctflow.operators import joins as J
from tests.test_busy_keys import _transactions


def test_all_versions_of_a_busy_account_are_joined_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(J, "JOINED_ROWS_PER_PART", 50, raising=False)
    at = datetime(2026, 3, 1)
    customers = spark.createDataFrame([(9, True, at)] * 5 + [(8, True, at)], "customer_id int, notify_preference boolean, event_time timestamp_ntz")
    accounts = spark.createDataFrame([(1, 9, at)] * 4 + [(2, 7, at)], "account_id int, customer_id int, event_time timestamp_ntz")
    joined = J.three_way_join_all_versions(customers, accounts, _transactions(spark))
    by_task = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(by_task) == 5 * 4 * 200
    assert max(by_task) < sum(by_task) / 2
