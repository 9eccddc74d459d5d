"""Streaming jobs give the batch results, in one micro-batch or many."""

import datetime as dt
import functools
import os

import pytest
from pyspark.sql import functions as F

from acctflow.operators import decode as D
from acctflow.plans import batch as B
from acctflow.plans import streams as ST
from acctflow.plans.store import rebuild_store
from acctflow.sources import feeds
from acctflow.streaming import arrivals, held, jobs, views
from acctflow.streaming import common as C
from acctflow.streaming.stored import StoredTable
from tests.feedrows import EPOCH, at, write_feeds
from tests.streamcheck import assert_same_rows, seq_bounds, write_cuts


@pytest.fixture(scope="module")
def cuts(spark, data_root, tmp_path_factory):
    """The odd-rows feeds written as four files each, cut at the same arrival points."""
    base = os.path.join(data_root, "odd")
    folder = str(tmp_path_factory.mktemp("cuts"))
    bounds = seq_bounds(spark, base, 4)
    paths = {t: write_cuts(spark, base, t, bounds, folder) for t in feeds.TOPICS}
    return base, paths


def _decoded(spark, path, topic, tmp, name):
    return jobs.decoded_stream(spark, path, topic, mode="rejects",
                               checked_path=os.path.join(tmp, f"{name}-checked"),
                               checkpoint=os.path.join(tmp, f"{name}-ckpt"),
                               max_files_per_trigger=1)


def test_scores_in_many_micro_batches_equal_batch(spark, cuts, tmp_path):
    base, paths = cuts
    tmp = str(tmp_path)
    c = _decoded(spark, paths[feeds.CUSTOMERS], feeds.CUSTOMERS, tmp, "c")
    a = _decoded(spark, paths[feeds.ACCOUNTS], feeds.ACCOUNTS, tmp, "a")
    t = _decoded(spark, paths[feeds.TRANSACTIONS], feeds.TRANSACTIONS, tmp, "t")
    spark.conf.set("acctflow.scan.rowsPerBucket", "29")
    try:
        jobs.run_customer_scores(c, a, t, f"{tmp}/scores", f"{tmp}/table", f"{tmp}/state", f"{tmp}/ckpt")
    finally:
        spark.conf.unset("acctflow.scan.rowsPerBucket")
    scores = spark.read.parquet(f"{tmp}/scores").drop("batch_id")
    assert spark.read.parquet(f"{tmp}/scores").select("batch_id").distinct().count() > 1
    assert_same_rows(scores, B.customer_value_changes(spark, base))
    assert_same_rows(jobs.read_customer_value_table(spark, f"{tmp}/table"),
                     B.upsert_customer_value(spark, base))


def test_scoring_resumes_after_a_stop(spark, cuts, tmp_path):
    base, _ = cuts
    tmp = str(tmp_path)
    topics = (feeds.CUSTOMERS, feeds.ACCOUNTS, feeds.TRANSACTIONS)
    bounds = seq_bounds(spark, base, 3)
    edges = [-1, *bounds, 2 ** 62]
    for low, high in zip(edges[:-1], edges[1:]):
        for topic in topics:
            part = feeds.read_feed(spark, base, topic).where((F.col("seq") > low) & (F.col("seq") <= high))
            part.write.mode("append").parquet(f"{tmp}/src/{topic}")
        streams = [jobs.decoded_stream(spark, f"{tmp}/src/{topic}", topic, mode="rejects", checked_path=f"{tmp}/{topic}-checked",
                                       checkpoint=f"{tmp}/{topic}-ckpt") for topic in topics]
        jobs.run_customer_scores(*streams, f"{tmp}/scores", f"{tmp}/table", f"{tmp}/state", f"{tmp}/ckpt")
    assert_same_rows(spark.read.parquet(f"{tmp}/scores").drop("batch_id"), B.customer_value_changes(spark, base))
    with pytest.raises(ValueError, match="another checkpoint"):
        jobs.run_customer_scores(*streams, f"{tmp}/scores", f"{tmp}/table", f"{tmp}/state", f"{tmp}/new")


def test_storing_jobs_in_many_micro_batches_equal_batch(spark, cuts, tmp_path):
    base, paths = cuts
    tmp = str(tmp_path)
    jobs.store_customers(_decoded(spark, paths[feeds.CUSTOMERS], feeds.CUSTOMERS, tmp, "c"),
                         f"{tmp}/customers", f"{tmp}/ckpt-c")
    assert_same_rows(jobs.read_customers_table(spark, f"{tmp}/customers"),
                     B.upsert_customers(spark, base))
    assert_same_rows(jobs.read_rejects(spark, f"{tmp}/c-checked"),
                     B.validate_messages(spark, base).where(F.col("topic") == feeds.CUSTOMERS))
    jobs.store_accounts(_decoded(spark, paths[feeds.ACCOUNTS], feeds.ACCOUNTS, tmp, "a"),
                        f"{tmp}/accounts", f"{tmp}/ckpt-a")
    assert_same_rows(jobs.read_accounts_table(spark, f"{tmp}/accounts"),
                     B.upsert_accounts(spark, base))
    state = jobs.read_account_state(spark, f"{tmp}/ckpt-a")
    want = B.upsert_accounts(spark, base).withColumnRenamed("last_updated", "event_time")
    assert_same_rows(state.drop("seq"), want)
    jobs.store_transactions(_decoded(spark, paths[feeds.TRANSACTIONS], feeds.TRANSACTIONS, tmp, "t"),
                            f"{tmp}/history", f"{tmp}/ckpt-t")
    assert_same_rows(spark.read.parquet(f"{tmp}/history"), B.append_transactions(spark, base))


def test_visit_windows_in_many_micro_batches_equal_batch(spark, cuts, tmp_path):
    base, paths = cuts
    tmp = str(tmp_path)
    v = _decoded(spark, paths[feeds.VISITS], feeds.VISITS, tmp, "v")
    jobs.run_visit_windows(v, "arrival_time", f"{tmp}/w", f"{tmp}/ckpt-w", watermark=True)
    assert_same_rows(jobs.read_visit_windows(spark, f"{tmp}/w"), B.visit_counting(spark, base))
    v2 = _decoded(spark, paths[feeds.VISITS], feeds.VISITS, tmp, "v2")
    jobs.run_visit_windows(v2, "event_time", f"{tmp}/e", f"{tmp}/ckpt-e", watermark=False)
    assert_same_rows(jobs.read_visit_windows(spark, f"{tmp}/e").drop("visit_average"),
                     B.event_time_windows(spark, base))
    v3 = _decoded(spark, paths[feeds.VISITS], feeds.VISITS, tmp, "v3")
    held.run_visit_report(v3, f"{tmp}/report", f"{tmp}/open", f"{tmp}/ckpt-l")
    assert_same_rows(held.read_report_lines(spark, f"{tmp}/report", f"{tmp}/open"), B.aggregate_report(spark, base).select("line"))
    assert_same_rows(held.read_visit_report(spark, f"{tmp}/report", f"{tmp}/open"), B.visit_counting(spark, base))


def test_visit_report_resumes(spark, sf0001, tmp_path, capsys):
    tmp = str(tmp_path)
    raw = feeds.read_feed(spark, sf0001, feeds.VISITS)
    middle = raw.agg(F.expr("(min(seq) + max(seq)) div 2")).first()[0]
    for part in (raw.where(F.col("seq") <= middle), raw.limit(0), raw.where(F.col("seq") > middle)):  # the second run finds nothing new
        part.write.mode("append").parquet(f"{tmp}/src/visit_feed.parquet")
        assert_same_rows(ST.console_sink(spark, f"{tmp}/src", console=True, folder=f"{tmp}/job"), B.aggregate_report(spark, f"{tmp}/src").select("line"))
        assert_same_rows(ST.visit_counting(spark, f"{tmp}/src", folder=f"{tmp}/job"), B.visit_counting(spark, f"{tmp}/src"))
    printed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Visits")]
    passed = spark.read.text(f"{tmp}/job/out/lines").count()
    assert len(printed) == passed == B.aggregate_report(spark, sf0001).count() - 2


def test_replay_under_a_new_checkpoint(spark, cuts, tmp_path):
    base, paths = cuts
    tmp = str(tmp_path)
    for n, per_batch in enumerate((1, 2)):  # the second run cuts the same input into fewer batches
        c = jobs.decoded_stream(spark, paths[feeds.CUSTOMERS], feeds.CUSTOMERS, mode="rejects", checked_path=f"{tmp}/r{n}",
                                checkpoint=f"{tmp}/c{n}", max_files_per_trigger=per_batch)
        jobs.store_customers(c, f"{tmp}/customers", f"{tmp}/ckpt{n}")
        assert_same_rows(jobs.read_customers_table(spark, f"{tmp}/customers"), B.upsert_customers(spark, base))
    raw = feeds.read_feed(spark, base, feeds.TRANSACTIONS)
    middle = raw.approxQuantile("seq", [0.4], 0.0)[0]
    raw.where(F.col("seq") <= middle).coalesce(1).write.parquet(f"{tmp}/src")
    jobs.store_transactions(_decoded(spark, f"{tmp}/src", feeds.TRANSACTIONS, tmp, "t"), f"{tmp}/history", f"{tmp}/first")
    for n in range(2):  # both runs read the topic from the start again, cut elsewhere, with new rows
        again = _decoded(spark, paths[feeds.TRANSACTIONS], feeds.TRANSACTIONS, tmp, f"t{n}")
        jobs.store_transactions(again, f"{tmp}/history", f"{tmp}/again{n}")
        assert_same_rows(spark.read.parquet(f"{tmp}/history"), B.append_transactions(spark, base))


def test_strict_mode_fails_on_first_rejected_message(spark, cuts, tmp_path):
    _, paths = cuts
    stream = jobs.decoded_stream(spark, paths[feeds.CUSTOMERS], feeds.CUSTOMERS, mode="strict")
    with pytest.raises(Exception, match="rejected message"):
        jobs.store_customers(stream, f"{tmp_path}/customers", f"{tmp_path}/ckpt")


def test_topic_scan_returns_every_row_once(spark, sf0001):
    got = ST.topic_scan(spark, sf0001)
    assert_same_rows(got, feeds.read_feed(spark, sf0001, feeds.TRANSACTIONS))
    typed = ST.topic_scan(spark, sf0001, typed=True)
    assert_same_rows(typed, D.decode(feeds.read_feed(spark, sf0001, feeds.TRANSACTIONS),
                                     feeds.TRANSACTIONS))


def test_stream_sql_view_equals_three_way_join(spark, sf0001):
    assert_same_rows(ST.stream_sql_view(spark, sf0001), B.three_way_join(spark, sf0001))


def test_sql_changes_over_many_micro_batches(spark, cuts, tmp_path):
    base, paths = cuts
    tmp = str(tmp_path)
    streams = [_decoded(spark, paths[t], t, tmp, t) for t in (feeds.CUSTOMERS, feeds.ACCOUNTS, feeds.TRANSACTIONS)]
    views.run_sql(*streams, ST.CURRENT_JOIN_SQL, f"{tmp}/store", f"{tmp}/changes", f"{tmp}/ckpt")
    changes = views.stream_changes(spark, f"{tmp}/changes")
    C.run_available(changes.writeStream.format("parquet").option("path", f"{tmp}/copy").option("checkpointLocation", f"{tmp}/copy-ckpt"))
    copy = spark.read.parquet(f"{tmp}/copy")
    assert copy.select("step").distinct().count() > 1
    assert_same_rows(views.current_result(copy), B.three_way_join(spark, base))


def test_sql_changes_touch_only_the_accounts_they_concern(spark, tmp_path):
    """Made-up messages: a transaction, then a new version of one of two accounts."""
    tmp = str(tmp_path)
    parts = [{feeds.CUSTOMERS: [(0, f"1,a@x,True,S,{at(0)}")], feeds.ACCOUNTS: [(1, f"10,1,m,{at(1)}"), (2, f"11,1,m,{at(2)}")],
              feeds.TRANSACTIONS: [(3, f"10,5,{at(3)}"), (4, f"11,6,{at(4)}")]},
             {feeds.TRANSACTIONS: [(5, f"11,7,{at(5)}")]}, {feeds.ACCOUNTS: [(6, f"10,1,new,{at(6)}")]}]
    for n, events in enumerate(parts):
        write_feeds(spark, f"{tmp}/{n}", events)
        for topic in feeds.TOPICS:
            feeds.read_feed(spark, f"{tmp}/{n}", topic).write.mode("append").parquet(f"{tmp}/src/{topic}.parquet")
        rows = ST.stream_sql_view(spark, f"{tmp}/src", folder=f"{tmp}/job")
        assert_same_rows(rows, B.three_way_join(spark, f"{tmp}/src"))
    steps = spark.read.parquet(f"{tmp}/job/out").groupBy("step", "change").agg(F.sort_array(F.collect_list("account_id")).alias("ids"))
    by_step = {}
    for r in steps.orderBy("step").collect():
        by_step.setdefault(r.step, {})[r.change] = r.ids
    filled = [x for x in by_step.values() if x]
    assert filled[-2:] == [{"add": [11]}, {"add": [10], "clear": [10]}]


def test_all_versions_join_as_streams_equals_batch(spark, sf0001):
    got = ST.three_way_join_all_versions_stream(spark, sf0001)
    assert_same_rows(got, B.three_way_join_all_versions(spark, sf0001))


def test_query_state_is_latest_state_of_named_accounts(spark, sf0001):
    state = ST.latest_state(spark, sf0001)
    keys = B.transactions(spark, sf0001).select("account_id").distinct()
    assert_same_rows(ST.query_state(spark, sf0001), state.join(keys, "account_id", "left_semi"))
    picked = ST.account_state_query(spark, sf0001, account_ids=[300000001, 1])
    assert picked.where(F.col("account_id") == 1).count() == 0


def test_live_job_picks_up_new_files_and_resumes(spark, cuts, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "run_live", functools.partial(C.run_live, interval="1 second"))
    base, _ = cuts
    tmp = str(tmp_path)
    src = f"{tmp}/src"
    raw = feeds.read_feed(spark, base, feeds.TRANSACTIONS)
    middle = raw.approxQuantile("seq", [0.5], 0.0)[0]
    raw.where(F.col("seq") <= middle).coalesce(1).write.parquet(src)
    accepted = jobs.decoded_stream(spark, src, feeds.TRANSACTIONS, mode="rejects", checked_path=f"{tmp}/checked", checkpoint=f"{tmp}/check", live=True)
    checking = spark.streams.active[0]
    checking.processAllAvailable()
    storing = jobs.store_transactions(accepted, f"{tmp}/history", f"{tmp}/ckpt", live=True)
    storing.processAllAvailable()
    raw.where(F.col("seq") > middle).coalesce(1).write.mode("append").parquet(src)
    for query in (checking, storing):
        query.processAllAvailable()
        query.stop()
    assert_same_rows(spark.read.parquet(f"{tmp}/history"), B.append_transactions(spark, base))


def test_latest_transactions_and_count_windows_in_many_micro_batches(spark, cuts, tmp_path):
    base, paths = cuts
    tmp = str(tmp_path)
    t = _decoded(spark, paths[feeds.TRANSACTIONS], feeds.TRANSACTIONS, tmp, "t")
    jobs.store_latest_transactions(t, f"{tmp}/latest", f"{tmp}/ckpt-l")
    assert_same_rows(jobs.read_latest_transactions(spark, f"{tmp}/latest"),
                     B.latest_transaction(spark, base))
    t2 = _decoded(spark, paths[feeds.TRANSACTIONS], feeds.TRANSACTIONS, tmp, "t2")
    held.run_count_windows(t2.withColumn("topic", F.lit("t")), "amount", ["t"], f"{tmp}/groups", f"{tmp}/rest", f"{tmp}/ckpt-g")
    assert_same_rows(held.read_count_windows(spark, f"{tmp}/groups", f"{tmp}/rest"),
                     B.count_window_sum(spark, base))


def test_topics_cut_at_different_points_give_the_same_groups(spark, sf0001, tmp_path):
    tmp = str(tmp_path)
    topics = [feeds.ACCOUNTS, feeds.TRANSACTIONS]
    raw = {t: feeds.read_feed(spark, sf0001, t) for t in topics}
    last = max(r.agg(F.max("seq")).first()[0] for r in raw.values())
    cuts_of = {feeds.ACCOUNTS: [last // 5, last // 2], feeds.TRANSACTIONS: [last // 3, last * 4 // 5]}
    streams = []
    for t in topics:
        folder = write_cuts(spark, sf0001, t, cuts_of[t], tmp)
        streams.append(_decoded(spark, folder, t, tmp, f"{t}-job").select("seq", "account_id", F.lit(t).alias("topic")))
    held.run_count_windows(streams[0].unionByName(streams[1]), "account_id", topics, f"{tmp}/groups", f"{tmp}/rest", f"{tmp}/ckpt")
    filled = spark.read.parquet(f"{tmp}/groups").groupBy("batch_id").count()
    assert filled.count() > 1
    assert_same_rows(held.read_count_windows(spark, f"{tmp}/groups", f"{tmp}/rest"), B.total_summing(spark, sf0001))


def test_state_queries_match_reference_sql(spark, sf0001):
    from acctflow.plans import reference_sql as R
    from tests.oracle import assert_same
    assert_same(ST.latest_state(spark, sf0001), sf0001, R.LATEST_ACCOUNT_STATE_SQL)
    assert_same(ST.account_state_query(spark, sf0001), sf0001, R.ACCOUNT_STATE_SQL)
    assert_same(ST.query_state(spark, sf0001), sf0001, R.NAMED_ACCOUNT_STATE_SQL)
    assert_same(ST.transaction_storing(spark, sf0001), sf0001, R.TRANSACTION_HISTORY_SQL)
    assert_same(ST.topic_scan(spark, sf0001), sf0001, R.RAW_TRANSACTIONS_SQL)
    assert_same(ST.transaction_processing(spark, sf0001), sf0001, R.TRANSACTION_PROCESSING_SQL)
    assert_same(ST.event_time_no_watermark(spark, sf0001), sf0001, R.EVENT_TIME_WINDOWS_SQL)


def test_metrics_as_batch_jobs_per_micro_batch_equal_batch(spark, cuts, tmp_path):
    base, paths = cuts
    tmp = str(tmp_path)
    spark.conf.set("acctflow.scan.rowsPerBucket", "29")
    try:
        t = _decoded(spark, paths[feeds.TRANSACTIONS], feeds.TRANSACTIONS, tmp, "t")
        a = _decoded(spark, paths[feeds.ACCOUNTS], feeds.ACCOUNTS, tmp, "a")
        jobs.run_account_metrics_batches(t, a, f"{tmp}/out", f"{tmp}/state", f"{tmp}/ckpt")
    finally:
        spark.conf.unset("acctflow.scan.rowsPerBucket")
    got = spark.read.parquet(f"{tmp}/out")
    assert got.select("batch_id").distinct().count() > 1
    want = B.transaction_processing(spark, base).join(
        B.enrich_transactions(spark, base).select("seq", "account_event_time"), on="seq")
    assert_same_rows(got.select(*want.columns), want)


def test_retried_micro_batch_changes_nothing(spark, sf0001, tmp_path):
    rows = B.customers(spark, sf0001).withColumnRenamed("event_time", "last_updated")
    write = jobs.add_to(jobs.customers_table(str(tmp_path)))
    write(rows, 0)
    write(rows, 0)
    assert_same_rows(jobs.read_customers_table(spark, str(tmp_path)),
                     B.upsert_customers(spark, sf0001))


def test_stored_table_over_many_micro_batches(spark, tmp_path):
    """The folders stay few, an open table stays whole, and a retried micro-batch finds the rows from before it."""
    table = StoredTable(f"{tmp_path}/t", "key int, value int", ["key"], merge_every=2)
    assert table.read(spark).count() == 0
    want, opened = {}, None
    for n in range(20):
        rows = spark.createDataFrame([(n % 3, n), (100 + n, n)], "key int, value int")
        for _ in range(1 + (n % 4 == 3)):
            before = table.before(rows, n)
            assert {r.key: r.value for r in before.collect()} == {k: v for k, v in want.items() if k == n % 3} if n else before is None
            table.write(rows, n)
        want |= {n % 3: n, 100 + n: n}
        if n == 15:
            opened = table.read(spark), dict(want)
        if n == 17:
            assert {r.key: r.value for r in opened[0].collect()} == opened[1]
    assert {r.key: r.value for r in table.read(spark).collect()} == want
    assert len([x for x in os.listdir(f"{tmp_path}/t") if x.startswith("part-")]) <= 6


def test_total_summing_and_sql_result_equal_batch(spark, sf0001):
    assert_same_rows(ST.total_summing(spark, sf0001), B.total_summing(spark, sf0001))
    assert_same_rows(ST.customer_value_by_join(spark, sf0001), B.customer_value_aggregate(spark, sf0001))


def test_transaction_report_lines(spark, tmp_path):
    amounts = [10, 20, -7, *range(1, 60)]
    lines = [(i, f"7,{amount},{at(i)}") for i, amount in enumerate(amounts)]
    spark.conf.set("acctflow.scan.rowsPerBucket", "9")
    try:
        base = write_feeds(spark, str(tmp_path), {feeds.TRANSACTIONS: lines})
        got = {(r.seq, r.kind): r.line for r in ST.transaction_report(spark, base).collect()}
    finally:
        spark.conf.unset("acctflow.scan.rowsPerBucket")
    assert len(got) == 2 * len(amounts)
    assert got[1, "total"] == "Transaction Total: (7) Total: 30"
    assert got[1, "average"] == "Transaction Last 50 Average: (7) Average: 15.000 [10, 20]"
    last = amounts[-50:]
    assert got[61, "total"] == f"Transaction Total: (7) Total: {sum(amounts)}"
    assert got[61, "average"] == f"Transaction Last 50 Average: (7) Average: {sum(last) / 50:.3f} {last}"


def test_arrival_numbers_continue_over_restarts(spark, tmp_path):
    """Made-up broker records, several in one millisecond."""
    tmp = str(tmp_path)
    schema = "topic string, partition int, offset long, timestamp timestamp, value binary"
    moments = [EPOCH + dt.timedelta(milliseconds=i // 6) for i in range(60)]
    rows = [(("b", "a")[i % 2], i % 3, i, moments[i], None if i % 7 == 0 else b"x") for i in range(60)]
    for part in (rows[:30], rows[30:]):
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{tmp}/src")
        records = spark.readStream.schema(schema).parquet(f"{tmp}/src")
        arrivals.number_arrivals(records, f"{tmp}/out", f"{tmp}/ckpt")
    got = sorted(arrivals.read_arrivals(spark, f"{tmp}/out").collect())
    assert [r.seq for r in got] == list(range(60))
    assert [(r.topic, r.topic_partition, r.topic_offset) for r in got] == [r[:3] for r in sorted(rows, key=lambda r: (r[3], *r[:3]))]
    one = C.feed_stream(spark, arrivals.topic_folder(f"{tmp}/out", "a"))
    C.run_available(one.writeStream.format("parquet").option("path", f"{tmp}/copy").option("checkpointLocation", f"{tmp}/c"))
    assert spark.read.parquet(f"{tmp}/copy").count() == 30


def test_rebuilt_store_replaces_what_was_there(spark, sf0001, tmp_path):
    first = rebuild_store(spark, sf0001, str(tmp_path)).collect()
    again = {r.table_name: r for r in rebuild_store(spark, sf0001, str(tmp_path)).collect()}
    assert {r.table_name: r for r in first} == again
    assert again["transactions"].row_count == B.transactions(spark, sf0001).count()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/customerValueQuery"), B.upsert_customer_value(spark, sf0001))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/accounts"), B.upsert_accounts(spark, sf0001))
