"""Per-event scores and profiles against a row-by-row model of the tables.

Random event logs (made up for the test) are replayed one event at a time in
plain Python: apply the event to the current tables, then score it by the value
rule. The Spark jobs, with tiny scan buckets so that every key spans many
buckets, must give the same rows.
"""

import random

import pytest

from acctflow.plans import batch as B
from tests.feedrows import at, write_feeds


def random_log(seed, n=400):
    rng = random.Random(seed)
    events = {"cust_feed": [], "acct_feed": [], "txn_feed": []}
    for seq in range(1, n + 1):
        kind = rng.choices(["C", "A", "T"], weights=[2, 2, 6])[0]
        t = rng.uniform(0, 500)
        if kind == "C":
            cid = rng.randint(10, 15)
            flag = rng.choice(["True", "False", "TRUE", "yes"])
            events["cust_feed"].append((seq, f"{cid},c{cid}@example.com,{flag},NY,{at(t)}"))
        elif kind == "A":
            aid, cid = rng.randint(400, 409), rng.randint(10, 16)
            events["acct_feed"].append((seq, f"{aid},{cid},note,{at(t)}"))
        else:
            # A few busy accounts and some that never appear in the account feed.
            aid = rng.choice([400, 400, 400, 401, 402, 403, 404, 405, 406, 407, 408, 409, 410, 411])
            amount = rng.choice([1, 50, 51, 125, 0, -5, 49, 60])
            events["txn_feed"].append((seq, f"{aid},{amount},{at(t)}"))
    return events


def model(events):
    merged = []
    for topic, rows in events.items():
        for seq, line in rows:
            merged.append((seq, topic, line.split(",")))
    merged.sort()
    customers, owners, latest = {}, {}, {}
    scores, profiles = [], {"CUST": [], "ACCT": [], "TRAN": []}

    def owned(cid):
        return sorted(a for a, o in owners.items() if o == cid)

    def score(seq, cid, source, trigger=None):
        accts = owned(cid)
        rows = []
        high = False
        for a in accts:
            lt = latest.get(a)
            if trigger is not None and a == trigger[0]:
                lt = trigger[1]
            rows.append((seq, cid, a, None if lt is None else lt[2]))
            high = high or (lt is not None and lt[2] > 50)
        if not accts:
            rows.append((seq, cid, None, None))
        profiles[source].extend(rows)
        scores.append((seq, cid, "HIGH" if customers[cid] and high else "LOW", source))

    for seq, topic, f in merged:
        if topic == "cust_feed":
            cid = int(f[0])
            customers[cid] = f[2].lower() == "true"
            score(seq, cid, "CUST")
        elif topic == "acct_feed":
            aid, cid = int(f[0]), int(f[1])
            owners[aid] = cid
            if cid in customers:
                score(seq, cid, "ACCT")
        else:
            aid, amount, t = int(f[0]), int(f[1]), f[2]
            cand = (t, seq, amount)
            if aid not in latest or cand[:2] > latest[aid][:2]:
                latest[aid] = cand
            if aid in owners and owners[aid] in customers:
                score(seq, owners[aid], "TRAN", trigger=(aid, cand))
    return scores, profiles


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_scores_and_profiles_match_row_by_row_model(spark, tmp_path, seed):
    events = random_log(seed)
    base = write_feeds(spark, str(tmp_path), events)
    want_scores, want_profiles = model(events)
    spark.conf.set("acctflow.scan.rowsPerBucket", "7")
    try:
        got = sorted((r.seq, r.customer_id, r.value, r.update_source)
                     for r in B.customer_value_changes(spark, base).collect())
        assert got == sorted(want_scores)
        for source, query in (("CUST", B.value_on_customer), ("ACCT", B.value_on_account),
                              ("TRAN", B.value_on_transaction)):
            rows = sorted(((r.seq, r.customer_id, r.account_id, r.latest_amount)
                           for r in query(spark, base).collect()),
                          key=lambda x: (x[0], x[2] is None, x[2] or 0))
            want = sorted(want_profiles[source], key=lambda x: (x[0], x[2] is None, x[2] or 0))
            assert rows == want, source
    finally:
        spark.conf.unset("acctflow.scan.rowsPerBucket")
