"""Reference SQL for DuckDB, stating what the batch queries return.

Each constant is a complete query over the four raw feed tables, registered as
views named ``cust_feed``, ``acct_feed``, ``txn_feed`` and ``visit_feed``. They
use plain full-partition windows and DuckDB's own as-of join, independent of the
bucketed scans the Spark jobs use, and serve as tests of those jobs.
"""

from __future__ import annotations

_SPLIT = ("CASE WHEN value IS NULL THEN NULL "
          "WHEN regexp_replace(value, ',+$', '') = '' AND value <> '' THEN []::VARCHAR[] "
          "ELSE string_split(regexp_replace(value, ',+$', ''), ',') END")

_DT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
_OFF = r"(Z|[+-][0-9]{2}:[0-9]{2})"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def _local_text(x: str) -> str:
    return (f"(substr({x}, 1, 16) || ':' || "
            f"coalesce(nullif(regexp_extract({x}, '^.{{16}}:([0-9]{{2}})', 1), ''), '00') || '.' || "
            f"rpad(regexp_extract({x}, '^.{{19}}\\.([0-9]{{1,6}})', 1), 6, '0'))")


def _local(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{_DT}{_OFF}') "
            f"THEN TRY_CAST({_local_text(x)} AS TIMESTAMP) END)")


def _instant(x: str) -> str:
    off = f"regexp_extract({x}, '{_OFF}(\\[[^\\]]*\\])?$', 1)"
    minutes = (f"(CASE WHEN {off} = 'Z' THEN 0 ELSE "
               f"(CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
               f"(CAST(substr({off}, 2, 2) AS INTEGER) * 60 + CAST(substr({off}, 5, 2) AS INTEGER)) END)")
    return (f"(CASE WHEN regexp_full_match({x}, '{_DT}{_OFF}(\\[[^\\]]*\\])?') "
            f"THEN timezone('UTC', TRY_CAST({_local_text(x)} AS TIMESTAMP) "
            f"- to_minutes({minutes})) END)")


_LAYOUT = {
    "customers": ("cust_feed", 5, ["customer_id"],
                  [f"{_int('f[1]')} AS customer_id", "f[2] AS email",
                   "coalesce(lower(f[3]) = 'true', false) AS notify_preference",
                   "f[4] AS state", f"{_local('f[5]')} AS event_time"]),
    "accounts": ("acct_feed", 4, ["account_id", "customer_id"],
                 [f"{_int('f[1]')} AS account_id", f"{_int('f[2]')} AS customer_id",
                  "f[3] AS message", f"{_local('f[4]')} AS event_time"]),
    "transactions": ("txn_feed", 3, ["account_id", "amount"],
                     [f"{_int('f[1]')} AS account_id", f"{_int('f[2]')} AS amount",
                      f"{_local('f[3]')} AS event_time"]),
    "visits": ("visit_feed", 2, ["visit_count"],
               [f"{_int('f[1]')} AS visit_count", f"{_instant('f[2]')} AS event_time"]),
}


def _decode_ctes(name: str) -> str:
    topic, n, ints, cols = _LAYOUT[name]
    bad_int = " OR ".join(f"{c} IS NULL" for c in ints)
    names = [c.rsplit(" AS ", 1)[1] for c in cols]
    return (f"{name}_split AS (SELECT seq, arrival_time, value, {_SPLIT} AS f FROM {topic}), "
            f"{name}_typed AS (SELECT seq, arrival_time, value, f, {', '.join(cols)} FROM {name}_split), "
            f"{name}_checked AS (SELECT *, CASE WHEN value IS NULL THEN 'null' "
            f"WHEN len(f) <> {n} THEN 'field_count' WHEN {bad_int} THEN 'integer' "
            f"WHEN event_time IS NULL THEN 'time' END AS reason FROM {name}_typed), "
            f"{name} AS (SELECT seq, arrival_time, {', '.join(names)} FROM {name}_checked "
            f"WHERE reason IS NULL)")


def _with(*names: str, extra: str = "") -> str:
    ctes = [_decode_ctes(n) for n in names]
    if extra:
        ctes.append(extra)
    return "WITH " + ", ".join(ctes) + " "


_CURRENT = (
    "cur_customers AS (SELECT customer_id, email, notify_preference, state, "
    "event_time AS last_updated FROM customers "
    "QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1), "
    "cur_accounts AS (SELECT account_id, customer_id, message, event_time AS last_updated "
    "FROM accounts QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1), "
    "latest AS (SELECT account_id, seq, amount, event_time FROM transactions "
    "QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY event_time DESC, seq DESC) = 1)")

DECODE_CUSTOMERS_SQL = _with("customers") + "SELECT * FROM customers"
DECODE_ACCOUNTS_SQL = _with("accounts") + "SELECT * FROM accounts"
DECODE_TRANSACTIONS_SQL = _with("transactions") + "SELECT * FROM transactions"
DECODE_VISITS_SQL = _with("visits") + "SELECT * FROM visits"

REJECTED_MESSAGES_SQL = _with("customers", "accounts", "transactions", "visits") + " UNION ALL ".join(
    f"SELECT '{_LAYOUT[n][0]}' AS topic, seq, value, reason FROM {n}_checked WHERE reason IS NOT NULL"
    for n in ("customers", "accounts", "transactions", "visits"))

CURRENT_CUSTOMERS_SQL = _with("customers", extra=_CURRENT) + "SELECT * FROM cur_customers"
CURRENT_ACCOUNTS_SQL = _with("customers", "accounts", "transactions", extra=_CURRENT) + \
    "SELECT * FROM cur_accounts"
LATEST_TRANSACTION_SQL = _with("customers", "accounts", "transactions", extra=_CURRENT) + \
    "SELECT * FROM latest"

ACCOUNT_HISTORY_SQL = _with("transactions") + (
    "SELECT account_id, seq, amount, event_time, CAST(row_number() OVER "
    "(PARTITION BY account_id ORDER BY event_time DESC, seq DESC) AS INTEGER) AS newest_rank "
    "FROM transactions")

CUSTOMER_ACCOUNTS_SQL = _with("customers", "accounts", "transactions", extra=_CURRENT) + (
    "SELECT customer_id, list(account_id ORDER BY account_id) AS account_ids, "
    "CAST(count(*) AS INTEGER) AS account_count FROM cur_accounts GROUP BY customer_id")

RUNNING_TOTAL_SQL = _with("transactions") + (
    "SELECT seq, account_id, amount, CAST(sum(amount) OVER (PARTITION BY account_id ORDER BY seq "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total FROM transactions")

MOVING_AVERAGE_SQL = _with("transactions") + (
    "SELECT seq, account_id, amount, CAST(count(*) OVER w AS INTEGER) AS window_size, "
    "CAST(sum(amount) OVER w AS BIGINT) / CAST(count(*) OVER w AS DOUBLE) AS moving_average "
    "FROM transactions WINDOW w AS (PARTITION BY account_id ORDER BY seq "
    "ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)")

KEYED_SUM_SQL = _with("transactions") + (
    "SELECT account_id, CAST(sum(amount) AS BIGINT) AS total, count(*) AS message_count "
    "FROM transactions GROUP BY account_id")

KEYED_AVERAGE_SQL = _with("transactions") + (
    "SELECT account_id, CAST(sum(amount) AS BIGINT) / CAST(count(*) AS DOUBLE) AS average, "
    "count(*) AS message_count FROM transactions GROUP BY account_id")

GLOBAL_SUM_SQL = _with("transactions") + (
    "SELECT CAST(sum(amount) AS BIGINT) AS total, count(*) AS message_count FROM transactions")

GLOBAL_AVERAGE_SQL = _with("transactions") + (
    "SELECT CAST(sum(amount) AS BIGINT) / CAST(count(*) AS DOUBLE) AS average, "
    "count(*) AS message_count FROM transactions")

COUNT_WINDOW_SUM_SQL = _with("transactions") + (
    "SELECT CAST(g AS BIGINT) AS group_index, CAST(sum(amount) AS BIGINT) AS group_sum, "
    "min(seq) AS first_seq, max(seq) AS last_seq FROM (SELECT amount, seq, "
    "(row_number() OVER (ORDER BY seq) - 1) // 10 AS g FROM transactions) "
    "GROUP BY g HAVING count(*) = 10")

TOTAL_SUMMING_SQL = _with("accounts", "transactions") + (
    "SELECT CAST(g AS BIGINT) AS group_index, CAST(sum(v) AS BIGINT) AS group_sum, "
    "min(seq) AS first_seq, max(seq) AS last_seq, "
    "'Total Sum: ' || CAST(CAST(sum(v) AS BIGINT) AS VARCHAR) AS line "
    "FROM (SELECT v, seq, (row_number() OVER (ORDER BY seq) - 1) // 10 AS g FROM "
    "(SELECT seq, account_id AS v FROM accounts UNION ALL SELECT seq, account_id FROM transactions)) "
    "GROUP BY g HAVING count(*) = 10")


def _visit_windows(time_col: str) -> str:
    start = f"to_timestamp(floor(epoch({time_col}) / 30) * 30)"
    return _with("visits") + (
        f"SELECT {start} AS window_start, {start} + INTERVAL 30 SECOND AS window_end, "
        "CAST(sum(visit_count) AS BIGINT) AS visit_total, "
        "CAST(sum(visit_count) AS BIGINT) / CAST(count(*) AS DOUBLE) AS visit_average, "
        f"count(*) AS message_count FROM visits GROUP BY {start}")


VISIT_WINDOWS_SQL = _visit_windows("arrival_time")
VISIT_TOTALS_SQL = ("SELECT window_start, window_end, visit_total FROM ("
                    + VISIT_WINDOWS_SQL + ")")
VISIT_AVERAGES_SQL = ("SELECT window_start, window_end, visit_average FROM ("
                      + VISIT_WINDOWS_SQL + ")")
EVENT_TIME_WINDOWS_SQL = ("SELECT window_start, window_end, visit_total, message_count FROM ("
                          + _visit_windows("event_time") + ")")

ENRICHED_TRANSACTIONS_SQL = _with("accounts", "transactions") + (
    "SELECT t.seq, t.account_id, t.amount, t.event_time, a.customer_id AS owner_customer_id, "
    "a.message AS account_message, a.event_time AS account_event_time "
    "FROM transactions t ASOF LEFT JOIN accounts a "
    "ON t.account_id = a.account_id AND t.seq > a.seq")

UNRESOLVED_TRANSACTIONS_SQL = _with("accounts", "transactions") + (
    "SELECT t.seq, t.account_id, t.amount, t.event_time, "
    "EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id AND a.seq > t.seq) "
    "AS resolved_later FROM transactions t WHERE NOT EXISTS "
    "(SELECT 1 FROM accounts a WHERE a.account_id = t.account_id AND a.seq < t.seq)")

_SCORED = (
    "q AS (SELECT a.customer_id, count(*) AS n FROM cur_accounts a JOIN latest l "
    "ON a.account_id = l.account_id WHERE l.amount > 50 GROUP BY a.customer_id)")

VALUE_RULE_SQL = _with("customers", "accounts", "transactions", extra=_CURRENT + ", " + _SCORED) + (
    "SELECT c.customer_id, c.notify_preference, CAST(coalesce(q.n, 0) AS INTEGER) "
    "AS qualifying_accounts, CASE WHEN c.notify_preference AND coalesce(q.n, 0) >= 1 "
    "THEN 'HIGH' ELSE 'LOW' END AS value FROM cur_customers c LEFT JOIN q USING (customer_id)")

CUSTOMER_VALUE_SNAPSHOT_SQL = ("SELECT customer_id, value FROM (" + VALUE_RULE_SQL + ")")

_PROVENANCE = (
    "prov AS (SELECT a.customer_id, a.account_id, c.last_updated AS customer_time, "
    "a.last_updated AS account_time, l.event_time AS transaction_time, c.notify_preference, l.amount, "
    "CASE WHEN a.last_updated > l.event_time AND a.last_updated > c.last_updated THEN 'ACCT' "
    "WHEN l.event_time > a.last_updated AND l.event_time > c.last_updated THEN 'TRAN' "
    "ELSE 'CUST' END AS update_source FROM cur_accounts a "
    "JOIN cur_customers c ON a.customer_id = c.customer_id "
    "JOIN latest l ON a.account_id = l.account_id), "
    "prov2 AS (SELECT *, CASE update_source WHEN 'ACCT' THEN account_time "
    "WHEN 'TRAN' THEN transaction_time ELSE customer_time END AS provenance_time FROM prov)")

UPDATE_PROVENANCE_SQL = _with("customers", "accounts", "transactions",
                              extra=_CURRENT + ", " + _PROVENANCE) + (
    "SELECT customer_id, account_id, customer_time, account_time, transaction_time, "
    "update_source, provenance_time FROM prov2")

CUSTOMER_VALUE_AGGREGATE_SQL = _with("customers", "accounts", "transactions",
                                     extra=_CURRENT + ", " + _PROVENANCE) + (
    "SELECT customer_id, CASE WHEN bool_or(notify_preference AND amount > 50) THEN 'HIGH' "
    "ELSE 'LOW' END AS value, "
    "arg_max(update_source, (greatest(customer_time, account_time, transaction_time), account_id)) "
    "AS update_source, "
    "arg_max(provenance_time, (greatest(customer_time, account_time, transaction_time), account_id)) "
    "AS last_updated FROM prov2 GROUP BY customer_id")

THREE_WAY_JOIN_SQL = _with("customers", "accounts", "transactions", extra=_CURRENT) + (
    "SELECT c.customer_id, c.notify_preference, c.last_updated AS customer_event_time, "
    "a.account_id, a.last_updated AS account_event_time, t.amount AS transaction_amount, "
    "t.event_time AS transaction_event_time FROM cur_customers c "
    "JOIN cur_accounts a ON c.customer_id = a.customer_id "
    "JOIN transactions t ON a.account_id = t.account_id")

LOOKUP_CUSTOMERS_SQL = _with("customers", "accounts", "transactions", extra=_CURRENT) + (
    "SELECT * FROM cur_customers WHERE customer_id IN (SELECT customer_id FROM accounts)")

LOOKUP_ACCOUNTS_SQL = _with("customers", "accounts", "transactions", extra=_CURRENT) + (
    "SELECT * FROM cur_accounts WHERE account_id IN (SELECT account_id FROM transactions)")

# Per-event scores by the same two keyed passes, written with full-partition
# windows: per account, owner and latest (event_time, seq) before and after each
# event; per customer, the running count of qualifying accounts.
_CHANGES = (
    "ev AS (SELECT seq, account_id, customer_id AS owner, NULL::TIMESTAMP AS t, NULL::BIGINT AS s, "
    "NULL::INTEGER AS amount, 'ACCT' AS src, event_time FROM accounts UNION ALL "
    "SELECT seq, account_id, NULL, event_time, seq, amount, 'TRAN', event_time FROM transactions), "
    "ev2 AS (SELECT *, CASE WHEN t IS NULL THEN NULL ELSE "
    "epoch_us(t)::HUGEINT * 10000000000000000000 + s END AS k FROM ev), "
    "st AS (SELECT *, "
    "last_value(owner IGNORE NULLS) OVER (PARTITION BY account_id ORDER BY seq "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner_now, "
    "last_value(owner IGNORE NULLS) OVER (PARTITION BY account_id ORDER BY seq "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS owner_before, "
    "arg_max(amount, k) OVER (PARTITION BY account_id ORDER BY seq "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS latest_now, "
    "arg_max(amount, k) OVER (PARTITION BY account_id ORDER BY seq "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM ev2), "
    "st2 AS (SELECT *, CAST(coalesce(latest_now > 50, false) AS INTEGER) AS qa, "
    "CAST(coalesce(latest_before > 50, false) AS INTEGER) AS qb FROM st), "
    "deltas AS (SELECT seq, owner_before AS customer_id, -qb AS delta, 0 AS adj, true AS silent, "
    "src, event_time FROM st2 WHERE owner_before IS NOT NULL AND owner_before <> owner_now "
    "UNION ALL SELECT seq, owner_now, qa - CASE WHEN owner_before = owner_now THEN qb ELSE 0 END, "
    "CASE WHEN src = 'TRAN' THEN CAST(amount > 50 AS INTEGER) - qa ELSE 0 END, false, src, event_time "
    "FROM st2 WHERE owner_now IS NOT NULL), "
    "cev AS (SELECT seq, customer_id, delta, adj, silent, src, event_time, NULL::BOOLEAN AS notify "
    "FROM deltas UNION ALL SELECT seq, customer_id, 0, 0, false, 'CUST', event_time, "
    "notify_preference FROM customers), "
    "cst AS (SELECT *, sum(delta) OVER w AS qual, last_value(notify IGNORE NULLS) OVER w AS notify_now "
    "FROM cev WINDOW w AS (PARTITION BY customer_id ORDER BY seq "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
    "changes AS (SELECT seq, customer_id, CASE WHEN notify_now AND qual + adj > 0 THEN 'HIGH' "
    "ELSE 'LOW' END AS value, src AS update_source, event_time AS last_updated FROM cst "
    "WHERE NOT silent AND notify_now IS NOT NULL)")

CUSTOMER_VALUE_CHANGES_SQL = _with("customers", "accounts", "transactions", extra=_CHANGES) + \
    "SELECT * FROM changes"

STORED_CUSTOMER_VALUE_SQL = _with("customers", "accounts", "transactions", extra=_CHANGES) + (
    "SELECT customer_id, value, update_source, last_updated FROM changes "
    "QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1")

# Per-event account profiles: ownership ranges from consecutive account rows,
# then each owned account's latest transaction as of the event by an as-of join
# on a per-account running latest.
_PROFILES = (
    "ver AS (SELECT account_id, customer_id, seq AS start, "
    "lead(seq) OVER (PARTITION BY account_id ORDER BY seq) AS stop FROM accounts), "
    "run AS (SELECT account_id, seq, "
    "arg_max(amount, epoch_us(event_time)::HUGEINT * 10000000000000000000 + seq) OVER w AS amt, "
    "arg_max(event_time, epoch_us(event_time)::HUGEINT * 10000000000000000000 + seq) OVER w AS et "
    "FROM transactions WINDOW w AS (PARTITION BY account_id ORDER BY seq "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))")


def _profiles_sql(source: str) -> str:
    own_amount = "r.amt"
    own_time = "r.et"
    extra_join = ""
    if source == "TRAN":
        own_amount = "CASE WHEN o.account_id = tx.account_id THEN tx.amount ELSE r.amt END"
        own_time = "CASE WHEN o.account_id = tx.account_id THEN tx.event_time ELSE r.et END"
        extra_join = "JOIN transactions tx ON tx.seq = o.seq "
    return _with("customers", "accounts", "transactions",
                 extra=_CHANGES + ", " + _PROFILES + ", "
                 f"trig AS (SELECT seq, customer_id FROM changes WHERE update_source = '{source}'), "
                 "owned AS (SELECT t.seq, t.customer_id, v.account_id FROM trig t JOIN ver v "
                 "ON v.customer_id = t.customer_id AND v.start <= t.seq "
                 "AND (v.stop IS NULL OR t.seq < v.stop))") + (
        f"SELECT o.seq, o.customer_id, o.account_id, {own_amount} AS latest_amount, "
        f"{own_time} AS latest_event_time FROM owned o "
        "ASOF LEFT JOIN run r ON o.account_id = r.account_id AND o.seq >= r.seq "
        f"{extra_join}"
        "UNION ALL SELECT seq, customer_id, NULL, NULL, NULL FROM trig "
        "WHERE seq NOT IN (SELECT seq FROM owned)")


VALUE_ON_CUSTOMER_SQL = _profiles_sql("CUST")
VALUE_ON_ACCOUNT_SQL = _profiles_sql("ACCT")
VALUE_ON_TRANSACTION_SQL = _profiles_sql("TRAN")

OWNER_MOVES_SQL = _with("accounts") + (
    "SELECT seq, account_id, previous_customer_id, customer_id, event_time FROM ("
    "SELECT seq, account_id, customer_id, event_time, lag(customer_id) OVER "
    "(PARTITION BY account_id ORDER BY seq) AS previous_customer_id FROM accounts) "
    "WHERE previous_customer_id IS NOT NULL AND previous_customer_id <> customer_id")

LATE_TRANSACTIONS_SQL = _with("transactions") + (
    "SELECT seq, account_id, amount, event_time, latest_event_time, "
    "(epoch_us(latest_event_time) - epoch_us(event_time)) / 1000000.0 AS lag_seconds FROM ("
    "SELECT *, arg_max(event_time, epoch_us(event_time)::HUGEINT * 10000000000000000000 + seq) "
    "OVER (PARTITION BY account_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) "
    "AS latest_event_time, max(epoch_us(event_time)::HUGEINT * 10000000000000000000 + seq) "
    "OVER (PARTITION BY account_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) "
    "AS k FROM transactions) "
    "WHERE k IS NOT NULL AND k > epoch_us(event_time)::HUGEINT * 10000000000000000000 + seq")

TRANSACTION_PROCESSING_SQL = _with("accounts", "transactions") + (
    "SELECT t.seq, t.account_id, t.amount, t.event_time, "
    "CAST(sum(t.amount) OVER (PARTITION BY t.account_id ORDER BY t.seq ROWS BETWEEN UNBOUNDED "
    "PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total, "
    "CAST(sum(t.amount) OVER w AS BIGINT) / CAST(count(*) OVER w AS DOUBLE) AS average_last_50, "
    "a.customer_id AS owner_customer_id, a.message AS account_message "
    "FROM transactions t ASOF LEFT JOIN accounts a ON t.account_id = a.account_id AND t.seq > a.seq "
    "WINDOW w AS (PARTITION BY t.account_id ORDER BY t.seq ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)")

# Raw-line checks, one field at a time.
_TXN_SPLIT = "WITH s AS (SELECT seq, value, " + _SPLIT + " AS f FROM txn_feed) "

SPLIT_FIELDS_SQL = _TXN_SPLIT + (
    "SELECT seq, f AS fields, CAST(len(f) AS INTEGER) AS field_count FROM s")

PARSED_INTEGERS_SQL = _TXN_SPLIT + (
    f"SELECT seq, f[1] AS account_text, f[2] AS amount_text, {_int('f[1]')} AS account_id, "
    f"{_int('f[2]')} AS amount FROM s WHERE len(f) >= 2")

PARSED_LOCAL_TIMES_SQL = _TXN_SPLIT + (
    f"SELECT seq, f[-1] AS time_text, {_local('f[-1]')} AS event_time FROM s WHERE len(f) >= 1")

PARSED_FLAGS_SQL = ("WITH s AS (SELECT seq, " + _SPLIT + " AS f FROM cust_feed) "
                    "SELECT seq, f[3] AS flag_text, coalesce(lower(f[3]) = 'true', false) "
                    "AS notify_preference FROM s WHERE len(f) >= 3")

PARSED_INSTANTS_SQL = ("WITH s AS (SELECT seq, " + _SPLIT + " AS f FROM visit_feed) "
                       f"SELECT seq, f[-1] AS time_text, {_instant('f[-1]')} AS event_time "
                       "FROM s WHERE len(f) >= 1")

EPOCH_TIMES_SQL = _with("transactions") + (
    "SELECT seq, event_time, CAST(floor(epoch_us(event_time) / 1000) AS BIGINT) AS event_millis, "
    "CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT) AS event_seconds FROM transactions")

VISIT_COUNTS_SQL = _with("visits") + "SELECT seq, visit_count FROM visits"

TAGGED_EVENTS_SQL = _with("customers", "accounts", "transactions") + (
    "SELECT seq, 'CUST' AS update_source, customer_id AS key_id, event_time AS last_updated "
    "FROM customers UNION ALL SELECT seq, 'ACCT', account_id, event_time FROM accounts "
    "UNION ALL SELECT seq, 'TRAN', account_id, event_time FROM transactions")

MERGED_RAW_SQL = ("SELECT seq, 'acct_feed' AS topic, arrival_time, value FROM acct_feed "
                  "UNION ALL SELECT seq, 'txn_feed', arrival_time, value FROM txn_feed")

RAW_TRANSACTIONS_SQL = "SELECT seq, topic_partition, topic_offset, arrival_time, value FROM txn_feed"

TRANSACTION_HISTORY_SQL = _with("transactions") + (
    "SELECT seq, account_id, amount, event_time AS last_updated FROM transactions")

KEYED_STREAM_SQL = _with("transactions") + (
    "SELECT seq, account_id, CAST(sum(amount) OVER (PARTITION BY account_id ORDER BY seq ROWS "
    "BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total, "
    "CAST(sum(amount) OVER w AS BIGINT) / CAST(count(*) OVER w AS DOUBLE) AS average_last_50 "
    "FROM transactions WINDOW w AS (PARTITION BY account_id ORDER BY seq "
    "ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)")

CUSTOM_MEASURE_SQL = _with("transactions") + (
    "SELECT account_id, CAST(sum(amount) AS BIGINT) AS amount_total, "
    "CAST(count(*) AS BIGINT) AS row_measure_total FROM transactions GROUP BY account_id")

RESOLVED_TRIGGERS_SQL = _with("customers", "accounts", "transactions", extra=_CHANGES) + (
    "SELECT seq, update_source, customer_id FROM changes")

_LATEST_ACCOUNTS = ("SELECT account_id, seq, customer_id, message, event_time FROM accounts "
                    "QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1")

LATEST_ACCOUNT_STATE_SQL = _with("accounts") + _LATEST_ACCOUNTS

ACCOUNT_STATE_SQL = _with("accounts") + (
    "SELECT account_id, customer_id, message, event_time FROM (" + _LATEST_ACCOUNTS + ")")

NAMED_ACCOUNT_STATE_SQL = _with("accounts", "transactions") + (
    "SELECT * FROM (" + _LATEST_ACCOUNTS + ") WHERE account_id IN "
    "(SELECT account_id FROM transactions)")

REJECT_COUNTS_SQL = _with("customers", "accounts", "transactions", "visits") + " UNION ALL ".join(
    f"SELECT '{_LAYOUT[n][0]}' AS topic, reason, count(*) AS rejected_rows, "
    f"count(*) / (SELECT count(*) FROM {_LAYOUT[n][0]}) AS rejected_share "
    f"FROM {n}_checked WHERE reason IS NOT NULL GROUP BY reason"
    for n in ("customers", "accounts", "transactions", "visits"))

ALL_VERSIONS_JOIN_SQL = _with("customers", "accounts", "transactions") + (
    "SELECT c.customer_id, c.notify_preference, c.event_time AS customer_event_time, "
    "a.account_id, a.event_time AS account_event_time, t.amount AS transaction_amount, "
    "t.event_time AS transaction_event_time FROM customers c "
    "JOIN accounts a ON a.customer_id = c.customer_id "
    "JOIN transactions t ON t.account_id = a.account_id")

CUSTOMER_VALUE_DRIFT_SQL = (
    "SELECT s.customer_id, s.value AS stored_value, n.value AS snapshot_value, s.update_source, "
    "s.last_updated FROM (" + STORED_CUSTOMER_VALUE_SQL + ") s JOIN ("
    + CUSTOMER_VALUE_SNAPSHOT_SQL + ") n USING (customer_id) WHERE s.value <> n.value")


def _as_of(sql: str) -> str:
    """The same statement over only the rows that arrived before 2026-03-09T00:00:00Z."""
    for topic in ("cust_feed", "acct_feed", "txn_feed"):
        sql = sql.replace(f"FROM {topic})", f"FROM {topic} WHERE arrival_time < "
                          "TIMESTAMPTZ '2026-03-09 00:00:00+00')")
    return sql


CUSTOMER_VALUE_AS_OF_SQL = _as_of(CUSTOMER_VALUE_SNAPSHOT_SQL)

ACCOUNT_ACTIVITY_SQL = _with("accounts", "transactions") + (
    ", moved AS (SELECT account_id, customer_id <> lag(customer_id) OVER "
    "(PARTITION BY account_id ORDER BY seq) AS m FROM accounts), "
    "m AS (SELECT account_id, count(*) FILTER (WHERE m) AS owner_changes FROM moved GROUP BY account_id), "
    "t AS (SELECT account_id, min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival, "
    "count(*) AS n, CAST(sum(amount) AS BIGINT) AS total FROM transactions GROUP BY account_id) "
    "SELECT account_id, first_arrival, last_arrival, coalesce(n, 0) AS transaction_count, "
    "coalesce(total, 0) AS transaction_total, coalesce(owner_changes, 0) AS owner_changes "
    "FROM t FULL JOIN m USING (account_id)")

DAILY_STATEMENTS_SQL = _with("transactions") + (
    ", d AS (SELECT DISTINCT account_id, CAST(event_time AS DATE) AS day FROM transactions) "
    "SELECT d.account_id, d.day, "
    "CAST(coalesce(sum(amount) FILTER (WHERE CAST(event_time AS DATE) < day), 0) AS BIGINT) AS opening_total, "
    "count(*) FILTER (WHERE CAST(event_time AS DATE) = day) AS transaction_count, "
    "CAST(sum(amount) FILTER (WHERE CAST(event_time AS DATE) = day) AS BIGINT) AS day_total, "
    "CAST(sum(amount) AS BIGINT) AS closing_total FROM d JOIN transactions t "
    "ON t.account_id = d.account_id AND CAST(event_time AS DATE) <= day GROUP BY d.account_id, d.day")

CUSTOMER_TURNOVER_SQL = (
    "SELECT owner_customer_id AS customer_id, count(*) AS transaction_count, "
    "CAST(sum(amount) AS BIGINT) AS transaction_total, count(DISTINCT account_id) AS account_count "
    "FROM (" + ENRICHED_TRANSACTIONS_SQL + ") WHERE owner_customer_id IS NOT NULL GROUP BY 1")

CUSTOMER_VALUE_HISTORY_SQL = _with("customers", "accounts", "transactions", extra=_CHANGES) + (
    ", arrived AS (SELECT seq, arrival_time, 'CUST' AS src FROM cust_feed UNION ALL "
    "SELECT seq, arrival_time, 'ACCT' FROM acct_feed UNION ALL SELECT seq, arrival_time, 'TRAN' FROM txn_feed), "
    "runs AS (SELECT c.*, arrival_time, count(*) FILTER (WHERE value = 'LOW') OVER "
    "(PARTITION BY customer_id ORDER BY c.seq) AS lows FROM changes c "
    "JOIN arrived r ON r.seq = c.seq AND r.src = c.update_source), "
    "highs AS (SELECT customer_id, lows, min(seq) AS from_seq, min(arrival_time) AS from_time "
    "FROM runs WHERE value = 'HIGH' GROUP BY customer_id, lows) "
    "SELECT h.customer_id, from_seq, l.seq AS to_seq, from_time, l.arrival_time AS to_time FROM highs h "
    "LEFT JOIN runs l ON l.customer_id = h.customer_id AND l.value = 'LOW' AND l.lows = h.lows + 1")

RESENT_MESSAGES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS topic, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS copies, value "
    f"FROM {t} WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1"
    for t in ("cust_feed", "acct_feed", "txn_feed", "visit_feed"))

CUSTOMER_VERSIONS_SQL = _with("customers") + (
    ", described AS (SELECT *, {'e': email, 'n': notify_preference, 's': state} AS details FROM customers), "
    "compared AS (SELECT *, lag(details) OVER (PARTITION BY customer_id ORDER BY seq) AS former FROM described) "
    "SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, email, notify_preference, state, seq AS from_seq, "
    "lead(seq) OVER w AS to_seq, arrival_time AS from_time, lead(arrival_time) OVER w AS to_time "
    "FROM compared WHERE former IS DISTINCT FROM details WINDOW w AS (PARTITION BY customer_id ORDER BY seq)")

CUSTOMER_GROUPS_SQL = _with("accounts").replace("WITH", "WITH RECURSIVE", 1) + (
    ", owned AS (SELECT DISTINCT account_id, customer_id FROM accounts), "
    "links AS (SELECT DISTINCT a.customer_id, b.customer_id AS other FROM owned a JOIN owned b USING (account_id)), "
    "reached AS (SELECT * FROM links UNION SELECT r.customer_id, l.other FROM reached r JOIN links l ON l.customer_id = r.other) "
    "SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id")

UNUSUAL_TRANSACTIONS_SQL = _with("transactions") + (
    ", recent AS (SELECT *, count(*) OVER w AS n, sum(CAST(amount AS HUGEINT)) OVER w AS s, "
    "sum(CAST(amount AS HUGEINT) * amount) OVER w AS q FROM transactions "
    "WINDOW w AS (PARTITION BY account_id ORDER BY seq ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)) "
    "SELECT seq, account_id, amount, event_time, s / 50 AS previous_mean, sqrt(CAST(50 * q - s * s AS DOUBLE)) / 50 AS previous_deviation "
    "FROM recent WHERE n = 50 AND (50 * CAST(amount AS HUGEINT) - s) * (50 * CAST(amount AS HUGEINT) - s) > 9 * (50 * q - s * s)")

HOURLY_ACTIVITY_SQL = _with("customers", "accounts", "transactions", "visits") + (
    ", arrived AS (SELECT arrival_time FROM customers UNION ALL SELECT arrival_time FROM accounts "
    "UNION ALL SELECT arrival_time FROM transactions UNION ALL SELECT arrival_time FROM visits), "
    "hours AS (SELECT unnest(generate_series(date_trunc('hour', min(arrival_time)), max(arrival_time), INTERVAL 1 HOUR)) AS h FROM arrived), "
    "v AS (SELECT date_trunc('hour', arrival_time) AS h, sum(visit_count) AS visits FROM visits GROUP BY 1), "
    "t AS (SELECT date_trunc('hour', arrival_time) AS h, count(*) AS n, sum(amount) AS total, count(DISTINCT account_id) AS active FROM transactions GROUP BY 1), "
    "c AS (SELECT date_trunc('hour', first) AS h, count(*) AS n FROM (SELECT min(arrival_time) AS first FROM customers GROUP BY customer_id) GROUP BY 1), "
    "a AS (SELECT date_trunc('hour', first) AS h, count(*) AS n FROM (SELECT min(arrival_time) AS first FROM accounts GROUP BY account_id) GROUP BY 1) "
    "SELECT hours.h AS hour_start, CAST(coalesce(visits, 0) AS BIGINT) AS visit_total, coalesce(t.n, 0) AS transaction_count, "
    "CAST(coalesce(total, 0) AS BIGINT) AS transaction_total, coalesce(active, 0) AS active_accounts, coalesce(c.n, 0) AS new_customers, "
    "coalesce(a.n, 0) AS new_accounts FROM hours LEFT JOIN v USING (h) LEFT JOIN t USING (h) LEFT JOIN c USING (h) LEFT JOIN a USING (h)")

CUSTOMERS_BY_STATE_SQL = (
    "SELECT upper(trim(c.state, ' ')) AS state, count(*) AS customers, count(*) FILTER (WHERE value = 'HIGH') AS high_customers, "
    "CAST(coalesce(sum(transaction_total), 0) AS BIGINT) AS transaction_total "
    "FROM (" + CURRENT_CUSTOMERS_SQL + ") c JOIN (" + CUSTOMER_VALUE_SNAPSHOT_SQL + ") v USING (customer_id) "
    "LEFT JOIN (" + CUSTOMER_TURNOVER_SQL + ") t USING (customer_id) GROUP BY 1")
