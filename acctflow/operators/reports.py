"""Printed report lines and stored text forms, as built-in string expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.functions import formatting as fmt
from acctflow.functions import parsing as P

# Labels each job puts in front of its printed aggregates.
VISIT_TOTAL_LABEL = "Visits Total (30secs): "
VISIT_AVERAGE_LABEL = "Visits Average (30secs): "
RUNNING_TOTAL_LABEL = "Transaction Total: "
MOVING_AVERAGE_LABEL = "Transaction Last 50 Average: "
COUNT_WINDOW_LABEL = "Total Sum: "


def aggregate_report(windows: DataFrame) -> DataFrame:
    """Two lines per visit window, total and average, each listing the counts consumed (``inputs``)."""
    listed = fmt.bracket_list(F.col("inputs"))
    total = F.concat(F.lit(VISIT_TOTAL_LABEL + "Total: "), F.col("visit_total").cast("string"),
                     F.lit(" "), listed)
    average = F.concat(F.lit(VISIT_AVERAGE_LABEL + "Average: "), fmt.decimal3(F.col("visit_average")),
                       F.lit(" "), listed)
    return windows.select(
        "window_start",
        F.explode(F.array(F.struct(F.lit("total").alias("kind"), total.alias("line")),
                          F.struct(F.lit("average").alias("kind"), average.alias("line"))))
        .alias("r")).select("window_start", "r.kind", "r.line")


def keyed_report(key: str, label: str, kind: str, value_text, inputs=None):
    """``label(key) Kind: value [inputs]`` for keyed aggregates."""
    parts = [F.lit(label + "("), F.col(key).cast("string"), F.lit(f") {kind}: "), value_text]
    if inputs is not None:
        parts += [F.lit(" "), fmt.bracket_list(inputs)]
    return F.concat(*parts)


def record_report(enriched: DataFrame) -> DataFrame:
    """One record line per enriched transaction, the account shown as present or empty."""
    txn = F.concat(
        F.lit("TransactionMessage{accountId="), F.col("account_id").cast("string"),
        F.lit(", amount="), F.col("amount").cast("string"),
        F.lit(", eventTime="), fmt.iso_local_text(F.col("event_time")),
        F.lit(", eventTimeMillis="), P.epoch_millis(F.col("event_time")).cast("string"),
        F.lit("}"))
    acct = F.when(F.col("account_event_time").isNull(), F.lit("Optional.empty")).otherwise(F.concat(
        F.lit("Optional[AccountMessage{accountId="), F.col("account_id").cast("string"),
        F.lit(", customerId='"), F.col("owner_customer_id").cast("string"),
        F.lit("', message='"), F.col("account_message"),
        F.lit("', eventTime="), fmt.iso_local_text(F.col("account_event_time")),
        F.lit("}]")))
    return enriched.select("seq", F.concat(F.lit("TransactionJAccount{tm="), txn, F.lit(", am="),
                                           acct, F.lit("}")).alias("line"))


def export_customers(current_customers: DataFrame) -> DataFrame:
    """The current customers in stored text form: flag as 1/0, time as ISO UTC text."""
    return current_customers.select(
        "customer_id", "email",
        F.col("notify_preference").cast("int").alias("notify_flag"),
        "state", fmt.iso_utc_text(F.col("last_updated")).alias("last_updated_text"))


def import_customers(exported: DataFrame) -> DataFrame:
    """Read the stored text form back into the current customers table."""
    return exported.select(
        "customer_id", "email", (F.col("notify_flag") == 1).alias("notify_preference"),
        "state", P.parse_local_time(F.col("last_updated_text")).alias("last_updated"))


def transaction_report(metrics: DataFrame) -> DataFrame:
    """The printed lines of the transaction metrics job, two per transaction: ``seq``, ``kind``, ``line``.

    The average lists the amounts it covers (``inputs``). The total doesn't: its list is the
    account's whole history, which would make the output grow with the square of the input.
    """
    total = keyed_report("account_id", RUNNING_TOTAL_LABEL, "Total",
                         F.col("running_total").cast("string"))
    average = keyed_report("account_id", MOVING_AVERAGE_LABEL, "Average",
                           fmt.decimal3(F.col("average_last_50")), F.col("inputs"))
    return metrics.select("seq", F.explode(F.array(
        F.struct(F.lit("total").alias("kind"), total.alias("line")),
        F.struct(F.lit("average").alias("kind"), average.alias("line")))).alias("r")).select("seq", "r.*")


def with_sum_lines(groups: DataFrame) -> DataFrame:
    """Count-window sums plus the ``line`` printed for each."""
    return groups.withColumn("line", F.concat(F.lit(COUNT_WINDOW_LABEL), F.col("group_sum").cast("string")))
