"""Repair of rejected messages whose meaning is plain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.functions import parsing as P
from acctflow.operators import decode as D
from acctflow.sources import feeds

#: Integer fields at the start of each topic's lines.
INTEGERS = {feeds.CUSTOMERS: 1, feeds.ACCOUNTS: 2, feeds.TRANSACTIONS: 2, feeds.VISITS: 1}
WITHOUT_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"


def repaired_line(value: Column, topic: str) -> Column:
    """The line with what is plainly meant.

    Commas at the end go. In account lines the commas of an unprotected message become semicolons.
    Integers lose surrounding spaces and a fraction of zeros. A space between date and time becomes T,
    and a local time without offset gets Z; a visit's offset decides its instant, so it isn't guessed.
    """
    def repair(f: Column) -> Column:
        size = F.size(f)
        if topic == feeds.ACCOUNTS:
            message = F.array_join(F.slice(f, 3, F.greatest(size - 3, F.lit(0))), ";")
            f = F.when(size > 4, F.concat(F.slice(f, 1, 2), F.array(message), F.slice(f, -1, 1))).otherwise(f)

        def field(x: Column, i: Column) -> Column:
            number = F.regexp_replace(F.trim(x), r"\.0+$", "")
            time = F.regexp_replace(x, r"^(\d{4}-\d{2}-\d{2}) (\d)", "$1T$2")
            if topic != feeds.VISITS:
                time = F.when(time.rlike(WITHOUT_OFFSET), F.concat(time, F.lit("Z"))).otherwise(time)
            return F.when(i < INTEGERS[topic], number).when(i == D.LAYOUTS[topic].field_count - 1, time).otherwise(x)

        return F.array_join(F.transform(f, field), ",")

    return F.transform(F.array(P.split_fields(value)), repair)[0]


def recover_rejects(raw: DataFrame, topic: str) -> DataFrame:
    """The rejected rows of a feed with ``topic``, ``reason`` and, if the repaired line is accepted, ``recovered_value``."""
    rows = raw.join(D.rejected(raw, topic).select("topic", "seq", "reason"), "seq")
    repaired = rows.withColumn("value", repaired_line(F.col("value"), topic))
    accepted = D.with_decoding(repaired, topic).where(F.col("reason").isNull())
    return rows.join(accepted.select("seq", F.col("value").alias("recovered_value")), "seq", "left")
