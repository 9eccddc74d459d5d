"""The forecast beats the share of customers whose value stayed or changed before."""

import math

import pytest

from acctflow.plans import batch as B
from tests.feedrows import at, write_feeds


def test_forecast_beats_a_simple_guess(spark, data_root):
    base = f"{data_root}/sf0.1"
    value = lambda when: {r.customer_id: r.value == "HIGH" for r in B.customer_value_as_of(spark, base, when).collect()}
    before, now, later = (value(B.FORECAST_CUTOFF + n * B.FORECAST_HORIZON) for n in (-1, 0, 1))
    got = {r.customer_id: r for r in B.customer_value_forecast(spark, base).collect()}
    assert {c: r.value == "HIGH" for c, r in got.items()} == now and len(now) >= 1000
    share = {was: sum(now[c] for c in before if before[c] == was) / sum(before[c] == was for c in before) for was in (True, False)}

    def loss(chance):
        return -sum(math.log(chance(c) if later[c] else 1 - chance(c)) for c in now) / len(now)

    assert all(0 < r.probability < 1 for r in got.values())
    assert loss(lambda c: got[c].probability) < loss(lambda c: share[now[c]])


@pytest.mark.parametrize("customers", [[], [(1, f"1,a@x,True,NY,{at(1)}")]])
def test_too_little_to_learn_from(spark, tmp_path, customers):
    base = write_feeds(spark, str(tmp_path), {"cust_feed": customers})
    assert [(r.customer_id, r.value) for r in B.customer_value_forecast(spark, base).collect()] == [(1, "LOW")] * len(customers)
