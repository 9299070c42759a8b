"""Scores of repeat purchases: what they may look at, how well they rank, and shops without a history."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from shopflow.operators import repurchase

AS_OF = datetime(2023, 10, 3)
SCHEMA = "customer_id long, order_id long, order_created_at timestamp_ntz"


@pytest.fixture(scope="module")
def shop():
    """Two items per order; half of the customers order about every month, the others about once a year."""
    rng = np.random.default_rng(8)
    rows = []
    for customer in range(600):
        gap, at = (30, 400)[customer % 2], AS_OF - timedelta(days=900)
        while (at := at + timedelta(days=rng.exponential(gap))) < AS_OF + timedelta(days=90):
            rows += [(customer, len(rows), at)] * 2
    return rows


def scores(spark, rows, days=90):
    orders = repurchase.customer_orders(spark.createDataFrame(rows, SCHEMA)).cache()
    model = repurchase.train_repurchase(orders, AS_OF, days)
    return model, repurchase.score_repurchase(model, repurchase.order_history(orders, AS_OF, days))


def test_frequent_customers_rank_first_and_chances_add_up(spark, shop):
    _, scored = scores(spark, shop)
    rows = scored.collect()
    before = {c: {o for customer, o, at in shop if customer == c and at < AS_OF} for c in range(600)}
    after = {customer for customer, _, at in shop if at >= AS_OF}
    assert {r.customer_id: (r.orders, r.ordered) for r in rows} == {c: (len(o), c in after) for c, o in before.items() if o}
    quality = repurchase.score_quality(scored).first()
    assert abs(quality.expected / quality.ordered - 1) < 0.15
    yes, no = (np.array([r.probability for r in rows if r.ordered is wanted]) for wanted in (True, False))
    pairs = (yes[:, None] > no).mean() + (yes[:, None] == no).mean() / 2
    assert quality.ranked_right == pytest.approx(pairs) and pairs > 0.85


def test_later_orders_leave_the_chances_alone(spark, shop, tmp_path):
    model, scored = scores(spark, shop)
    chances = {r.customer_id: r.probability for r in scored.collect()}
    blind = {r.customer_id: r.probability for r in scores(spark, [row for row in shop if row[2] < AS_OF])[1].collect()}
    assert blind == pytest.approx(chances, abs=1e-6)
    model.save(f"{tmp_path}/model")
    orders = repurchase.customer_orders(spark.createDataFrame(shop, SCHEMA))
    again = repurchase.score_repurchase(PipelineModel.load(f"{tmp_path}/model"), repurchase.order_history(orders, AS_OF, 90))
    assert {r.customer_id: r.probability for r in again.collect()} == pytest.approx(chances, abs=1e-12)


@pytest.mark.parametrize("rows", [[], [(1, 1, AS_OF - timedelta(days=3))], [(1, 1, AS_OF - timedelta(days=120)), (2, 2, AS_OF)]])
def test_young_shops(spark, rows):
    _, scored = scores(spark, rows)
    found = scored.collect()
    assert len(found) == sum(at < AS_OF for *_, at in rows) and all(0 <= r.probability <= 1 for r in found)
    assert repurchase.score_quality(scored).first().ranked_right is None
