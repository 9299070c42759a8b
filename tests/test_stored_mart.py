"""Distributions, daily summaries, key chains and late changes against direct computations."""

from __future__ import annotations

import math
import os
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from shopflow.operators import keys, merge, summaries


@pytest.fixture(scope="module")
def mart(sf001):
    return pd.read_parquet(f"{sf001}/mart_snapshot.parquet")


def test_chains_of_key_changes_end_where_following_them_does(spark):
    """A chain of 300 changes, deletions, branches and circles."""
    rng = random.Random(1)
    changes = {i: i + 1 for i in range(300)} | {1000: 1001, 1001: None, 1002: 1000, 2000: 2000, 2001: 2002, 2002: 2003, 2003: 2002}
    changes |= {i: rng.choice([5, 1000, 2001, 9999]) for i in range(3000, 3050)}
    rows = {row.old_id: row for row in keys.final_keys(spark.createDataFrame(list(changes.items()), "old_id long, new_id long")).collect()}
    for old in changes:
        at, seen = old, set()
        while at in changes and at not in seen:
            seen.add(at)
            at = changes[at]
        circular = at in seen
        assert (rows[old].new_id, rows[old].circular) == ((old, True) if circular else (at, False))
    assert keys.final_keys(spark.createDataFrame([], "old_id long, new_id long")).count() == 0


def test_children_take_the_key_at_the_end_of_a_chain(spark):
    children = spark.createDataFrame([(1, 10), (2, 11), (3, 20), (4, 30), (5, None)], "id long, parent long")
    changes = [(10, 11), (11, 12), (20, 21), (21, None)]
    found = merge.cascade_keys(spark.createDataFrame(changes, "old_id long, new_id long"), children, "parent")
    assert sorted(map(tuple, found.collect())) == [(1, 12), (2, 12), (4, 30), (5, None)]
    with pytest.raises(ValueError, match="2 changed keys lead into a circle"):
        merge.cascade_keys(spark.createDataFrame([(1, 2), (2, 1)], "old_id long, new_id long"), children, "parent")


def test_long_chains_of_shared_values_form_one_group(spark):
    order = random.Random(2).sample(range(1, 401), 400)
    rows = [(key, f"v{place + step}") for place, key in enumerate(order) for step in (0, 1)] + [(900, "alone"), (901, None), (None, "v1")]
    found = {row.key: row.first for row in keys.linked_groups(spark.createDataFrame(rows, "key long, value string"), "key", "value").collect()}
    assert found == dict.fromkeys(order, 1) | {900: 900}
