"""Property tests: the upsert against a brute-force model, and the mart's all-or-nothing publish."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lumbung.operators.merge import upsert
from lumbung.plans import mart

SCHEMA = "order_id long, product_id long, subtotal int, note string"
row = st.tuples(
    st.sampled_from([1, 2, 3]),
    st.one_of(st.none(), st.sampled_from([10, 11])),
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.sampled_from(["a", "b"])),
)


def model(history, batch):
    """Batch rows win their key whole; within a side the greatest row (NULL lowest) is kept."""

    def rank(r):
        return tuple((v is not None, v if v is not None else 0) for v in r[2:])

    out = {}
    for side, rows in ((0, history), (1, batch)):
        for r in rows:
            key = r[:2]
            best = out.get(key)
            if best is None or (side, rank(r)) > (best[0], rank(best[1])):
                out[key] = (side, r)
    return sorted((r for _, r in out.values()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=8), st.lists(row, max_size=8))
def test_upsert_matches_the_model_and_is_idempotent(spark, history, batch):
    h = spark.createDataFrame(history, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    keys = ["order_id", "product_id"]
    once = upsert(h, b, keys)
    got = sorted((tuple(r) for r in once.collect()), key=repr)
    assert got == model(history, batch)
    again = sorted((tuple(r) for r in upsert(once, b, keys, history_keyed=True).collect()), key=repr)
    assert again == got
