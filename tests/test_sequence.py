"""The previous row within a key equals a plain lag window, under skew and any partition count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from auditline.operators.sequence import latest_before, previous_in_key
from auditline.session import session_conf


@pytest.mark.parametrize("parts,seed", [(1, 1), (3, 2), (7, 3), (16, 4)])
def test_equals_lag_window(spark, parts, seed):
    rng = random.Random(seed)
    # A third of the rows share key "hot".
    rows = [("hot" if rng.random() < 0.34 else f"k{rng.randrange(20)}", i) for i in rng.sample(range(10_000), 600)]
    df = spark.createDataFrame(rows, "k STRING, o BIGINT")
    got = {(r.k, r.o): r.prev for r in previous_in_key(df, "k", "o", "prev", num_partitions=parts).collect()}
    want = {
        (r.k, r.o): r.prev
        for r in df.withColumn("prev", F.lag("o").over(Window.partitionBy("k").orderBy("o"))).collect()
    }
    assert got == want


def test_latest_before_equals_plain_search(spark):
    """A key with most rows and versions, ties, null keys and times, in many small ranges."""
    rng = random.Random(6)
    key = lambda: rng.choice([1, 1, 1, 1, 2, 3, None])
    versions = [(key(), rng.choice([None, *range(40)]), rng.randrange(3), i) for i in range(300)]
    rows = [(i, key(), rng.choice([None, *range(-3, 45)])) for i in range(400)]
    with session_conf(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        got = latest_before(
            spark.createDataFrame(rows, "id INT, k INT, at INT"), spark.createDataFrame(versions, "k INT, at INT, batch INT, n INT"), "k", "at", ["batch"], "v"
        ).collect()
    assert len(got) == len(rows)
    for r in got:
        fits = [(at, batch) for k, at, batch, _ in versions if k is not None and k == r.k and at is not None and r["at"] is not None and at <= r["at"]]
        assert (r.v is None) == (not fits) and (not fits or (r.v["at"], r.v.batch) == max(fits))
        assert r.v is None or (r.v.k, r.v["at"], r.v.batch) == versions[r.v.n][:3]
