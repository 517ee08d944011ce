"""Hard negatives against a comparison with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import negatives
from tickerlake.llm.negatives import Bucket, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int"


def plain_negatives(rows, is_anchor, positives=5, wanted=10, low=30, high=90):
    rows = [r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [np.array([math.floor(256 * x) for x in np.float32(r[1])], np.int64) for r in rows]
    out = set()
    for anchor, vector in zip(rows, whole):
        if is_anchor(anchor[0]):
            ranked = sorted((-int(vector @ v), r[0], r[2]) for r, v in zip(rows, whole) if r[0] != anchor[0] and len(v) == len(vector))
            for score, positive, _ in [r for r in ranked if r[2] == anchor[2]][:positives]:
                near = [r for r in ranked if r[2] != anchor[2] and low * -score <= 100 * -r[0] <= high * -score][:wanted]
                out |= {(anchor[0], positive, i, r[1], -score, -r[0]) for i, r in enumerate(near, 1)}
    return out


def rows_around_centres(n, seed=0):
    """Vectors near few directions and of all lengths, so that ranges leave rows out."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 12)) * (rng.random((6, 12)) < 0.3)
    vectors = (centres[rng.integers(0, 6, n)] + rng.normal(scale=0.1, size=(n, 12))) * rng.lognormal(size=(n, 1))
    return [(i, v.tolist(), int(rng.integers(0, 3)), "id", 0) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("anchors, bucket", [(1 << 22, 4096), (600, 16)])
def test_every_negative_is_found(spark, monkeypatch, anchors, bucket):
    monkeypatch.setattr(negatives, "ANCHOR_NUMBERS", anchors)
    monkeypatch.setattr(negatives, "BUCKET_ROWS", bucket)
    rows = rows_around_centres(900)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    want = plain_negatives(rows, lambda i: i % 10 == 0)
    assert len(found) == len(want) > 2000 and set(map(tuple, found)) == want


def test_ranges_leave_out_only_rows_that_are_too_far():
    vectors = np.floor(256 * np.array([r[1] for r in rows_around_centres(600, 1)]))
    lengths = np.linalg.norm(vectors, axis=1)
    bucket = Bucket(np.arange(600), np.zeros(600, int), vectors, lengths)
    units, narrowed = vectors / lengths[:, None], 0
    for unit in units[:100]:
        for cosine in (0.2, 0.7, 0.95, 1):
            rows = bucket.feasible(unit, cosine)
            if rows is not None:
                narrowed += 1
                assert set(np.flatnonzero(units @ unit >= cosine)) <= set(rows.tolist())
    assert narrowed > 100


def test_odd_rows(spark):
    rows = [(i, [1.0, float(i % 4)], i % 2, "id", 0) for i in range(40)]
    rows += [(100, [1.0, None], 0, "id", 0), (101, [math.nan, 1.0], 1, "id", 0), (102, None, 1, "id", 0),
             (103, [math.inf, 1.0], 1, "id", 0), (104, [1.0, 1.0], None, "id", 0), (None, [1.0, 1.0], 1, "id", 0),
             (110, [1.0] * 3, 0, "id", 0), (120, [0.5] * 3, 0, "id", 0), (121, [0.4] * 3, 1, "id", 0), (130, [], 0, "id", 0),
             (131, [], 0, "id", 0), (132, [], 1, "id", 0), (140, [0.0, 0.0], 0, "id", 0), (141, [-1.0, -1.0], 0, "id", 0)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert set(map(tuple, found)) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(0, [1.0], 0, "", 0), (0, [1.0], 0, "", 0), (1, [1.0], 0, "", 0), (2, [0.5], 1, "", 0), (2, [0.5], 1, "", 0)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
