import pytest
from tillwatch.operators import thresholds as thr

ELBOW = [
    ([100, 40, 35, 10], 2),
    ([100, 90, 10], 1),
    ([100, 50, 25], 3),
    ([100, 70, 60], 2),
    ([100, 0, 0], 3),
    ([100], 1),
]


@pytest.mark.parametrize("n,threshold,flagged", [(1, 9.0, 0), (2, 7.0, 1), (3, 7.0, 1), (2000, 1.0, 4)])
def test_nth_largest(spark, n, threshold, flagged):
    df = spark.createDataFrame([(d,) for d in [9.0, 7.0, 7.0, 4.0, 1.0]], "distance double")
    assert thr.nth_largest(df, n).first()["threshold"] == threshold
    row = thr.thresholds_at_ranks(df, [n]).first()
    assert row["threshold"] == threshold and row["flagged"] == flagged


def test_several_ranks_in_one_pass(spark):
    rows = [(name, float(d)) for name, top in (("a", 50), ("b", 3)) for d in range(top) for _ in range(2)]
    df = spark.createDataFrame(rows, "model_name string, distance double").repartition(5)
    got = {tuple(r) for r in thr.nth_largest_each(df, {"a": 4, "b": 100}).collect()}
    assert got == {("a", 4, 48.0), ("b", 100, 0.0)}
    with pytest.raises(Exception, match="no distances"):
        thr.nth_largest_each(df, {"a": 1, "c": 1}).collect()


def test_threshold_needs_rows(spark):
    df = spark.createDataFrame([], "distance double")
    with pytest.raises(Exception):
        thr.nth_largest(df, 5).collect()
