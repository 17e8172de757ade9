import math

from pyspark.sql import functions as F

from tillwatch.llm.mixing import mix_sources, poisson_draw, poisson_steps

SCHEMA = "doc_id long, text string, source string, copies int, rate double"


def plain_draw(rate, u):
    k, total = 0, math.exp(-rate)
    term = total
    while total < u:
        k += 1
        term *= rate / k
        total += term
    return k


def test_inverts_the_poisson_distribution(table):
    cases = [(r, u) for r in (0.0, 0.01, 0.5, 1.0, 3.7, 40.0, 600.0) for u in (1e-9, 0.2, 0.5, 0.77, 0.999999)]
    got = table(cases, "rate double, u double").select("rate", "u", poisson_draw(poisson_steps(F.col("rate")), F.col("u")))
    for rate, u, k in got.collect():
        assert k == (plain_draw(rate, u) if rate else 0)


def test_meets_target_weights_and_keeps_rows(table):
    rows = [(i, f"text {i}", "big" if i % 10 else "small", 5, None) for i in range(20_000)]
    rows += [(30_000 + i, None, None, None, 1.0) for i in range(2000)] + [(i, "left out", "other", 1, 1.0) for i in range(50)]
    df = table(rows, SCHEMA)
    weights = table([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 0.0)], "name string, weight double")
    mix = mix_sources(df, weights, total=16_000).collect()
    counts = {s: sum(r["source"] == s for r in mix) for s in ("big", "small", None, "other")}
    assert counts["other"] == 0
    for source, want in (("big", 4000), ("small", 8000), (None, 4000)):
        assert abs(counts[source] - want) < 6 * math.sqrt(want)
    assert {tuple(r) for r in mix} <= set(rows)
    assert sorted(map(tuple, mix), key=repr) == sorted(map(tuple, mix_sources(df, weights, total=16_000).collect()), key=repr)
    # Shuffled globally: neither half of the mix leans towards low ids.
    ids = [r["doc_id"] for r in mix if r["source"] == "big"]
    halves = [sum(ids[: len(ids) // 2]) / (len(ids) // 2), sum(ids[len(ids) // 2:]) / (len(ids) - len(ids) // 2)]
    assert abs(halves[0] - halves[1]) < 1000


def test_high_rates_are_poisson_too(table):
    df = table([(i, "rare", "rare", 1, None) for i in range(400)], SCHEMA)
    counts = [r["count"] for r in mix_sources(df, total=400 * 300).groupBy("doc_id").count().collect()]
    mean = sum(counts) / 400
    variance = sum((c - mean) ** 2 for c in counts) / 399
    assert abs(mean - 300) < 6 * math.sqrt(300 / 400)
    assert 200 < variance < 420


def test_empty_table(table):
    assert mix_sources(table([], SCHEMA)).collect() == []
