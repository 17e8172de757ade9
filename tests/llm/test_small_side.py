from tillwatch.llm.small_side import small_side


def test_both_ways_join_alike(table):
    left = table([(i % 7, i) for i in range(100)], "k long, v long")
    right = table([(i, f"n{i}") for i in range(5)], "k long, name string")
    results = [sorted(map(tuple, left.join(small_side(right, most), "k", "left").collect())) for most in (10, 2)]
    assert results[0] == results[1] and len(results[0]) == 100
