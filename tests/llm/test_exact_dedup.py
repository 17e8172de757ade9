import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tillwatch.llm.exact_dedup import duplicate_groups

SCHEMA = "doc_id long, text string, keep_id string, digest string, word long"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=repr)


def test_groups_equal_texts(table):
    head = "x" * 100
    texts = ["a", "a", "b", "", None, head + "1", head + "2", head + "1", "é", "é", "long " * 200_000, "a ", "A"]
    rows = [(i, t, "clash", "clash", 7) for i, t in enumerate(texts)]
    rows += [(None, "a", None, None, None), (None, "nobody", None, None, None), (3, "", "clash", "clash", 7)]
    df = table(rows, SCHEMA)
    got = duplicate_groups(df, carry=[F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha")])
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "sha"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows)


def test_large_group_of_copies(table):
    df = table([(i, "same" if i % 3 else f"own {i}", None, None, None) for i in range(3000)], SCHEMA)
    got = duplicate_groups(df).groupBy("kept").count().collect()
    assert {r["kept"]: r["count"] for r in got} == {True: 1001, False: 1999}


def test_empty_table(table):
    assert duplicate_groups(table([], SCHEMA)).collect() == []
