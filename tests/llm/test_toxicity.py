import random

import numpy as np

from tillwatch.llm.toxicity import ExampleIndex, fit_examples, score_toxicity

SCHEMA = "doc_id long, text string, toxic int, score double, evidence string"
MILD = [f"plain{i}" for i in range(400)]
#: Made-up words that stand for abuse in these tests.
HARSH = ["grumblo", "grumbling", "snarkoid", "vexor"]


def labelled(rnd, n):
    rows = []
    for i in range(n):
        words = rnd.choices(MILD, k=rnd.randrange(5, 120))
        if toxic := i % 4 == 0:
            for w in rnd.choices(HARSH, k=2):
                words.insert(rnd.randrange(len(words)), w)
        rows.append((i, " ".join(words), int(toxic), None, None))
    return rows


def test_held_out_examples_and_odd_rows(table):
    rnd = random.Random(4)
    rows = labelled(rnd, 1200)
    odd = [(5000, None, None), (5001, "", None), (5002, "GRUMBLERS everywhere", None), (5003, "plain1 " * 200_000 + "vexor", 0)]
    docs = table(rows[900:] + [(*r, None, None) for r in odd], SCHEMA)
    training = table(rows[:900] + [(7000, "vexor plain1", None, None, None), (7001, "vexor", 5, None, None)], SCHEMA)
    got = {r["doc_id"]: r for r in score_toxicity(docs, fit_examples(training, training)).collect()}
    assert len(got) == 304
    wrong = [i for i, _, toxic, _, _ in rows[900:] if got[i]["predicted"] != toxic]
    assert len(wrong) <= 3
    assert [got[i]["predicted"] for i in range(5000, 5004)] == [0, 0, 1, 1]
    assert all(r["predicted"] == (r["score"] >= 0.5) and 0 <= r["score"] <= 1 for r in got.values())


def test_neighbours_equal_brute_force(table):
    index = fit_examples(*[table(labelled(random.Random(8), 900), SCHEMA)] * 2)
    assert index.blocks > 2
    matrix = np.zeros((len(index.ids), len(index.terms)))
    for term in range(len(index.terms)):
        posting = slice(index.offsets[term], index.offsets[term + 1])
        matrix[index.owner[posting], term] = index.weight[posting]
    assert np.allclose(np.linalg.norm(matrix, axis=1), 1)
    for text in ("vexor", "grumblo snarkoid plain3", "grumbling grumbling vexor", "nothing known"):
        positions, counts = index.vector(text)
        near, cosines = index.nearest(positions, counts)
        if len(positions):
            every = matrix[:, positions] @ index._weigh(positions, counts)
            assert np.allclose(cosines, np.sort(every)[::-1][: len(cosines)])
            assert np.allclose(every[near], cosines)
        else:
            assert len(near) == 0


def test_no_labels_and_empty_tables(table):
    docs = table([(1, "some text", None, None, None)], SCHEMA)
    assert [tuple(r)[:3] for r in score_toxicity(docs, fit_examples(docs, docs)).collect()] == [(1, 0.0, 0)]
    assert score_toxicity(docs.limit(0), fit_examples(docs, docs.limit(0))).collect() == []
    assert ExampleIndex([]).judge("text") == (0.0, [])


def test_copy_of_a_toxic_example_with_rare_words(table):
    rows = labelled(random.Random(6), 900)
    # Made-up abuse that no other example has.
    rare = " ".join(random.Random(7).choices(MILD, k=60)) + " blorptwit"
    training = table([*rows, (9000, rare, 1, None, None)], SCHEMA)
    got = score_toxicity(table([(1, rare, None, None, None)], SCHEMA), fit_examples(training, training)).first()
    assert got["predicted"] == 1 and got["evidence"][0] == "9000"


def test_texts_that_differ_by_one_insult(table):
    rnd = random.Random(9)
    clean = [" ".join(rnd.choices(MILD, k=60)) for _ in range(40)]
    # The same texts with a made-up insult, labelled toxic.
    rows = [(i, t, 0, None, None) for i, t in enumerate(clean)] + [(100 + i, f"{t} vexor", 1, None, None) for i, t in enumerate(clean)]
    df = table(rows + rows[:3], SCHEMA)
    index = fit_examples(df, df.distinct())
    assert len(index.ids) == 80
    got = {r["doc_id"]: r["predicted"] for r in score_toxicity(df, index).collect()}
    assert got == {r[0]: r[2] for r in rows}


def test_scores_say_how_often_a_label_is_right(table):
    rows = labelled(random.Random(10), 2400)
    index = fit_examples(*[table(rows[:1600], SCHEMA)] * 2)
    found = [(index.judge(text)[0], toxic) for _, text, toxic, *_ in rows[1600:]]
    # Brier score: 0 is perfect, always saying the base rate of a quarter gives 0.19.
    assert sum((score - toxic) ** 2 for score, toxic in found) / len(found) < 0.02
    for low, high in ((0, 0.2), (0.8, 1.01)):
        some = [(s, t) for s, t in found if low <= s < high]
        assert abs(sum(s for s, _ in some) - sum(t for _, t in some)) / len(some) < 0.05
