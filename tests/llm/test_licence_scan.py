import random

import pytest

from tillwatch.llm.licence_scan import LicenceAutomaton, licensed_documents, scan_licences
from tillwatch.llm.licence_texts import PHRASES, TEMPLATES
from tillwatch.llm.words import split_words


def plain_words(text):
    words = split_words(text)
    return words.text(0, len(words)).split(" ") if len(words) else []


def plain_phrases(text):
    words = plain_words(text)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({x for _, x in places})


@pytest.mark.parametrize("seed", range(3))
def test_matching_statistics_equal_brute_force(seed):
    rnd = random.Random(seed)
    make = lambda n: " ".join(rnd.choices(["a", "b", "c"], k=n))
    templates = [("x", make(12)), ("y", make(9)), ("z", make(9))]
    automaton = LicenceAutomaton({"a b": "p", "b a b": "q"}, templates)
    known = [plain_words(t) for t in ("a b", "b a b", *[t for _, t in templates])]
    text = " ".join(rnd.choices(["a", "b", "c", "d"], weights=[5, 5, 5, 1], k=300))
    words = plain_words(text)
    got = {place: length for place, _, length in automaton.matching(split_words(text).hashes)}
    runs = {tuple(k[i:j]) for k in known for i in range(len(k)) for j in range(i + 1, len(k) + 1)}
    for place in range(1, len(words) + 1):
        want = max((n for n in range(1, min(place, 12) + 1) if tuple(words[place - n:place]) in runs), default=0)
        assert got.get(place, min(want, 1)) == want
    pairs = sum(words[i:i + 2] == ["a", "b"] for i in range(len(words)))
    triples = sum(words[i:i + 3] == ["b", "a", "b"] for i in range(len(words)))
    assert automaton.scan(text)["n_base"] == pairs + triples


def test_phrases_and_templates(table):
    rnd = random.Random(9)
    pool = "the MIT License, apache general PUBLIC license under gnu é mit-license x1".split()
    texts = [" ".join(rnd.choices(pool, k=rnd.randrange(0, 60))) for _ in range(60)]
    texts += [None, "", "License", "word " * 300_000 + "MIT license"]
    df = table([(i, t, "clash", 0.5) for i, t in enumerate(texts)], "doc_id long, text string, labels string, score double")
    for r in scan_licences(df).collect():
        assert tuple(r)[1:6] == plain_phrases(texts[r["doc_id"]])
        assert set(r["base_labels"]) <= set(r["labels"]) and 0 <= r["score"] <= 1
    assert scan_licences(df.limit(0)).collect() == []


def test_changed_licence_text_is_covered():
    automaton = LicenceAutomaton(PHRASES, TEMPLATES)
    label, text = TEMPLATES[0]
    words = text.split()
    changed = "Some prose before. " + " ".join(words[:40] + ["ACME", "Corp"] + words[43:120] + words[128:]) + " And after."
    got = automaton.scan(changed)
    assert (got["labels"], got["base_labels"]) == ([label], [])
    assert got["score"] > 0.85 and got["spans"][0]["start"] == 3
    assert automaton.scan(" ".join(words[:30]))["labels"] == []
    assert automaton.scan("Licensed under CC BY-NC 4.0.")["labels"] == ["cc"]


@pytest.mark.parametrize("label, first, last", [("mit", "The above copyright", "of the Software."), ("bsd", "Redistributions of source", "disclaimer.")])
def test_licence_text_without_a_long_sentence(label, first, last):
    text = next(" ".join(t.split()) for name, t in TEMPLATES if name == label and first.lower() in " ".join(t.lower().split()))
    start = text.lower().index(first.lower())
    stop = text.lower().index(last.lower().rstrip("."), start) + len(last)
    assert len(split_words(text[start:stop])) > 15
    rest = text[:start] + text[stop:]
    got = LicenceAutomaton(PHRASES, TEMPLATES).scan(rest)
    assert [s["label"] for s in got["spans"]] == [label]
    assert got["spans"][0]["cover"] == pytest.approx(len(split_words(rest)) / len(split_words(text)), abs=0.02)


@pytest.mark.parametrize("label, text", TEMPLATES)
def test_licences_are_told_apart(label, text):
    got = LicenceAutomaton(PHRASES, TEMPLATES).scan(f"Some prose before. {text} And after.")
    assert got["labels"] == [label] and got["score"] == 1


def test_query_joins_labels(spark, table, tmp_path):
    table([(1, "MIT License or Apache License")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = licensed_documents(spark, str(tmp_path)).first()
    assert (got["base_labels"], got["labels"], got["first_word"], got["last_word"]) == ("apache,mit", "apache,mit", 0, 3)
