import random

import numpy as np
import pytest

from tillwatch.llm.language_id import WIDTHS, WINDOW, identify_languages, train_network, windows_of

WORDS = {
    "en": "the house was with them and that this from which of there".split(),
    "de": "das haus ist nicht und der schön über eine zwischen durch".split(),
    "fr": "la maison est très près être avec pour une déjà français".split(),
}
SCHEMA = "doc_id long, text string, lang string, score double, found int"


def texts(rnd, n, length):
    return [(" ".join(rnd.choices(WORDS[lang], k=rnd.randrange(4, length))), lang) for lang in WORDS for _ in range(n)]


def test_learns_languages_and_defines_odd_rows(table):
    rnd = random.Random(1)
    training = table([(i, t, lang, 0.0, 1) for i, (t, lang) in enumerate(texts(rnd, 120, 80))] + [(9999, "xyz", None, 0.0, 1)], SCHEMA)
    held = texts(rnd, 60, 150) + [("das haus und " * 30_000, "de")]
    odd = [(None, "und"), ("", "und"), ("12 ³ 5%—!", "und")]
    docs = table([(i, t, None, None, None) for i, (t, _) in enumerate(held + odd)], SCHEMA)
    got = {r["doc_id"]: r for r in identify_languages(docs, training).collect()}
    assert len(got) == len(held) + len(odd)
    right = sum(got[i]["lang_pred"] == lang for i, (_, lang) in enumerate(held))
    assert right >= 0.97 * len(held)
    assert got[len(held) - 1]["lang_pred"] == "de"
    for i in range(len(held), len(got)):
        assert (got[i]["lang_pred"], got[i]["score"]) == ("und", 0.0)
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_without_labels_every_text_is_unknown(table):
    docs = table([(1, "the house", None, 0.0, 1)], SCHEMA)
    assert [tuple(r) for r in identify_languages(docs, docs).collect()] == [(1, "und", 0.0)]
    assert identify_languages(docs.limit(0), docs).collect() == []


def test_responses_equal_a_plain_convolution():
    windows = windows_of("Über den Fluß " * 40)
    net = train_network(windows, ["a", "b"] * len(windows), epochs=0)
    for width, table, got in zip(WIDTHS, net.tables, net.responses(windows), strict=True):
        for at in (0, 17, WINDOW - width):
            want = sum(table[j, windows[1, at + j]] for j in range(width))
            assert got[1, at] == pytest.approx(np.asarray(want), abs=1e-6)
