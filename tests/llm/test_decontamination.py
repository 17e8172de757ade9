import random
import re

import pytest

from tillwatch.llm.decontamination import contamination
from tillwatch.llm.words import split_words


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items):
    out = []
    for doc_id, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for item_id, item in items:
            own = plain_words(item)
            n = min(13, len(own))
            for s in range(len(own) - n + 1 if n else 0):
                for at in range(len(words) - n + 1):
                    if words[at:at + n] == own[s:s + n]:
                        hit.update(range(at, at + n))
                        found.add(str(item_id) if item_id is not None else None)
        ids = sorted(found - {None})
        out.append((doc_id, len(words), len(hit), ids, bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(table, seed):
    rnd = random.Random(seed)
    vocabulary = ["the", "Of", "é1", "run", "x"]
    text = lambda n: " ".join(rnd.choices(vocabulary, k=n))
    items = [(10 + i, text(rnd.choice([1, 3, 4, 5, 8, 13, 14, 30]) if i > 3 else 25)) for i in range(14)]
    items += [(10, items[2][1]), (None, text(40)), (99, items[0][1]), (70, ""), (71, None), (72, "--")]
    docs = [(i, text(rnd.randrange(0, 60))) for i in range(25)]
    docs += [(100, text(30) + ", " + items[0][1].upper() + "!" + text(600)), (101, items[1][1]), (101, items[1][1])]
    docs += [(102, None), (103, ""), (None, items[3][1] + " " + items[2][1]), (104, text(20) + "\n" + items[15][1])]
    got = contamination(
        table([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, item_id int, key int"),
        table([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int"),
    ).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(docs, items)


def test_empty_tables(table):
    docs = table([(1, "a b c")], "doc_id long, text string")
    items = table([], "item_id long, text string")
    assert [tuple(r) for r in contamination(docs, items).collect()] == [(1, 3, 0, [], False)]
    assert contamination(docs.limit(0), items).collect() == []


def test_words_and_their_hashes():
    text = "Don't STOP at 3.5 Éa\x00é—x " * 50
    words = split_words(text)
    plain = plain_words(text)
    assert words.text(0, len(words)).split(" ") == plain
    assert len(set(zip(plain, words.hashes.tolist(), strict=True))) == len(set(plain)) == len(set(words.hashes.tolist()))
    assert len(split_words(None)) == len(split_words("")) == 0
