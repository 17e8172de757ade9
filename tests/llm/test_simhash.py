import random

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwatch.llm.simhash import codeword_indices, fingerprint, fuzzy_keys, near_duplicates, near_pairs


def plain_fingerprint(text):
    """Bit by bit, from the definition."""
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (value >> 63 << 64)


@given(st.text("aBcÉé ", max_size=60))
def test_fingerprint_follows_its_definition(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_white_space_is_ascii_only():
    assert fingerprint("a\tb\x0bc\r\n") == fingerprint(" a b c")
    assert fingerprint("a b") != fingerprint("a b")
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_every_word_is_near_its_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 5000)
    index = codeword_indices(words)
    assert index.min() >= 0 and index.max() < 4096
    flipped = words ^ (1 << np.random.default_rng(2).integers(0, 23, 5000))
    assert (codeword_indices(flipped) == index[:, :1]).any(axis=1).all()


@settings(max_examples=300)
@given(st.integers(-(2**63), 2**63 - 1), st.lists(st.integers(0, 63), max_size=3))
def test_close_fingerprints_share_a_key(print_, flips):
    value = np.array([print_], np.int64)
    other = value.copy()
    for b in set(flips):
        other = (other.view(np.uint64) ^ np.uint64(1 << b)).view(np.int64)
    assert set(fuzzy_keys(value, True)[0]) & set(fuzzy_keys(other, False)[0])


def test_pairs_equal_brute_force(table):
    rnd = random.Random(3)
    prints = {rnd.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(6):
            prints.add(p ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(1, 5))))
    prints = sorted(p - (p >> 63 << 64) for p in prints)
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    got = near_pairs(table([(p,) for p in prints], "p long")).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_groups_copies_and_odd_rows(table):
    base = " ".join(f"word{i}" for i in range(800))
    rows = [(5, base), (2, base), (9, base.replace("word400", "other")), (7, None), (8, ""), (3, "lonely"), (None, base)]
    df = table([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, component string, print int")
    got = {(r["doc_id"], r["component_id"]) for r in near_duplicates(df).collect()}
    assert got == {(5, 2), (2, 2), (9, 2), (7, 7), (8, 7), (3, 3), (None, 2)}
    assert near_duplicates(df.limit(0)).collect() == []
