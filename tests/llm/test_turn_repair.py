import itertools
import random
import re

from tillwatch.llm.turn_repair import cheapest_edits, compress, judge_conversations, repair_conversations, repair_report

SCHEMA = "conv_id string, turn int, role string, text string, edits string, cost int"
GOOD = re.compile(r"(s?(ua)+)?\Z")
#: Symbols run over roles system, user, assistant, other and, within a role, over sound, useless, truncated.
SYMBOLS = "ABCDEFGHIJKL"


def cheapest(sequence):
    """All edits of a short sequence, tried one by one."""
    best = None
    options = []
    for symbol in sequence:
        role, fault = divmod(SYMBOLS.index(symbol), 3)
        extra = 5 * (fault == 2)
        options.append([(2, "D", "")] + ([] if fault == 1 else
                       [(extra, "K", "suax"[role]), (1 + extra, "R", "u"), (1 + extra, "R", "a")]))
    gaps = [(0, "", ""), (5, "I", "u"), (5, "I", "a"), (10, "II", "ua"), (10, "II", "au")]
    for edits in itertools.product(*options):
        for between in itertools.product(gaps, repeat=len(edits) + 1):
            steps = [between[0]] + [s for pair in zip(edits, between[1:]) for s in pair]
            if GOOD.match("".join(s[2] for s in steps)):
                found = sum(s[0] for s in steps), "".join(s[1] for s in steps)
                best = found if best is None else min(best, found)
    return best


def test_every_short_sequence():
    sequences = ["".join(s) for n in range(3) for s in itertools.product(SYMBOLS, repeat=n)]
    choose = random.Random(3)
    sequences += ["".join(choose.choices(SYMBOLS, k=3)) for _ in range(60)]
    want = [cheapest(s) for s in sequences]
    assert cheapest_edits(sequences, least_uses=2) == want
    assert cheapest_edits(sequences, least_uses=10**9) == want


def test_grammar_restores_the_sequences():
    choose = random.Random(4)
    sequences = ["".join(choose.choices("DGF", k=choose.randint(0, 60))) for _ in range(300)]
    short, rules = compress(sequences, 2)
    assert sum(map(len, short)) < sum(map(len, sequences)) / 3
    for symbol, pair in reversed(rules.items()):
        short = [s.replace(symbol, "".join(pair)) for s in short]
    assert short == sequences


def test_long_conversation():
    cost, edits = cheapest_edits(["DG" * 100_000 + "D"])[0]
    assert (cost, len(edits)) == (2, 200_001) and edits.count("D") == 1


def test_repairs_turns(table):
    rows = [
        ("a", 0, "user", "Hello.", "x", 1), ("a", 1, "assistant", "Hi!", "x", 1), ("a", 3, "assistant", "More.", "x", 1),
        ("a", 3, "assistant", "More.", "x", 1), ("b", None, None, None, None, None), (None, 1, "user", "Anyone?", None, None),
    ]
    df = table(rows, SCHEMA)
    judged = judge_conversations(df)
    assert {tuple(r) for r in judged.collect()} == {
        ("a", 1, 0, 1, 0, 2, 4, "KDKD"), ("b", 0, 1, 0, 0, 0, 2, "D"), (None, 0, 0, 0, 0, 0, 2, "D"),
    }
    repaired = repair_conversations(df, judged).collect()
    assert [tuple(r) for r in repaired] == [("a", "K", "user", "Hello."), ("a", "K", "assistant", "More.")]


def test_empty_tables(table):
    df = table([], SCHEMA)
    assert judge_conversations(df).collect() == []
    assert repair_report(df, df).collect() == []
    alone = repair_report(df, table([("x", 1, None, None, None, None)] * 2, SCHEMA)).collect()
    assert [tuple(r)[:-1] for r in alone] == [("x", 0, 0, 0, 0, 0, 0, "")]
