import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillwatch.llm.chat_format import TEMPLATE, NotATurn, format_conversations, round_trips

SCHEMA = "conv_id long, turn long, role string, text string, part string, whole int"
PIECES = st.lists(st.sampled_from(["<|im_start|>", "<|im_end|>\n", "<|im_sep|>", "</s>", "[INST]", "<", "[", "\\", "|im_end|>", "s>", "é", "\n", "user"]))


@given(st.lists(st.tuples(PIECES.map("".join), PIECES.map("".join))))
def test_any_turns_come_back(turns):
    rendered = [TEMPLATE.render(turn) for turn in turns]
    formatted = "".join(r[0] for r in rendered)
    assert TEMPLATE.parse(formatted) == turns
    for (text, start, end), (_, source) in zip(rendered, turns):
        assert TEMPLATE.unescape(text[start:end]) == source
        assert "</s>" not in text and text.count("<|im_end|>") == 1


def test_rejects_what_is_no_turn():
    for text in ("hello", "<|im_start|>user<|im_sep|>", "<|im_start|>user<|im_sep|></s><|im_end|>\n"):
        with pytest.raises(NotATurn):
            TEMPLATE.parse(text)


def joined(df):
    texts = {}
    for r in df.orderBy("part").collect():
        texts[r["conv_id"]] = texts.get(r["conv_id"], "") + r["formatted"]
    return texts


def test_parts_join_to_conversations(table):
    rows = [(c, t, "assistant" if t % 2 else "user", f"text {t}", "clash", 1) for c in range(40) for t in range(c % 7 + 1)]
    rows += [(7, 100 + t, "user", "y" * 500, None, None) for t in range(200)]
    rows += [(None, None, None, None, None, None)] * 2
    cut = format_conversations(table(rows, SCHEMA), part_chars=2000)
    assert cut.groupBy("conv_id").count().where("count > 40").count() == 1
    want = {}
    for conv, turn, role, text, *_ in rows:
        want[conv] = want.get(conv, "") + TEMPLATE.render((role or "", text or ""))[0]
    assert joined(cut) == want
    for r in cut.where("whole").collect():
        assert r["formatted"] == want[r["conv_id"]]
    learned = [r["formatted"][p["start"]:p["end"]] for r in cut.collect() for p in r["learned"]]
    assert sorted(learned) == sorted(r[3] for r in rows if r[2] == "assistant")


def test_empty_table(table):
    assert round_trips(table([], SCHEMA)).collect() == []
