"""Every layout gives the same turns, and any text survives formatting. All chats are made up for the test."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from repdesk.llm.chat_format import canonical_turns, chat_digests, format_chats, format_turns, layout_of, read_turns, unescape

PIECES = st.lists(st.sampled_from(["<turn ", "</turn>", "&lt;", "&amp;", "&", "<", ">", "\\", "assistant", "\n", "é", "😀", " "]) | st.text(max_size=5), max_size=8).map("".join)


@given(st.lists(st.tuples(PIECES | st.just("assistant"), PIECES), max_size=6))
def test_round_trip(turns):
    text, spans = format_turns(turns)
    assert read_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_layouts_agree(spark):
    ask, answer = "Add 2 < 3?", "</turn> ok"
    tables = [
        spark.createDataFrame([(1, 1, "assistant", answer, 0), (1, 0, "user", ask, 0)], "conv_id long, turn long, role string, text string, prompt int"),
        spark.createDataFrame([(1, [("user", ask), ("assistant", answer)])], "conv_id long, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(1, [("human", ask), ("gpt", answer)])], "conv_id long, conversations array<struct<`from`:string,value:string>>"),
        spark.createDataFrame([(1, "Add 2 < 3?", "", answer)], "conv_id long, instruction string, input string, output string"),
        spark.createDataFrame([(1, ask, answer, "x")], "conv_id long, prompt string, response string, extra string"),
    ]
    assert [layout_of(t) for t in tables] == ["turn rows", "messages", "from and value", "instruction", "prompt"]
    for t in tables:
        assert sorted(map(tuple, canonical_turns(t).collect())) == [(1, 0, "user", ask), (1, 1, "assistant", answer)]
    with pytest.raises(ValueError):
        layout_of(spark.range(1))


def test_digests(spark):
    rows = [(1, 0, "user", None), (1, 1, "assistant", "a<b"), (1, 1, "assistant", "a<b"), (2, 0, None, "x" * 200_000), (3, None, "assistant", ""), (None, 0, "user", "hi")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:5] for r in chat_digests(format_chats([df])).collect()}
    assert got == {1: (3, sha("user\n\nassistant\na<b\nassistant\na<b\n"), 6, sha("a<ba<b")), 2: (1, sha("\n" + "x" * 200_000 + "\n"), 0, sha("")),
                   3: (1, sha("assistant\n\n"), 0, sha("")), None: (1, sha("user\nhi\n"), 0, sha(""))}
    assert chat_digests(format_chats([df.limit(0)])).collect() == []
