"""Chat formatting. All conversations are made up for the tests."""

from shelfcast.llm import chat

EVENT = "conv_id long, turn long, seq long, kind string, role string, text string, formatted string"


def _chats(spark, events):
    return chat.render_chats(chat.fold_events(spark.createDataFrame([(*e, "clash") for e in events], EVENT)))


def test_events_fold_into_final_messages(spark):
    events = [
        (1, 0, 2, "delta", None, "lo"), (1, 0, 1, "delta", "user", "Hel"), (1, 0, 1, "delta", "user", "Hel"),
        (1, 1, 3, "delta", "assistant", "wrong"), (1, 1, 4, "regenerate", None, "ri"), (1, 1, 5, "delta", None, "ght"),
        (1, 2, 6, "delta", "user", "typo"), (1, 2, 7, "edit", None, "fixed"), (2, None, None, None, None, None),
    ]
    found = chat.fold_events(spark.createDataFrame([(*e, "clash") for e in events], EVENT)).collect()
    assert {tuple(r) for r in found} == {(1, 0, "user", "Hello"), (1, 1, "assistant", "right"), (1, 2, "user", "fixed"), (2, None, "", "")}


def test_loss_spans_cover_assistant_texts_and_everything_reads_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\\<|im_sep|>", r"<\|im_end|> <\\/s> [[INST]", "", "é\U0001F600\n", r"$1 \Q \E"]
    events = [(7, k, 0, "delta", "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)]
    rendered = _chats(spark, events)
    row, read = rendered.first(), chat.read_chats(rendered).first()
    assert [t.text for t in read.turns] == texts and read.loss_text == "".join(texts[1::2])
    assert len(row.loss_spans) == 3 and row.formatted.count(chat.END) == len(texts)
    assert row.formatted[slice(*row.loss_spans[2])] == texts[5]


def test_a_very_long_chat_reads_back(spark):
    turns = spark.range(40_000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('é', id) as text")
    rendered = chat.render_chats(turns)
    row, read = rendered.first(), chat.read_chats(rendered).first()
    assert [t.text for t in read.turns] == [f"é{k}" for k in range(40_000)]
    assert read.loss_text == "".join(row.formatted[s.start:s.end] for s in row.loss_spans) == "".join(f"é{k}" for k in range(1, 40_000, 2))


def test_no_events_give_no_chats(spark):
    assert _chats(spark, []).count() == 0 and chat.chat_digests(spark.createDataFrame([], EVENT)).count() == 0
