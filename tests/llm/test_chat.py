"""Formatted conversations read back as what went in."""

import hashlib
import random

from tillwise.llm import chat

# Made-up turns: control strings, backslashes and line breaks in texts and roles.
PIECES = ["\\", "<|", "<\\|", "<|turn|>", "<|end|>", "|>", "a", "é\n", " ", "<", "|", "<|part|>", "$1"]


def test_round_trip(spark):
    rng = random.Random(2)
    turns = {}
    for conv in range(40):
        for turn in range(rng.randint(1, 9)):
            text = "".join(rng.choices(PIECES, k=rng.randint(0, 8))) or None
            role = rng.choice(["user", "assistant", "assistant", None, "a<|text|>\nb"])
            turns.setdefault(conv, []).append((turn, role, text))
    turns[None] = [(0, "user", "no id"), (0, "user", "no id"), (None, "assistant", "first")]
    rows = [(c, *t, "x") for c, some in turns.items() for t in some]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, turns string")
    formatted = chat.format_conversations(frame)
    back = {r.conv_id: r for r in formatted.select("*", chat.read_turns(formatted["formatted"]).alias("said")).collect()}
    digests = {r.conv_id: r for r in chat.conversation_digests(frame).collect()}
    assert len(back) == len(digests) == len(turns)
    for conv, some in turns.items():
        order = sorted((-1 if n is None else n, role or "", text or "") for n, role, text in some)
        assert [(s.role, s.text) for s in back[conv].said] == [t[1:] for t in order]
        merged = sum(i == 0 or t[1] != order[i - 1][1] for i, t in enumerate(order))
        assert back[conv].formatted.count(chat.END) == merged
        learned = "".join(text for _, role, text in order if role == "assistant")
        assert digests[conv].loss_chars == len(learned)
        assert digests[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        said = "".join(f"{role}\n{text}\n" for _, role, text in order)
        assert digests[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert digests[conv].n_turns == len(order) and digests[conv].formatted_chars == len(back[conv].formatted)


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat.conversation_digests(empty).count() == 0
