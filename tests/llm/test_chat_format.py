"""Round trips of invented conversations whose texts hold the format's own marks."""

from __future__ import annotations

import hashlib
import random

from pretlake.llm.chat_format import conversation_digests, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(documents):
    rng = random.Random(1)
    bits = ["<|turn|>", "<|end|>", "<\\|", "<\\\\|next|>", "\\", "<", "|", "$1", "é", "\n", "<|text|>assistant", " ok ", "🙂"]
    rows = []
    for conv in range(40):
        for turn in range(rng.randint(1, 7)):
            text = rng.choice([None, "", "".join(rng.choice(bits) for _ in range(6))])
            rows.append((conv or None, turn, rng.choice(["user", "assistant", "assistant", None, "sys<|text|>"]), text))
    rows += rows[:2]
    found = {r.conv_id: r for r in conversation_digests(documents(rows, SCHEMA)).collect()}
    by_conv: dict = {}
    for conv, turn, role, text in rows:
        by_conv.setdefault(conv, []).append((turn, role or "", text or ""))
    assert set(found) == set(by_conv)
    for conv, turns in by_conv.items():
        turns.sort(key=lambda t: (t[0], t[1].encode(), t[2].encode()))
        said = "".join(t for _, role, t in turns if role == "assistant")
        r = found[conv]
        assert (r.n_turns, r.loss_chars) == (len(turns), len(said))
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert r.loss_sha256 == digest(said)


def test_same_role_is_merged(documents):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")]
    (r,) = format_conversations(documents(rows, SCHEMA)).collect()
    assert r.text == "<|turn|>user<|text|>a<|next|>b<|end|>\n<|turn|>assistant<|text|>c<|end|>\n"
    assert [p.text for p in r.pieces if p.learned] == ["c"]


def test_empty_table(documents):
    assert conversation_digests(documents([], SCHEMA)).collect() == []
