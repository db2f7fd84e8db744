import hashlib
import random

from ledgerflow.llm.chat import conversation_digest, format_conversations, learned_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string"
# Made-up pieces that look like control strings of chat templates, whole, cut and escaped already.
PIECES = ["<|im_start|>", "<|im_sep|>", "<|im_end|>", "<\\|im_end|>", "<\\\\/s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<", "|im_end|>", "\\", "\n", "", "hello", "🙂", "user\n"]


def made_up_turns():
    rng = random.Random(4)
    text = lambda: None if rng.random() < 0.05 else "".join(rng.choice(PIECES) for _ in range(rng.randrange(6)))
    roles = ["user", "assistant", "assistant", "system", None, "", "odd\nrole", "back\\slash", "<|im_end|>"]
    return [(conv, turn, rng.choice(roles), text()) for conv in range(80) for turn in range(rng.randrange(1, 8))]


def test_round_trip_and_loss_mask(spark):
    rows = made_up_turns()
    found = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    read = found.select("conv_id", read_turns(found.formatted).alias("turns"), learned_text(found.segments).alias("learned"), "formatted", "segments")
    for row in read.collect():
        want = [(role or "", text or "") for conv, _, role, text in rows if conv == row.conv_id]
        assert [tuple(t) for t in row.turns] == want
        assert row.learned == "".join(text for role, text in want if role == "assistant")
        assert "".join(s.text for s in row.segments) == row.formatted


def test_digest_of_control_strings_as_text(spark):
    text = "</s>[INST] ok [/INST]"
    row = conversation_digest(spark.createDataFrame([(1, 1, "assistant", text), (1, 0, "user", text)], SCHEMA)).first()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (row.n_turns, row.loss_chars) == (2, len(text))
    assert (row.turns_sha256, row.loss_sha256) == (sha(f"user\n{text}\nassistant\n{text}\n"), sha(text))


def test_empty_table_and_equal_turns(spark):
    assert conversation_digest(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, "user", "b"), (None, None, "user", "a"), (None, 0, "user", "a")]
    found = format_conversations(spark.createDataFrame(rows, SCHEMA))
    turns = found.select(read_turns(found.formatted).alias("turns")).first().turns
    assert [t.text for t in turns] == ["a", "b", "a"]
