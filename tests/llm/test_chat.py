from daybatch.llm.chat import render_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int, prefix_a long"


def test_snapshots_of_longer_conversations_go(spark):
    """All turns are made up."""
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", "yes")]
    logs = {
        1: talk[:2], 2: talk, 3: talk, 4: talk[:3], 5: [*talk[:3], ("assistant", "no")], 6: talk[1:],
        7: [("user", None)], 8: [("user", "")], None: [("user", "hi"), (None, "x")],
    }
    rows = [(c, 10 * i, role, text, 0, 0) for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, rows[0], rows[-1]], SCHEMA)
    got = {r["conv_id"]: (r["n_turns"], r["text"]) for r in render_conversations(turns).collect()}
    assert set(got) == {2, 5, 6, 7, 8, None}
    assert got[2] == (4, "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in talk))
    assert got[None][0] == 2
    assert render_conversations(turns.limit(0)).collect() == []
