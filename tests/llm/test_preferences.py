from feedlines.llm.preferences import format_preferences
from tests.llm.texts import all_of

SCHEMA = "conv_id long, turn int, role string, text string"
# Made-up chats.
SHARED = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"), (1, 3, "user", "Why?")]


def pairs(spark, chosen, rejected):
    got = format_preferences(spark.createDataFrame(chosen, SCHEMA), spark.createDataFrame(rejected, SCHEMA))
    return {r["conv_id"]: r for r in all_of(got)}


def learned(row, side):
    return [row[side][s["start"]:s["end"]] for s in row[f"{side}_spans"]]


def test_prompt_is_shared_once_and_replies_are_unmasked(spark):
    chosen = SHARED + [(1, 4, "assistant", "Because é."), (1, 5, "user", "Ok"), (1, 6, "assistant", "Bye")]
    row = pairs(spark, chosen[::-1], SHARED + [(1, 4, "assistant", "No.")])[1]
    assert row["prompt_turns"] == 4 and row["usable"]
    assert row["prompt"] == ("<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
                             "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\nWhy?<|im_end|>\n")
    assert learned(row, "chosen") == ["Because é.<|im_end|>\n", "Bye<|im_end|>\n"]
    assert learned(row, "rejected") == ["No.<|im_end|>\n"]
    assert row["rejected"] == "<|im_start|>assistant\nNo.<|im_end|>\n"


def test_odd_pairs(spark):
    chosen = SHARED + [(2, 0, "user", "a"), (3, None, None, None), (4, 0, "user", "x"), (None, 0, "user", "x")]
    rejected = SHARED + [(3, None, None, None), (3, 1, "assistant", "b"), (4, 0, "user", "y"), (5, 0, "assistant", "c")]
    got = pairs(spark, chosen, rejected)
    assert sorted(got) == [1, 2, 3, 4, 5] and not any(r["usable"] for r in got.values())
    assert {i: r["prompt_turns"] for i, r in got.items()} == {1: 4, 2: 0, 3: 1, 4: 0, 5: 0}
    assert got[1]["chosen"] == got[1]["rejected"] == got[3]["chosen"] == ""
    assert pairs(spark, [], []) == {}
