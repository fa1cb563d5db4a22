"""The dialogues are made up for the tests."""

import pytest

from chronodim.llm.perspectives import CLOSE, OPEN, rotate_perspectives
from chronodim.llm.queries import chat_perspectives

TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hé 𝄞"), (1, 3, "eve", None),
    (1, 4, "ann", "Bye"), (1, 4, "ann", "Bye"), (1, None, None, "lost"), (2, 0, "system", "Alone"),
    (None, 0, "ann", "where"),
]


def _rows(spark, turns, **options):
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    return rotate_perspectives(df, **options).collect()


def test_every_participant_is_the_assistant_once(spark):
    rows = {(r.conv_id, r.speaker): r for r in _rows(spark, TURNS) if r.part == 0}
    assert set(rows) == {(1, "ann"), (1, "bob"), (1, "eve"), (None, "ann")}
    ann = rows[1, "ann"]
    assert ann.text == (
        f"{OPEN}system\nBe kind.{CLOSE}{OPEN}assistant\nHi{CLOSE}{OPEN}user name=bob\nHé 𝄞{CLOSE}"
        f"{OPEN}user name=eve\n{CLOSE}{OPEN}assistant\nBye{CLOSE}"
    )
    said = {k: [r.text[s.start : s.end] for s in r.loss_spans] for k, r in rows.items()}
    assert said[1, "ann"] == ["Hi" + CLOSE, "Bye" + CLOSE]
    assert said[1, "bob"] == ["Hé 𝄞" + CLOSE]
    assert said[1, "eve"] == [CLOSE]


def test_turns_without_a_number_or_speaker(spark):
    lost = [r for r in _rows(spark, TURNS) if r.part and r.conv_id == 1]
    assert [r.speaker for r in sorted(lost)] == ["ann", "bob", "eve"]
    assert {r.text for r in lost} == {f"{OPEN}user name=unknown\nlost{CLOSE}"}


def _rendered(turns, speaker, own=True):
    """Text and loss spans of one example, in plain Python."""
    text, spans = "", []
    for _, role, said in turns:
        name = "assistant" if role == speaker else "system" if role == "system" else f"user name={role or 'unknown'}"
        text += f"{OPEN}{name}\n"
        end = len(text) + len(said or "") + len(CLOSE)
        if own and role == speaker:
            spans.append((len(text), end))
        text += (said or "") + CLOSE
    return text, spans


@pytest.mark.parametrize("step", [1, 1_000])
def test_later_parts_begin_with_the_system_turn_and_what_came_before(spark, step):
    """Also where turn numbers are far apart."""
    told = [(0, "system", "Be brief.")] + [(n * step, "ab"[n % 2], f"t{n} 𝄞") for n in range(1, 100)]
    parts = _rows(spark, [(1, *t) for t in told] * 2, turns_per_example=7, context_turns=3)
    for speaker in "ab":
        own = sorted((r for r in parts if r.speaker == speaker), key=lambda r: r.part)
        assert [r.part for r in own] == list(range(len(own))) and len(own) > 7
        at = 0
        for r in own:
            context = [told[0], *told[max(at - 3, 1) : at]] if at else []
            before, _ = _rendered(context, speaker, own=False)
            text, spans = _rendered(told[at : at + r.n_turns], speaker)
            assert r.text == before + text
            assert [tuple(s) for s in r.loss_spans] == [(a + len(before), b + len(before)) for a, b in spans]
            assert r.n_context == len(context) and r.n_turns < 14
            at += r.n_turns
        assert at == len(told)
    assert _rows(spark, []) == []


def test_conversations_match_a_plain_rendering(spark, small_dir):
    dialogues = {}
    for r in spark.read.parquet(f"{small_dir}/conversations.parquet").select("conv_id", "turn", "role", "text").distinct().collect():
        dialogues.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    expected = {
        (name, speaker): _rendered(sorted(turns), speaker)
        for name, turns in dialogues.items() for speaker in {role for _, role, _ in turns} - {"system", None}
    }
    found = chat_perspectives(spark, small_dir).collect()
    assert {(r.conv_id, r.speaker): (r.text, [tuple(s) for s in r.loss_spans]) for r in found} == expected
    assert len(found) == len(expected)


def test_rows_without_a_conversation_stand_alone(spark):
    """Made-up rows: two share a turn number, one has none."""
    rows = _rows(spark, [(None, 0, "ann", "a"), (None, 0, "bob", "b"), (None, None, "ann", "c"), (None, 1, None, "d")])
    assert sorted((r.speaker, r.text) for r in rows) == [
        (speaker, f"{OPEN}assistant\n{text}{CLOSE}") for speaker, text in [("ann", "a"), ("ann", "c"), ("bob", "b")]
    ]
