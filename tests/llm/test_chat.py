"""Round-trip tests for chat formatting. All turns and attachments are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from itertools import product

from snapwatch.llm.chat import (
    PARTS_SCHEMA,
    audit_formatted_conversations,
    format_conversations,
    text_to_parts,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_multiset

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "</turn>",
    "<",
    "|image|>",
    "\n",
    "[",
    "]",
    ": ",
    "\U0001f9ea",
    "$1",
]


def format_rows(spark, rows: list[tuple], **options):
    turns_df = with_conflicting_columns(table(spark, TURNS_SCHEMA, rows)).withColumn(
        "parts", text_to_parts("text")
    )
    return format_conversations(turns_df, **options)


def expected_digests(rows: list[tuple]) -> Counter:
    expected = Counter()
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        assistant_text = "".join(
            text for _, _, role, text in turns if role == "assistant"
        )
        transcript_hash, assistant_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        )
        expected[
            conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash
        ] += 1
    return expected


def parsed_digests(formatted_df) -> Counter:
    return collect_multiset(
        audit_formatted_conversations(formatted_df).drop("formatted_chars")
    )


def test_escapes_template_markers_in_text_and_roles(spark):
    texts = [
        "".join(fragments)
        for n in (1, 2, 3)
        for fragments in product(TEXT_FRAGMENTS, repeat=n)
    ]
    rows = [
        (i % 7, i, "assistant" if i % 3 else texts[-i], text)
        for i, text in enumerate(texts)
    ]
    result_df = format_rows(spark, rows)
    assert parsed_digests(result_df) == expected_digests(rows)
    for row in result_df.collect():
        assert row.text.count("###") == row.text.count("</turn>") == row.n_turns
        assert "<|" not in row.text


def test_round_trips_nulls_ties_duplicates_and_long_text(spark):
    rows = [
        *[(1, 1, "user", "b")] * 2,
        (1, 1, "assistant", "z"),
        (1, 1, "assistant", "a"),
    ]
    rows += [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (2, 0, "assistant", ""),
    ]
    rows += [
        (None, 0, "user", "x"),
        (None, 1, "assistant", "é#" * 10**6),
        (3, 0, "user", "only"),
    ]
    assert parsed_digests(format_rows(spark, rows)) == expected_digests(rows)
    assert parsed_digests(format_rows(spark, [])) == {}


def test_splits_large_conversation_into_segments_across_tasks(spark, tight_limits):
    rows = [(1, -i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(300)]
    result_df = format_rows(spark, rows, turns_per_row=25)
    assert collect_multiset(result_df, "n_turns") == {(25,): 12}
    assert parsed_digests(result_df) == expected_digests(rows)


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "See </tu"},
        {"type": None, "text": "rn> <"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        None,
        {"type": "hologram", "uri": "c"},
    ]
    assistant_parts = [
        {"type": "document", "uri": "d.pdf", "pages": 2},
        {"type": "image"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns_df = table(
        spark, f"conv_id long, turn long, role string, parts {PARTS_SCHEMA}", rows
    )
    [row] = format_conversations(turns_df).collect()
    assert row.text == (
        "### user: See <\\/turn> <<|image|><|audio|><|attachment|></turn>\n"
        "### assistant: <|document|><|image|></turn>\n"
        "### user: </turn>\n"
    )
    assert list(map(tuple, row.attachments)) == [
        (0, "image", "a.png", 6),
        (0, "audio", "b.wav", 51),
        (0, "attachment", "c", 1),
        (1, "document", "d.pdf", 512),
        (1, "image", None, 1),
    ]
    assert row.n_tokens == 571 + 4
    [(start, length)] = row.loss_spans
    assert row.text[start:][:length] == "<|document|><|image|>"


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    audit_formatted_conversations(format_rows(spark, [(1, 0, "user", "hi")])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
