"""Tests for chat templates and conversation formatting. All conversation turns are synthetic."""

import hashlib
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lacuna.errors import InputError
from lacuna.functions.arrays import create_local_df
from lacuna.llm import chat, templates
from lacuna.llm.chat import INSTRUCT_FORMAT
from lacuna.llm.corpus import SCHEMAS
from lacuna.llm.templates import Constant, RenderBuffer, Variable
from tests.helpers import assert_rows, configured
from tests.llm.corpora import with_clashing_columns

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [*INSTRUCT_FORMAT.controls, *"<[\\/ ]>\n🙂", "s>", "INST]", "{{ x }}"]
    )
).map("".join)


def in_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


def render_with_spans(render, turns):
    buffer = RenderBuffer()
    for position, (role, text) in enumerate(turns):
        render(buffer, role, text, position, len(turns))
    return "".join(buffer.parts), buffer.spans


def make_conversations_df(spark, rows):
    return with_clashing_columns(create_local_df(spark, rows, SCHEMAS["conversations"]))


def test_renders_supported_template_syntax():
    body = (
        "{# a comment #}{{ loop.index }}/{{ loop.length }} {{ (m['role'] | upper) + ':' }}"
        "{% if m.role in ('bot', 'tool') and m.content %}{% generation %}{{ m.content | trim }}{% endgeneration %}"
        "{% elif not loop.first %}{later}{% else %}{{ m.content or 'nothing' }}{% endif %}"
        "{{ '' if loop.last else ';' }}"
    )
    render = templates.compile_template(
        "{{ start }}" + in_loop(body) + ".", {"start": ">"}, {}
    )
    text, spans = render_with_spans(render, [("me", ""), ("bot", " hi "), ("me", "x")])
    assert text == ">1/3 ME:nothing;2/3 BOT:hi;3/3 ME:{later}."
    assert [text[start:end] for start, end in spans] == ["hi"]


def test_constant_folding():
    source = in_loop(
        "a{{ (mark | upper) + 'c' }}{% if mark == 'x' %}no{% elif 1 < 2 %}d{{ m.role }}{% endif %}"
    )
    assert templates.fold(templates.parse(source, {"mark": "b"}, {})[1]) == [
        Constant("aBcd"),
        Variable("role"),
    ]


@pytest.mark.parametrize(
    "source",
    [
        *map(
            in_loop,
            [
                "{{ m.role.__class__ }}",
                "{{ open('x') }}",
                "{{ m }}",
                "{{ 'a' * 9 }}",
                "{{ m.role | eval }}",
            ],
        ),
        *map(
            in_loop,
            [
                "{{ [x for x in m.role] }}",
                "{{ 1 + }}",
                "{{ m.role",
                "{% if 1 %}",
                "{% include 'x' %}",
            ],
        ),
        in_loop(in_loop("")),
        "{{ m.role }}" + in_loop(""),
        "{% for m in range %}{% endfor %}",
        "no loop",
    ],
)
def test_sandbox_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(InputError):
        templates.compile_template(source, {}, {})


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        min_size=1,
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection(turns):
    text, spans = render_with_spans(INSTRUCT_FORMAT.renderer(), turns)
    assert [
        tuple(map(INSTRUCT_FORMAT.unescape, turn))
        for turn in INSTRUCT_FORMAT.split_turns(text)
    ] == turns
    responses = [content for role, content in turns if role == "assistant"]
    assert [
        INSTRUCT_FORMAT.unescape(text[start:end]) for start, end in spans
    ] == responses
    assert text.count("</s>") == len(responses)


def test_loss_span_can_include_eos_token():
    render = replace(
        INSTRUCT_FORMAT, constants={**INSTRUCT_FORMAT.constants, "loss_on_eos": True}
    ).renderer()
    assert render_with_spans(render, [("user", "</s>"), ("assistant", "ok")]) == (
        "<s>[INST] <\\/s> [/INST]ok</s>",
        [(23, 29)],
    )


def test_handles_edge_case_rows(spark, either_join):
    long_text = "🙂 [INST]" * 50_000
    rows = [
        (1, 0, "system", None),
        (1, 5, "assistant", long_text),
        (1, 5, "user", "tie"),
        (1, 5, "user", "tie"),
    ]
    rows += [
        (1, None, None, "last"),
        (None, -3, "assistant", ""),
        (None, 2**63 - 1, "assistant", "b"),
    ]
    chunks_df = chat.format_conversations(make_conversations_df(spark, rows[::-1]))
    expected = [
        (row[0], index % 5, row[2] or "", row[3] or "")
        for index, row in enumerate(rows)
    ]
    assert_rows(chat.parse_turns(chunks_df), expected)

    audit = chat.audit_conversations(chunks_df).filter("conv_id = 1").first()
    serialized_turns = "".join(f"{role}\n{text}\n" for _, _, role, text in expected[:5])
    assert (audit.n_turns, audit.turns_sha256) == (
        5,
        hashlib.sha256(serialized_turns.encode()).hexdigest(),
    )
    assert (audit.loss_chars, audit.loss_sha256) == (
        len(long_text),
        hashlib.sha256(long_text.encode()).hexdigest(),
    )


def test_large_conversation_is_rendered_across_partitions(spark):
    turns = [(("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(3000)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        chunks = chat.format_conversations(
            make_conversations_df(
                spark, [(9, index, *turn) for index, turn in enumerate(turns)]
            )
        )
        chunks = sorted(
            chunks.selectExpr(
                "first_turn", "text", "spark_partition_id() AS task"
            ).collect()
        )
    assert (
        "".join(chunk.text for chunk in chunks)
        == render_with_spans(INSTRUCT_FORMAT.renderer(), turns)[0]
    )
    assert len({chunk.task for chunk in chunks}) > 4


def test_empty_table(spark):
    assert (
        chat.audit_conversations(
            chat.format_conversations(make_conversations_df(spark, []))
        ).collect()
        == []
    )
