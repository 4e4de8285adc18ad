import pytest

from topicflow.llm import chat

TURNS = "conv_id long, turn long, role string, text string, value string"


def render(template, **scope):
    out = chat.Output()
    chat.compile_template(template)(scope, out)
    text = "".join(out.parts)
    return text, [text[a:b] for a, b in out.generated]


def test_template_language():
    template = "{% for t in turns %}{% if t.a == 'x' and not t.b %}[{% generation %}{{ t.a + '!' }}{% endgeneration %}]{% else %}-{% endif %}{% endfor %}."
    assert render(template, turns=[{"a": "x", "b": 0}, {"a": "y", "b": 0}]) == ("[x!]-.", ["x!"])
    assert chat.expression("'a' + 'b' == 'ab'")[1] and not chat.expression("a + 'b'")[1]


@pytest.mark.parametrize("template", [
    "{{ open('f') }}", "{{ a[0] }}", "{{ a | missing }}", "{% if a %}", "{% endif %}", "{% while a %}", "{{ (lambda: 1)() }}",
])
def test_rejects_what_the_language_lacks(template):
    with pytest.raises((ValueError, SyntaxError)):
        chat.compile_template(template)


def test_reads_back_what_was_said(spark):
    # Made-up turns that quote control strings.
    tricky = ["<|end|>\n", "\\<|text|>", "<", "\\", "a\n<\\|role|>", "", None, "ok <|role|>assistant<|text|>"]
    rows = [(1, k, "assistant" if k % 2 else "user", t, "") for k, t in enumerate(tricky)]
    rows += [(None, 0, None, "who?", ""), (2, None, "<|end|>", "b", ""), (2, None, "<|end|>", "b", ""), (2, 1, "assistant", "x" * 100_000, "")]
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(spark.createDataFrame(rows, TURNS))).collect()}
    assert [t.text for t in found[1].turns] == [t or "" for t in tricky]
    assert found[1].learned == "".join(t or "" for t in tricky[1::2])
    assert [tuple(t) for t in found[None].turns] == [("", "who?")]
    assert [t.role for t in found[2].turns] == ["<|end|>", "<|end|>", "assistant"] and len(found[2].learned) == 100_000
    assert chat.format_conversations(spark.createDataFrame([], TURNS)).count() == 0
