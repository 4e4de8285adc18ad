"""Format conversations by a template, marking the text that a model should learn to write.

Templates are written in a small language: plain text, ``{{ expression }}``, ``{% for x in y %}``,
``{% if expression %}`` with ``{% else %}``, and ``{% generation %}`` around what the model is
trained on. Expressions know names, fields of records (``turn.role``), literals, ``==``, ``!=``,
``+``, ``and``, ``or``, ``not`` and the filter ``| escape``. Nothing else is accepted, so a
template can neither call nor reach anything.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEMPLATE = (
    "{% for turn in turns %}<|role|>{{ turn.role | escape }}<|text|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)
TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    """Break up every opening of a control string, in a way that ``unescape`` takes back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


FILTERS = {"escape": escape}


class Output:
    """Rendered text so far, and the stretches of it that the model is trained on."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.generated: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Value = Callable[[dict], object]
Render = Callable[[dict, Output], None]


def compile_template(source: str) -> Render:
    """Turn a template into a function that renders a scope of named values."""
    tokens, at = [], 0
    for tag in TAG.finditer(source):
        tokens += [("text", source[at:tag.start()]), ("value", tag[1].strip()) if tag[1] is not None else ("block", tag[2].strip())]
        at = tag.end()
    tokens = [t for t in [*tokens, ("text", source[at:])] if t != ("text", "")]
    render, ended = _body(iter(tokens), ())
    if ended:
        raise ValueError(f"unexpected {ended}")
    return render


def _body(tokens: Iterator[tuple[str, str]], ends: tuple[str, ...]) -> tuple[Render, str]:
    """The renderer of everything up to one of the closing tags ``ends``, and that tag."""
    steps: list[Render | str] = []
    for kind, content in tokens:
        if kind == "block" and content in ("else", "endif", "endfor", "endgeneration"):
            if content not in ends:
                raise ValueError(f"unexpected {content}")
            return _sequence(steps), content
        step = content if kind == "text" else _value(content) if kind == "value" else _block(content, tokens)
        if isinstance(step, str) and steps and isinstance(steps[-1], str):
            steps[-1] += step
        elif step != "":
            steps.append(step)
    if ends:
        raise ValueError(f"missing {' or '.join(ends)}")
    return _sequence(steps), ""


def _sequence(steps: list[Render | str]) -> Render:
    calls = [(lambda scope, out, text=s: out.write(text)) if isinstance(s, str) else s for s in steps]

    def render(scope: dict, out: Output) -> None:
        for call in calls:
            call(scope, out)

    return render


def _value(source: str) -> Render | str:
    """A renderer of an expression, or its text if it is constant."""
    get, constant = expression(source)
    if constant:
        return str(get({}))
    return lambda scope, out: out.write(str(get(scope)))


def _block(content: str, tokens: Iterator[tuple[str, str]]) -> Render | str:
    word, _, rest = content.partition(" ")
    if word == "generation":
        inner, _ = _body(tokens, ("endgeneration",))

        def generation(scope: dict, out: Output) -> None:
            start = out.length
            inner(scope, out)
            out.generated.append((start, out.length))

        return generation
    if word == "if":
        test, constant = expression(rest)
        then, ended = _body(tokens, ("else", "endif"))
        other = _body(tokens, ("endif",))[0] if ended == "else" else _sequence([])
        if constant:
            return then if test({}) else other
        return lambda scope, out: (then if test(scope) else other)(scope, out)
    if word == "for" and (loop := re.fullmatch(r"(\w+) in (.+)", rest)):
        items, _ = expression(loop[2])
        inner, _ = _body(tokens, ("endfor",))

        def each(scope: dict, out: Output) -> None:
            for item in items(scope):
                inner({**scope, loop[1]: item}, out)

        return each
    raise ValueError(f"unknown block {content!r}")


def expression(source: str) -> tuple[Value, bool]:
    """Compile an expression: a function of the scope, and whether it is constant."""
    return _fold(ast.parse(source, mode="eval").body)


def _fold(node: ast.expr) -> tuple[Value, bool]:
    get, parts = _closure(node)
    if not isinstance(node, ast.Name) and all(constant for _, constant in parts):
        value = get({})
        return (lambda scope: value), True
    return get, False


def _closure(node: ast.expr) -> tuple[Value, list[tuple[Value, bool]]]:
    match node:
        case ast.Constant(value=str() | int() as value):
            return (lambda scope: value), []
        case ast.Name(id=name):
            return (lambda scope: scope[name]), []
        case ast.Attribute(value=inner, attr=field):
            record = _fold(inner)
            return (lambda scope: record[0](scope)[field]), [record]
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            value, apply = _fold(left), FILTERS[name]
            return (lambda scope: apply(value[0](scope))), [value]
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            a, b = _fold(left), _fold(right)
            return (lambda scope: a[0](scope) + b[0](scope)), [a, b]
        case ast.Compare(left=left, ops=[ast.Eq() | ast.NotEq() as op], comparators=[right]):
            a, b, same = _fold(left), _fold(right), isinstance(op, ast.Eq)
            return (lambda scope: (a[0](scope) == b[0](scope)) == same), [a, b]
        case ast.BoolOp(op=op, values=values):
            parts, every = [_fold(v) for v in values], isinstance(op, ast.And)
            return (lambda scope: (all if every else any)(get(scope) for get, _ in parts)), parts
        case ast.UnaryOp(op=ast.Not(), operand=inner):
            value = _fold(inner)
            return (lambda scope: not value[0](scope)), [value]
    raise ValueError(f"not allowed in a template: {ast.unparse(node)}")


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` text and ``generated`` stretches.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by number,
    ties by role, then text; repeated rows stay, null roles and texts are empty, turns
    without a conv_id form a conversation of their own. Rows reach a task sorted, and it
    holds one conversation at a time. Stretches are (start, end) in characters of the formatted text.
    """
    compile_template(template)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, own in groupby(rows, lambda row: row["conv_id"]):
            out = Output()
            render({"turns": list(own)}, out)
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv_id, "formatted": "".join(out.parts),
                "generated": [{"start": a, "end": b} for a, b in out.generated],
            }], schema=schema)

    stretch = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("generated", pa.list_(stretch))])
    rows = turns.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, "conv_id long, formatted string, generated array<struct<start:long,end:long>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """The ``turns`` (role, text) and the ``learned`` text of formatted conversations.

    Reads only the text and its stretches, by the marks of the default template, and keeps
    ``conv_id`` and ``formatted``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                rows.append(row | {
                    "turns": [{"role": unescape(role), "text": unescape(said)} for role, said in TURN.findall(text)],
                    "learned": "".join(unescape(text[g["start"]:g["end"]]) for g in row.pop("generated")),
                })
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("turns", pa.list_(turn)), ("learned", pa.string())])
    return formatted.mapInArrow(run, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned string")
