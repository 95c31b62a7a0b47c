"""Compile chat templates into closures via parsing, constant folding and code generation.

A template is text with the following tags. It must contain exactly one loop, at the top level:

    {% for message in messages %} ... {% endfor %}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% generation %} text included in the loss {% endgeneration %}
    {{ expression }}    {# comment #}

Expressions support literals, named constants, comparisons, `and`, `or`, `not`, `+`, `a if test else b` and
filters, as in `(message.content | trim)`, with Python's precedence. Inside the loop they can also read
the fields in `MESSAGE_FIELDS` and `LOOP_FIELDS`. The sandbox allows nothing else: names are resolved at
compile time, and templates cannot call functions or access arbitrary attributes.

Turns are rendered independently, so one conversation can be split across tasks.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from lacuna.errors import InputError

MESSAGE_FIELDS = ("role", "content")
LOOP_FIELDS = ("index", "index0", "first", "last", "length")

FILTERS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "length": len,
    "string": str,
}
OPERATORS = {
    ast.Add: operator.add,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
    ast.And: lambda *values: next((value for value in values if not value), values[-1]),
    ast.Or: lambda *values: next((value for value in values if value), values[-1]),
}

TOKEN_PATTERN = re.compile(
    r"(?s)\{\{(?P<output>.*?)\}\}|\{%(?P<tag>.*?)%\}|\{#.*?#\}|(?P<open>\{[{%#])|(?P<text>.[^{]*)"
)


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: list


@dataclass(frozen=True)
class Branch:
    test: Constant | Variable | Call
    then: list
    otherwise: list


@dataclass(frozen=True)
class GenerationBlock:
    body: list


@dataclass
class RenderBuffer:
    """Rendered text and the spans of its generation blocks, as code point offsets."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


# Arguments: the output buffer, the turn's role, content and position, and the conversation's turn count.
Renderer = Callable[[RenderBuffer, str, str, int, int], None]


def compile_template(
    source: str, constants: Mapping[str, object], filters: Mapping[str, Callable]
) -> Renderer:
    """Compile a template into a function that renders one turn.

    The first turn also renders the prefix before the loop, and the last turn the suffix after it.
    """
    prefix, body, suffix = (
        _compile_nodes(fold(nodes)) for nodes in parse(source, constants, filters)
    )

    def render(
        buffer: RenderBuffer, role: str, content: str, position: int, length: int
    ) -> None:
        is_first = position == 0
        is_last = position == length - 1
        scope = dict(
            zip(
                MESSAGE_FIELDS + LOOP_FIELDS,
                (role, content, position + 1, position, is_first, is_last, length),
            )
        )
        if is_first:
            prefix(buffer, scope)
        body(buffer, scope)
        if is_last:
            suffix(buffer, scope)

    return render


def parse(
    source: str, constants: Mapping[str, object], filters: Mapping[str, Callable]
) -> tuple[list, list, list]:
    """Parse a template into the nodes before, inside and after the loop."""
    tokens = TOKEN_PATTERN.finditer(source)
    filters = {**FILTERS, **filters}
    symbols = {name: Constant(value) for name, value in constants.items()}
    prefix, _, header = _parse_block(tokens, symbols, filters, "for")
    if not (loop := re.fullmatch(r"(\w+) +in +messages", header)):
        raise InputError(f"a template can only loop over messages, not `{header}`")
    fields = {f"{loop[1]}.{name}": Variable(name) for name in MESSAGE_FIELDS}
    fields |= {f"loop.{name}": Variable(name) for name in LOOP_FIELDS}
    return (
        prefix,
        _parse_block(tokens, symbols | fields, filters, "endfor")[0],
        _parse_block(tokens, symbols, filters)[0],
    )


def fold(nodes: list) -> list:
    """Fold constant expressions, eliminate dead branches and merge adjacent constants."""
    folded = []
    for node in nodes:
        match node:
            case Branch(test, then, otherwise):
                node = Branch(_fold_expression(test), fold(then), fold(otherwise))
                is_constant = isinstance(node.test, Constant)
                new_nodes = (
                    (node.then if node.test.value else node.otherwise)
                    if is_constant
                    else [node]
                )
            case GenerationBlock(body):
                new_nodes = [GenerationBlock(fold(body))]
            case _:
                new_nodes = [_fold_expression(node)]
        for new_node in new_nodes:
            if (
                folded
                and isinstance(new_node, Constant)
                and isinstance(folded[-1], Constant)
            ):
                new_node = Constant(f"{folded.pop().value}{new_node.value}")
            folded.append(new_node)
    return folded


def _parse_block(
    tokens: Iterator[re.Match], symbols: Mapping, filters: Mapping, *end_tags: str
) -> tuple[list, str, str]:
    """Parse up to one of `end_tags`, returning the nodes, that tag's keyword and its remaining text."""
    nodes = []
    for token in tokens:
        keyword, _, rest = (token["tag"] or "").strip().partition(" ")
        if token.lastgroup == "text":
            nodes.append(Constant(token[0]))
        elif token.lastgroup == "output":
            nodes.append(_parse_expression(token["output"], symbols, filters))
        elif keyword in end_tags:
            return nodes, keyword, rest.strip()
        elif keyword == "if":
            nodes.append(_parse_branch(rest, tokens, symbols, filters))
        elif keyword == "generation":
            nodes.append(
                GenerationBlock(
                    _parse_block(tokens, symbols, filters, "endgeneration")[0]
                )
            )
        elif token.lastgroup:
            raise InputError(
                f"unexpected `{token[0]}` at character {token.start()} of the template"
            )
    if end_tags:
        raise InputError(f"the template lacks a tag `{end_tags[0]}`")
    return nodes, "", ""


def _parse_branch(
    test: str, tokens: Iterator[re.Match], symbols: Mapping, filters: Mapping
) -> Branch:
    then, keyword, rest = _parse_block(
        tokens, symbols, filters, "endif", "elif", "else"
    )
    if keyword == "elif":
        otherwise = [_parse_branch(rest, tokens, symbols, filters)]
    else:
        otherwise = (
            _parse_block(tokens, symbols, filters, "endif")[0]
            if keyword == "else"
            else []
        )
    return Branch(_parse_expression(test, symbols, filters), then, otherwise)


def _parse_expression(
    source: str, symbols: Mapping, filters: Mapping
) -> Constant | Variable | Call:
    def build_call(function: Callable, *arguments: ast.expr) -> Call:
        return Call(function, [convert(argument) for argument in arguments])

    def convert(node: ast.expr) -> Constant | Variable | Call:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name() | ast.Attribute() if ast.unparse(node) in symbols:
                return symbols[ast.unparse(node)]
            case ast.Subscript(ast.Name(object_name), ast.Constant(key)) if (
                f"{object_name}.{key}" in symbols
            ):
                return symbols[f"{object_name}.{key}"]
            case ast.BinOp(value, ast.BitOr(), ast.Name(name)) if name in filters:
                return build_call(filters[name], value)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in OPERATORS
            ):
                return build_call(OPERATORS[type(op)], left, right)
            case ast.UnaryOp(ast.Not() as op, value):
                return build_call(OPERATORS[type(op)], value)
            case ast.BoolOp(op, values):
                return build_call(OPERATORS[type(op)], *values)
            case ast.IfExp(test, then, otherwise):
                return build_call(
                    lambda cond, if_true, if_false: if_true if cond else if_false,
                    test,
                    then,
                    otherwise,
                )
            case ast.Tuple(items) | ast.List(items):
                return build_call(lambda *values: values, *items)
        raise InputError(f"a template may not use `{ast.unparse(node)}` here")

    try:
        return convert(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise InputError(f"`{source.strip()}` is not an expression") from error


def _fold_expression(node: Constant | Variable | Call) -> Constant | Variable | Call:
    if not isinstance(node, Call):
        return node
    arguments = [_fold_expression(argument) for argument in node.arguments]
    if all(isinstance(argument, Constant) for argument in arguments):
        return Constant(node.function(*(argument.value for argument in arguments)))
    return Call(node.function, arguments)


def _compile_nodes(nodes: list) -> Callable[[RenderBuffer, dict], None]:
    statements = [_compile_statement(node) for node in nodes]

    def render_nodes(buffer: RenderBuffer, scope: dict) -> None:
        for statement in statements:
            statement(buffer, scope)

    return statements[0] if len(statements) == 1 else render_nodes


def _compile_statement(node: object) -> Callable[[RenderBuffer, dict], None]:
    if isinstance(node, Branch):
        test = _compile_expression(node.test)
        then = _compile_nodes(node.then)
        otherwise = _compile_nodes(node.otherwise)
        return lambda buffer, scope: (then if test(scope) else otherwise)(buffer, scope)
    if isinstance(node, GenerationBlock):
        body = _compile_nodes(node.body)

        def render_generation_block(buffer: RenderBuffer, scope: dict) -> None:
            start = buffer.length
            num_prior_spans = len(buffer.spans)
            body(buffer, scope)
            buffer.spans[num_prior_spans:] = [(start, buffer.length)]

        return render_generation_block
    evaluate = _compile_expression(node)
    return lambda buffer, scope: buffer.write(str(evaluate(scope)))


def _compile_expression(node: Constant | Variable | Call) -> Callable[[dict], object]:
    if isinstance(node, Constant):
        return lambda _: node.value
    if isinstance(node, Variable):
        return operator.itemgetter(node.name)
    arguments = [_compile_expression(argument) for argument in node.arguments]
    return lambda scope: node.function(*[argument(scope) for argument in arguments])
