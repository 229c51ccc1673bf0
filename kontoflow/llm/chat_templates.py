"""Compile chat templates to Python closures and render conversations with them.

The template language is a small, sandboxed one: ``{{ expression }}`` prints,
``{% for x in list %}``, ``{% if %}``/``{% elif %}``/``{% else %}`` and
``{% generation %}`` (text to train on) control, each closed by
``{% end... %}``. Expressions know literals, names, fields of mappings,
comparisons, ``and``/``or``/``not``, ``+``, ``a if b else c`` and filters
(``x | trim``). There are no calls, no attributes of Python objects and no
way to reach anything but the conversation.

A template is parsed into a syntax tree, constant parts are folded, and every
remaining node becomes one closure, so that rendering does no parsing.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

#: Strings with which common chat formats mark turns and texts.
CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

CHAT_TEMPLATE = (
    "{% for turn in turns %}"
    "<|im_start|>{{ turn.role | escape }}<|im_sep|>"
    "{% if turn.role == 'assistant' %}"
    "{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}"
    "<|im_end|>\n"
    "{% endfor %}"
)


class TemplateError(ValueError):
    """A template that the language does not allow."""


class Escaper:
    """Breaks up control strings inside texts by a backslash after their first character, reversibly.

    One that is broken up already gets a further backslash, so ``restore``
    gives back every text exactly.
    """

    def __init__(self, controls: Sequence[str] = CONTROLS) -> None:
        if any(len(c) < 2 or c[0] in c[1:] or "\\" in c for c in controls):
            raise ValueError("a control string needs two characters, its first one only once, and no backslash")
        marked = lambda slashes: "|".join(f"{re.escape(c[0])}{slashes}(?={re.escape(c[1:])})" for c in controls)
        self._controls, self._broken = re.compile(marked(r"\\*")), re.compile(marked(r"\\+"))

    def escape(self, text: str) -> str:
        return self._controls.sub(lambda m: m[0] + "\\", text)

    def restore(self, text: str) -> str:
        return self._broken.sub(lambda m: m[0][:-1], text)


@dataclass
class Output:
    """Rendered parts, and the spans of generated text in code points."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Fixed:
    """An expression whose value is known when the template is compiled."""

    value: object


Expression = Fixed | Callable[[dict], object]


@dataclass(frozen=True)
class Print:
    value: Expression


@dataclass(frozen=True)
class Loop:
    name: str
    items: Expression
    body: list


@dataclass(frozen=True)
class Choice:
    test: Expression
    body: list
    other: list


@dataclass(frozen=True)
class Generation:
    body: list


COMPARE = {
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
}


def _shown(value: object) -> str:
    return "" if value is None else str(value)


def _apply(function: Callable, *parts: Expression) -> Expression:
    """The function over its arguments: folded if all are fixed, else a closure."""
    if all(isinstance(p, Fixed) for p in parts):
        return Fixed(function(*[p.value for p in parts]))
    gets = [(lambda scope, v=p.value: v) if isinstance(p, Fixed) else p for p in parts]
    if len(gets) == 1:
        only = gets[0]
        return lambda scope: function(only(scope))
    return lambda scope: function(*[g(scope) for g in gets])


class Compiler:
    """Turns template source into a function of a conversation's turns."""

    def __init__(self, escaper: Escaper) -> None:
        self.filters = {
            "escape": lambda v: escaper.escape(_shown(v)),
            "trim": lambda v: _shown(v).strip(),
            "upper": lambda v: _shown(v).upper(),
            "lower": lambda v: _shown(v).lower(),
            "length": len,
        }

    def expression(self, source: str) -> Expression:
        try:
            tree = ast.parse(source.strip(), mode="eval").body
        except SyntaxError as e:
            raise TemplateError(f"not an expression: {source!r}") from e
        return self._value(tree)

    def _value(self, node: ast.expr) -> Expression:
        match node:
            case ast.Constant(value=str() | int() | None as value):
                return Fixed(value)
            case ast.Name(id=name):
                return lambda scope: scope.get(name)
            case ast.Attribute(value=inner, attr=name):
                return _apply(lambda v: v.get(name) if isinstance(v, dict) else None, self._value(inner))
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARE:
                return _apply(COMPARE[type(op)], self._value(left), self._value(right))
            case ast.BoolOp(op=op, values=values):
                test = all if isinstance(op, ast.And) else any
                return _apply(lambda *v: test(v), *map(self._value, values))
            case ast.UnaryOp(op=ast.Not(), operand=inner):
                return _apply(operator.not_, self._value(inner))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return _apply(lambda a, b: _shown(a) + _shown(b), self._value(left), self._value(right))
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in self.filters:
                return _apply(self.filters[name], self._value(left))
            case ast.IfExp(test=test, body=body, orelse=other):
                return _apply(lambda t, a, b: a if t else b, *map(self._value, (test, body, other)))
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)!r}")

    def parse(self, source: str) -> list:
        """The syntax tree of a template."""
        tokens = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.DOTALL)
        body, end = self._body(iter([*tokens, None]), ())
        return body

    def _body(self, tokens, ends: tuple[str, ...]) -> tuple[list, str]:
        """Nodes up to one of the closing statements, and that statement."""
        body: list = []
        for token in tokens:
            if token is None:
                break
            if token.startswith("{{"):
                body.append(Print(self.expression(token[2:-2])))
            elif token.startswith("{%"):
                statement = token[2:-2].strip()
                word, _, rest = statement.partition(" ")
                if word in ends:
                    return body, statement
                if word == "for" and (m := re.fullmatch(r"\s*([a-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)):
                    inner, _ = self._body(tokens, ("endfor",))
                    body.append(Loop(m[1], self.expression(m[2]), inner))
                elif word == "if":
                    body.append(self._choice(tokens, rest))
                elif word == "generation":
                    body.append(Generation(self._body(tokens, ("endgeneration",))[0]))
                else:
                    raise TemplateError(f"unexpected statement: {statement!r}")
            elif token:
                body.append(Print(Fixed(token)))
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return body, ""

    def _choice(self, tokens, test: str) -> Choice:
        body, end = self._body(tokens, ("elif", "else", "endif"))
        if end.startswith("elif"):
            other = [self._choice(tokens, end[4:])]
        else:
            other = self._body(tokens, ("endif",))[0] if end == "else" else []
        return Choice(self.expression(test), body, other)

    def fold(self, body: list) -> list:
        """The same tree without choices that are already made, and with neighbouring texts joined."""
        folded: list = []
        for node in body:
            if isinstance(node, Choice) and isinstance(node.test, Fixed):
                new = self.fold(node.body if node.test.value else node.other)
            elif isinstance(node, Choice):
                new = [Choice(node.test, self.fold(node.body), self.fold(node.other))]
            elif isinstance(node, Loop):
                new = [Loop(node.name, node.items, self.fold(node.body))]
            elif isinstance(node, Generation):
                new = [Generation(self.fold(node.body))]
            else:
                new = [node]
            for n in new:
                last = folded[-1] if folded else None
                if all(isinstance(x, Print) and isinstance(x.value, Fixed) for x in (last, n)):
                    folded[-1] = Print(Fixed(_shown(last.value.value) + _shown(n.value.value)))
                else:
                    folded.append(n)
        return folded

    def closure(self, body: list) -> Callable[[dict, Output], None]:
        """One function that renders all nodes of a body."""
        steps = [self._step(node) for node in body]
        if len(steps) == 1:
            return steps[0]

        def run(scope: dict, out: Output) -> None:
            for step in steps:
                step(scope, out)

        return run

    def _step(self, node) -> Callable[[dict, Output], None]:
        match node:
            case Print(value=Fixed(value=value)):
                text = _shown(value)
                return lambda scope, out: out.write(text)
            case Print(value=value):
                return lambda scope, out: out.write(_shown(value(scope)))
            case Choice(test=test, body=body, other=other):
                yes, no = self.closure(body), self.closure(other)
                return lambda scope, out: yes(scope, out) if test(scope) else no(scope, out)
            case Generation(body=body):
                inner = self.closure(body)

                def generate(scope: dict, out: Output) -> None:
                    start = out.length
                    inner(scope, out)
                    if out.length > start:
                        out.spans.append((start, out.length))

                return generate
            case Loop(name=name, items=items, body=body):
                inner = self.closure(body)
                items = (lambda scope, v=items.value: v) if isinstance(items, Fixed) else items

                def repeat(scope: dict, out: Output) -> None:
                    found = items(scope) or ()
                    for k, item in enumerate(found):
                        about = {"index": k + 1, "first": k == 0, "last": k == len(found) - 1}
                        inner({**scope, name: item, "loop": about}, out)

                return repeat
        raise TemplateError(f"unknown node: {node!r}")


def compile_template(source: str, escaper: Escaper) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from turns (mappings of ``role`` and ``text``) to the text and its generated spans."""
    compiler = Compiler(escaper)
    run = compiler.closure(compiler.fold(compiler.parse(source)))

    def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run({"turns": turns}, out)
        return "".join(out.parts), out.spans

    return render
