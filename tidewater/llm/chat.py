"""Chat formatting with compiled templates.

A small, sandboxed template language is parsed into a syntax tree, constants
are folded, and the tree becomes Python generators that render a conversation
message by message.  A template can reach nothing but the messages.

    {{ expr }}                              text of an expression
    {% for m in messages %} {% endfor %}    each message in order
    {% if expr %} {% elif %} {% else %} {% endif %}
    {% generation %} {% endgeneration %}    text that a model is trained on

Expressions have string literals, names, ``m.role``, ``m.text``, ``+``, ``==``,
``!=``, ``not``, ``and``, ``or``, parentheses and the filter ``| escape``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_TEMPLATE = """{% for m in messages %}{{ '<|' + 'turn' + '|>' }}{{ m.role | escape }}<|says|>{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text | escape }}{% endif %}<|end|>
{% endfor %}"""

#: Strings with a meaning to this template or to common chat models; texts never contain them once escaped.
CONTROL = ["<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_CONTROL = re.compile(r"\\|" + "|".join(map(re.escape, CONTROL)))


def escape(text: str) -> str:
    r"""Put a backslash after the first character of each control string, and double each backslash."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    r"""Undo ``escape``: a backslash that follows a control string's first character goes, a double one becomes single."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


_ESCAPED = re.compile(r"\\\\|" + "|".join(re.escape(c[0]) + r"\\" + re.escape(c[1:]) for c in CONTROL))

Piece = tuple[str, bool]
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*')|(==|!=|[+().|])|([A-Za-z_]\w*))")


class TemplateError(ValueError):
    """The template is not valid."""


class _Expression:
    """Parses one expression into nested tuples, with constants folded."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(m[0].strip())
            at = m.end()

    def take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def whole(self) -> tuple:
        tree = self.binary(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return tree

    LEVELS = (("or",), ("and",), ("==", "!="), ("+",))

    def binary(self, level: int) -> tuple:
        if level == len(self.LEVELS):
            return self.filtered()
        left = self.binary(level + 1)
        while op := self.take(*self.LEVELS[level]):
            left = folded((op, left, self.binary(level + 1)))
        return left

    def filtered(self) -> tuple:
        if self.take("not"):
            return folded(("not", self.filtered()))
        if self.take("("):
            tree = self.binary(0)
            if not self.take(")"):
                raise TemplateError("a parenthesis is not closed")
        elif not self.tokens:
            raise TemplateError("an expression is missing")
        elif (token := self.tokens.pop(0))[0] == "'":
            tree = ("constant", re.sub(r"\\(.)", lambda m: {"n": "\n"}.get(m[1], m[1]), token[1:-1]))
        elif token.isidentifier():
            tree = ("name", token)
            if self.take("."):
                if not self.tokens or self.tokens[0] not in ("role", "text"):
                    raise TemplateError("a message has a role and a text")
                tree = ("field", token, self.tokens.pop(0))
        else:
            raise TemplateError(f"unexpected {token!r}")
        while self.take("|"):
            if not self.take("escape"):
                raise TemplateError("the only filter is escape")
            tree = folded(("escape", tree))
        return tree


_OPERATIONS: dict[str, Callable] = {"+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
                                    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a, "escape": escape}


def folded(tree: tuple) -> tuple:
    """The tree, or its value if all its parts are constants."""
    if all(part[0] == "constant" for part in tree[1:]):
        return "constant", _OPERATIONS[tree[0]](*[part[1] for part in tree[1:]])
    return tree


def _value(tree: tuple) -> Callable[[dict], object]:
    kind = tree[0]
    if kind == "constant":
        return lambda _, value=tree[1]: value
    if kind == "name":
        return lambda scope, name=tree[1]: scope[name]
    if kind == "field":
        return lambda scope, name=tree[1], field=tree[2]: scope[name][field]
    operation, parts = _OPERATIONS[kind], [_value(part) for part in tree[1:]]
    return lambda scope: operation(*[part(scope) for part in parts])


def parse(template: str) -> list[tuple]:
    """The template's syntax tree: text, show, for, if and generation nodes."""
    root: list[tuple] = []
    blocks: list[tuple[str, list]] = [("", root)]  # open tags, and where their nodes go

    def add(node: tuple) -> None:
        nodes = blocks[-1][1]
        if node[0] == "text" and nodes and nodes[-1][0] == "text":
            nodes[-1] = ("text", nodes[-1][1] + node[1])
        elif node != ("text", ""):
            nodes.append(node)

    names, at = {"messages"}, 0
    for tag in _TAG.finditer(template):
        add(("text", template[at:tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            tree = _checked(_Expression(tag[1]).whole(), names)
            add(("text", str(tree[1])) if tree[0] == "constant" else ("show", tree))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word == "for" and (m := re.fullmatch(r"\s*(\w+)\s+in\s+messages\s*", rest)):
            if any(kind == "for" for kind, _ in blocks):
                raise TemplateError("loops over messages do not nest")
            names.add(m[1])
            body: list[tuple] = []
            add(("for", m[1], body))
            blocks.append(("for", body))
        elif word == "if":
            branches = [(_checked(_Expression(rest).whole(), names), [])]
            add(("if", branches))
            blocks.append(("if", branches[0][1]))
        elif word in ("elif", "else") and blocks[-1][0] == "if":
            blocks.pop()
            branches = blocks[-1][1][-1][1]
            branches.append((_checked(_Expression(rest).whole(), names) if word == "elif" else ("constant", True), []))
            blocks.append(("if", branches[-1][1]))
        elif word == "generation":
            body = []
            add(("generation", body))
            blocks.append(("generation", body))
        elif word.startswith("end") and blocks[-1][0] == word[3:]:
            blocks.pop()
        else:
            raise TemplateError(f"unexpected tag {tag[0]!r}")
    if len(blocks) > 1:
        raise TemplateError(f"{blocks[-1][0]} is not closed")
    add(("text", template[at:]))
    return root


def _checked(tree: tuple, names: set[str]) -> tuple:
    if tree[0] in ("name", "field") and tree[1] not in names:
        raise TemplateError(f"unknown name {tree[1]!r}")
    if tree[0] == "name":
        raise TemplateError(f"{tree[1]!r} has no text of its own")
    if tree[0] not in ("field", "constant"):
        for part in tree[1:]:
            _checked(part, names)
    return tree


def _renderer(nodes: list[tuple], trained: bool = False) -> Callable[[dict], Iterator[Piece]]:
    steps: list[Callable[[dict], Iterator[Piece]]] = []
    for node in nodes:
        if node[0] == "text":
            steps.append(lambda _, piece=(node[1], trained): iter((piece,)))
        elif node[0] == "show":
            steps.append(lambda scope, value=_value(node[1]): iter(((str(value(scope)), trained),)))
        elif node[0] == "generation":
            steps.append(_renderer(node[1], True))
        elif node[0] == "if":
            branches = [(_value(test), _renderer(body, trained)) for test, body in node[1] if test[0] != "constant" or test[1]]
            steps.append(lambda scope, branches=branches: next((body(scope) for test, body in branches if test(scope)), iter(())))
        else:
            def loop(scope: dict, name: str = node[1], body: Callable = _renderer(node[2], trained)) -> Iterator[Piece]:
                for message in scope["messages"]:
                    yield from body({**scope, name: message})
            steps.append(loop)

    def render(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)
    return render


def compile_template(template: str) -> Callable[[Iterator[dict]], Iterator[Piece]]:
    """A function from messages (role, text) to pieces of text, each marked if a model is trained on it.

    Messages are taken and pieces given one by one, so a conversation may be longer than memory.
    """
    render = _renderer(parse(template))
    return lambda messages: render({"messages": messages})


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def format_conversations(messages: DataFrame, template: str = DEFAULT_TEMPLATE, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Formatted conversations as consecutive pieces: id, part (from 0), text, trained.

    Joined in order of ``part``, the pieces are the whole formatted text;
    ``trained`` marks those inside generation blocks.  Messages are ordered by
    turn, repeated turns by role and text; null turns come first.  Null roles
    and texts are empty.  Rows without an id form one conversation.
    """
    parse(template)  # a bad template fails here, not in a task
    rows = messages.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                           F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    schema = pa.schema([("id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("trained", pa.bool_())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = compile_template(template)
        rows = (r for batch in batches for r in batch.to_pylist())
        return _in_batches(((conversation, i, text, trained) for conversation, turns in groupby(rows, itemgetter("id"))
                            for i, (text, trained) in enumerate(compiled(turns))), schema)

    return (rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
            .mapInArrow(render, "id long, part long, text string, trained boolean").withColumnRenamed("id", id_col))


_TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>\n", re.DOTALL)


def read_conversations(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What the default template's output holds: one row per conversation with its count of turns and digests.

    id, n_turns, turns_sha256 (role, newline, text, newline of each turn),
    loss_chars and loss_sha256 (all trained text, unescaped), formatted_chars.
    A conversation is read as a stream; only one turn of it is held at a time.
    """
    schema = pa.schema([("id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(conversation: int | None, pieces: Iterator[dict]) -> tuple:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        open_turn: list[str] = []
        for p in pieces:
            formatted_chars += len(p["text"])
            if p["trained"]:
                text = unescape(p["text"])
                loss_chars += len(text)
                loss.update(text.encode("utf-8", "surrogatepass"))
            open_turn.append(p["text"])
            if "<|end|>\n" in p["text"]:
                buffer, at = "".join(open_turn), 0
                while turn := _TURN.match(buffer, at):
                    n_turns, at = n_turns + 1, turn.end()
                    turns.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode("utf-8", "surrogatepass"))
                open_turn = [buffer[at:]]
        if "".join(open_turn):
            raise ValueError(f"conversation {conversation} ends within a turn")
        return conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in batch.to_pylist())
        return _in_batches((digest(conversation, pieces) for conversation, pieces in groupby(rows, itemgetter("id"))), schema)

    return (formatted.select(F.col(id_col).alias("id"), "part", "text", "trained").repartition("id").sortWithinPartitions("id", "part")
            .mapInArrow(read, "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long").withColumnRenamed("id", id_col))
