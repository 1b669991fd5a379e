"""Conversations formatted as training text, with the parts that a model should learn to write.

A template has text, values in ``{{ }}`` and statements in ``{% %}``:

    {% for message in messages %} ... {% endfor %}        once, outside every other statement
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}              what the model should learn

Values are strings, whole numbers, ``message.role``, ``message.text``, ``loop.index0``,
``loop.first``, ``loop.last``, ``loop.length`` and constants given by the caller.  They can
be compared, added, joined by ``and``, ``or`` and ``not``, chosen by ``a if b else c``, and
filtered by ``| escape`` and ``| trim``.  Nothing else can be reached from a template.

A template is parsed into a syntax tree once.  Parts that are constant are computed then,
and the rest becomes nested Python closures.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Strings that mark turns here or in other common formats.  Each begins with < or [ and has neither further on.
CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = """\
{% for message in messages %}<|im_start|>{{ message.role | escape }}<|im_sep|>\
{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}\
{% else %}{{ message.text | escape }}{% endif %}<|im_end|>{% endfor %}"""
# Turn numbers that are put in order together.
TURNS_TOGETHER = 1000

_STARTS = "".join(sorted({name[0] for name in CONTROL}))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c)})\\*(?={'|'.join(re.escape(n[1:]) for n in CONTROL if n[0] == c)})" for c in _STARTS))
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)
_MARKUP = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with a backslash more inside every control string, so that none is left."""
    return _ESCAPED.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(lambda found: found[0][1:], text)


@dataclass
class Output:
    """Rendered text so far, and the stretches of it that the model should learn."""

    parts: list[str] = field(default_factory=list)
    size: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, value: object) -> None:
        self.parts.append("" if value is None else str(value))
        self.size += len(self.parts[-1])


@dataclass(frozen=True)
class Constant:
    """A value known when the template is compiled."""

    value: object

    def __call__(self, scope: dict) -> object:
        return self.value


Value = Callable[[dict], object]
Statement = Callable[[dict, Output], None]

FIELDS = {"message": {"role", "text"}, "loop": {"index0", "first", "last", "length"}}
FILTERS = {"escape": lambda value: escape(str(value or "")), "trim": lambda value: str(value or "").strip()}
OPERATORS = {
    ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.Gt: operator.gt, ast.LtE: operator.le, ast.GtE: operator.ge,
    ast.In: lambda part, whole: part in whole, ast.NotIn: lambda part, whole: part not in whole, ast.Add: operator.add,
    ast.Not: operator.not_, ast.And: lambda *values: all(values), ast.Or: lambda *values: any(values)}


def _apply(function: Callable, *parts: Value) -> Value:
    """A closure for ``function`` of the parts' values, computed at once if they are all constant."""
    if all(isinstance(part, Constant) for part in parts):
        return Constant(function(*[part.value for part in parts]))
    return lambda scope: function(*[part(scope) for part in parts])


def _value(node: ast.AST, constants: dict[str, object]) -> Value:
    """The closure of an expression; anything that the module's description does not list is an error."""
    def of(part: ast.AST) -> Value:
        return _value(part, constants)

    match node:
        case ast.Constant(value=str() | int() | None):
            return Constant(node.value)
        case ast.Name() if node.id in constants:
            return Constant(constants[node.id])
        case ast.Attribute(value=ast.Name(id=owner), attr=name) if name in FIELDS.get(owner, ()):
            return lambda scope: scope[owner][name]
        case ast.BinOp(op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return _apply(FILTERS[name], of(node.left))
        case ast.BinOp() if type(node.op) in OPERATORS:
            return _apply(OPERATORS[type(node.op)], of(node.left), of(node.right))
        case ast.UnaryOp(op=ast.Not()):
            return _apply(operator.not_, of(node.operand))
        case ast.BoolOp():
            return _apply(OPERATORS[type(node.op)], *map(of, node.values))
        case ast.Compare(ops=[test]) if type(test) in OPERATORS:
            return _apply(OPERATORS[type(test)], of(node.left), of(node.comparators[0]))
        case ast.IfExp():
            return _apply(lambda test, then, other: then if test else other, of(node.test), of(node.body), of(node.orelse))
    raise ValueError(f"not allowed in a template: {ast.unparse(node)}")


def _sequence(statements: list[Statement | Constant]) -> Statement:
    """One closure for several statements, with neighbouring constants joined."""
    joined: list[Statement | Constant] = []
    for statement in statements:
        if isinstance(statement, Constant) and joined and isinstance(joined[-1], Constant):
            joined[-1] = Constant(joined[-1].value + statement.value)
        else:
            joined.append(statement)

    def run(scope: dict, out: Output) -> None:
        for statement in joined:
            if isinstance(statement, Constant):
                out.write(statement.value)
            else:
                statement(scope, out)

    return run


class _Compiler:
    """Turns a template's pieces into closures, one statement after another."""

    def __init__(self, source: str, constants: dict[str, object]):
        self.pieces, self.constants = iter(_MARKUP.split(source)), constants
        self.sections: list[Statement] = []

    def value(self, source: str) -> Value:
        return _value(ast.parse(source.strip(), mode="eval").body, self.constants)

    def block(self, *ends: str) -> tuple[list[Statement | Constant], str]:
        """The statements up to one that starts with a word of ``ends``, and that statement."""
        found: list[Statement | Constant] = []
        for piece in self.pieces:
            if piece.startswith("{{"):
                value = self.value(piece[2:-2])
                if isinstance(value, Constant):
                    found.append(Constant("" if value.value is None else str(value.value)))
                else:
                    found.append(lambda scope, out, value=value: out.write(value(scope)))
            elif piece.startswith("{%"):
                words = piece[2:-2].split()
                if words and words[0] in ends:
                    return found, " ".join(words)
                self.statement(words, found, top=not ends)
            elif piece:
                found.append(Constant(piece))
        if ends:
            raise ValueError(f"a template lacks {ends[-1]}")
        return found, ""

    def statement(self, words: list[str], found: list[Statement | Constant], top: bool) -> None:
        match words:
            case ["for", "message", "in", "messages"] if top and not self.sections:
                body, _ = self.block("endfor")
                self.sections = [_sequence(found), _sequence(body)]
                found.clear()
            case ["if", *_]:
                found.append(self.choice(" ".join(words)))
            case ["generation"]:
                body = _sequence(self.block("endgeneration")[0])

                def learned(scope: dict, out: Output) -> None:
                    start = out.size
                    body(scope, out)
                    out.generated.append((start, out.size))

                found.append(learned)
            case _:
                raise ValueError(f"not allowed in a template: {' '.join(words)}")

    def choice(self, test: str) -> Statement:
        branches = []
        while test.startswith(("if ", "elif ")):
            body, following = self.block("elif", "else", "endif")
            branches.append((self.value(test.split(" ", 1)[1]), _sequence(body)))
            test = following
        if test == "else":
            branches.append((Constant(True), _sequence(self.block("endif")[0])))
        branches = [(check, body) for check, body in branches if not isinstance(check, Constant) or check.value]

        def run(scope: dict, out: Output) -> None:
            for check, body in branches:
                if check(scope):
                    return body(scope, out)

        return run


@dataclass(frozen=True)
class Template:
    """A compiled template: what comes before all turns, for each turn, and after them."""

    before: Statement
    turn: Statement
    after: Statement

    def render_turn(self, role: str | None, text: str | None, index: int, length: int) -> Output:
        """The text of turn ``index`` of ``length``; the first also has what comes before all, the last what comes after."""
        scope, out = {"message": {"role": role or "", "text": text or ""}, "loop": {
            "index0": index, "first": index == 0, "last": index == length - 1, "length": length}}, Output()
        if index == 0:
            self.before(scope, out)
        self.turn(scope, out)
        if index == length - 1:
            self.after(scope, out)
        return out


def compile_template(source: str = TEMPLATE, **constants: object) -> Template:
    """The closures of a template; ``constants`` are names that it may use."""
    compiler = _Compiler(source, constants)
    after, _ = compiler.block()
    if not compiler.sections:
        raise ValueError("a template needs a loop over messages")
    return Template(*compiler.sections, _sequence(after))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in text that the default template made."""
    return ((unescape(role), unescape(said)) for role, said in _TURN.findall(text))


def format_conversations(turns: DataFrame, template: str = TEMPLATE, **constants: object) -> DataFrame:
    """The formatted text of every row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``index`` (the row's place in its conversation, from 0), ``length``
    (the conversation's rows), ``formatted`` and ``generated``, the stretches of ``formatted``
    under the loss mask (``start`` and ``end`` in characters).  A conversation is its rows'
    texts in order of ``index``, with nothing between.  It may be of any length, as no task
    holds a whole one.

    A null role or text counts as empty, and a turn without a number comes first.  Equal turn
    numbers follow role and text, so repeated rows stay, side by side.  Rows without a
    ``conv_id`` are one conversation.
    """
    compiled = compile_template(template, **constants)
    # A key without nulls, so that the join below can use the window's partitions.
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    number = F.coalesce(F.col("turn").cast("bigint"), F.lit(-(1 << 62)))
    rows = turns.select("conv_id", key.alias("key"), number.alias("turn"), F.floor(number / TURNS_TOGETHER).alias("part"), "role", "text")
    order = Window.partitionBy("key", "part").orderBy("turn", "role", "text")
    whole = Window.partitionBy("key")
    parts = rows.groupBy("key", "part").count().select(
        "key", "part", (F.sum("count").over(whole.orderBy("part")) - F.col("count")).alias("before"), F.sum("count").over(whole).alias("length"))
    placed = rows.withColumn("place", F.row_number().over(order) - 1).join(parts, ["key", "part"])

    @F.arrow_udf("struct<formatted:string,generated:array<struct<start:bigint,end:bigint>>>")
    def render(roles: pa.Array, texts: pa.Array, indexes: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = []
        for turn in zip(roles.to_pylist(), texts.to_pylist(), indexes.to_pylist(), lengths.to_pylist()):
            out = compiled.render_turn(*turn)
            rows.append({"formatted": "".join(out.parts), "generated": [{"start": a, "end": b} for a, b in out.generated]})
        return pa.array(rows, pa.struct([("formatted", pa.string()), (
            "generated", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    placed = placed.select("conv_id", (F.col("before") + F.col("place")).alias("index"), "length", "role", "text")
    return placed.withColumn("made", render("role", "text", "index", "length")).select("conv_id", "index", "length", "made.*")
