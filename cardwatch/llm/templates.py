"""Chat template compiler: parses source into an AST, folds constants, and compiles to Python closures.

The language is a sandboxed subset of Jinja syntax:

    {{ value }}   {# comment #}   {% if %} {% elif %} {% else %} {% endif %}
    {% for message in messages %} ... {% endfor %}     exactly once, at the top level
    {% generation %} ... {% endgeneration %}           marks the text that a model is trained to produce
    {% set name = value %}                             applies from here on; inside the loop, scoped to one iteration

A `-` just inside a tag's delimiters strips whitespace on that side. Expressions support literals, lists, variables,
fields, `+ - % ~`, comparisons, `in`, `is defined`, `is none`, `is string`, `and or not`, `a if test else b`, filters
such as `text | trim`, and `raise_exception(reason)` to reject a conversation. Conversation-level access is limited to
`messages[0]` and `messages | length`, so any chunk of a long conversation can be rendered independently.

Field access is restricted to mapping keys and no other calls are allowed, so templates cannot reach Python objects.
They cannot define other loops or recurse, and assigned values are size-limited, so rendering is linear in the input.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple, NoReturn

STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
TAG_PATTERN = re.compile(
    rf"(\{{#.*?#}}|\{{\{{(?:{STRING}|[^'\"])*?}}}}|\{{%(?:{STRING}|[^'\"])*?%}})",
    re.DOTALL,
)
STRING_FILTER_OR_TILDE_PATTERN = re.compile(rf"({STRING})|\|\s*(\w+)\s*(\()?|~")
LOOP_PATTERN = re.compile(r"(\w+)\s+in\s+messages")
ASSIGNMENT_PATTERN = re.compile(r"(?!messages\b)(\w+)\s*=(.*)", re.DOTALL)
FILTER_PREFIX = "filter_"

# Keys present in every scope. They are not valid identifiers, so templates cannot assign to them.
FIRST_MESSAGE = "messages[0]"
MESSAGE_COUNT = "messages | length"

# Maximum size of a variable's expression, in nodes and characters. Without a limit, each `set` could double it.
MAX_VALUE_SIZE = 50_000

Scope = Mapping[str, Any]
# Callback that receives each output fragment and whether it is inside a generation block.
Emit = Callable[[str, bool], None]
Renderer = Callable[[Scope, Emit], None]


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


class ConversationRejectedError(Exception):
    """Raised when a template rejects the conversation being rendered."""


class Constant(NamedTuple):
    value: Any


class Variable(NamedTuple):
    """A variable reference. An undefined variable evaluates to None if `optional` and is an error otherwise."""

    name: str
    optional: bool = False


class Assign(NamedTuple):
    name: str
    value: Any


class Apply(NamedTuple):
    function: Callable
    arguments: tuple


class Conditional(NamedTuple):
    """A conditional whose branches are either both expressions or both blocks."""

    test: Any
    then: Any
    otherwise: Any


class Output(NamedTuple):
    value: Any
    generated: bool


class Block(NamedTuple):
    statements: tuple


class Loop(NamedTuple):
    variable: str
    body: Block


class Template(NamedTuple):
    """Compiled renderers for the prefix, each message (with `variable` and `loop` in scope), and the suffix.

    All three also receive FIRST_MESSAGE and MESSAGE_COUNT, and may raise `ConversationRejectedError`.
    """

    opening: Renderer
    variable: str
    message: Renderer
    closing: Renderer


def _to_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_field(container: Any, key: Any) -> Any:
    return container.get(key) if isinstance(container, Mapping) else None


def _reject_conversation(reason: Any) -> NoReturn:
    raise ConversationRejectedError(_to_text(reason))


LITERALS = {"true": True, "false": False, "none": None}
TESTS = {
    "defined": lambda value: value is not None,
    "none": lambda value: value is None,
    "string": lambda value: isinstance(value, str),
}
FILTERS = {
    "capitalize": lambda value: _to_text(value).capitalize(),
    "default": lambda value, fallback: fallback if value is None else value,
    "length": len,
    "lower": lambda value: _to_text(value).lower(),
    "string": _to_text,
    "trim": lambda value: _to_text(value).strip(),
    "upper": lambda value: _to_text(value).upper(),
}
OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.RShift: lambda left, right: _to_text(left) + _to_text(right),
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}


def compile_template(
    source: str, constants: Scope, filters: Mapping[str, Callable] | None = None
) -> Template:
    """Compile a template with `constants` inlined. Any additional `filters` must be pure functions."""
    statements = parse(source, FILTERS | dict(filters or {})).statements
    loop_indices = [
        index
        for index, statement in enumerate(statements)
        if isinstance(statement, Loop)
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "a template needs exactly one loop over messages, outside any other block"
        )
    bindings = {
        name: Constant(value) for name, value in (LITERALS | dict(constants)).items()
    }
    bindings |= {name: Variable(name) for name in (FIRST_MESSAGE, MESSAGE_COUNT)}
    variable, body = statements[loop_indices[0]]
    prefix = fold_constants(Block(statements[: loop_indices[0]]), bindings)
    body = fold_constants(
        body, bindings | {name: Variable(name) for name in (variable, "loop")}
    )
    suffix = fold_constants(Block(statements[loop_indices[0] + 1 :]), bindings)
    return Template(
        _compile_node(prefix), variable, _compile_node(body), _compile_node(suffix)
    )


def parse(source: str, filters: Mapping[str, Callable]) -> Block:
    """Parse template source into an AST."""
    tokens = _tokenize(source)

    def parse_block(generated: bool, *end_tags: str) -> tuple[Block, str, str]:
        """Parse statements until one of `end_tags`. Return the block and that tag's keyword and content."""
        statements = []
        for keyword, content in tokens:
            if keyword in end_tags:
                break
            if keyword == "<text>":
                statements.append(Output(Constant(content), generated))
            elif keyword == "<value>":
                statements.append(
                    Output(_parse_expression(content, filters), generated)
                )
            elif keyword == "if":
                statements.append(parse_conditional(content, generated))
            elif keyword == "generation":
                statements.append(parse_block(True, "endgeneration")[0])
            elif keyword == "set" and (
                assignment := ASSIGNMENT_PATTERN.fullmatch(content)
            ):
                statements.append(
                    Assign(assignment[1], _parse_expression(assignment[2], filters))
                )
            elif keyword == "for" and (loop := LOOP_PATTERN.fullmatch(content)):
                statements.append(Loop(loop[1], parse_block(generated, "endfor")[0]))
            else:
                raise TemplateError(
                    f"expected {' or '.join(end_tags)}, not {keyword} {content}"
                )
        return Block(tuple(statements)), keyword, content

    def parse_conditional(test: str, generated: bool) -> Conditional:
        then, keyword, content = parse_block(generated, "elif", "else", "endif")
        if keyword == "elif":
            otherwise = parse_conditional(content, generated)
        else:
            otherwise = (
                parse_block(generated, "endif")[0] if keyword == "else" else Block(())
            )
        return Conditional(_parse_expression(test, filters), then, otherwise)

    return parse_block(False, "<end>")[0]


def fold_constants(node: Any, bindings: dict[str, Any]) -> Any:
    """Evaluate constant expressions, eliminate dead branches, and merge adjacent constant outputs.

    `bindings` maps each variable to its folded expression. Assignments update it and are removed from the AST.
    """
    match node:
        case Variable(name, optional):
            if name not in bindings and not optional:
                raise TemplateError(f"unknown name {name}")
            return bindings.get(name, Constant(None))
        case Assign(name, value):
            bindings[name] = _check_expression_size(fold_constants(value, bindings))
            return Block(())
        case Apply(function, arguments):
            arguments = tuple(
                fold_constants(argument, bindings) for argument in arguments
            )
            if function is not _reject_conversation and all(
                isinstance(argument, Constant) for argument in arguments
            ):
                return Constant(function(*(argument.value for argument in arguments)))
            return Apply(function, arguments)
        case Conditional(test, then, otherwise):
            test = fold_constants(test, bindings)
            if isinstance(test, Constant):
                return fold_constants(then if test.value else otherwise, bindings)
            return _fold_branches(Conditional(test, then, otherwise), bindings)
        case Output(value, generated):
            return Output(fold_constants(value, bindings), generated)
        case Block(statements):
            return _merge_statements(
                fold_constants(statement, bindings) for statement in statements
            )
        case Loop():
            raise TemplateError(
                "the loop over messages must not lie inside another block"
            )
    return node


def _fold_branches(node: Conditional, bindings: dict[str, Any]) -> Conditional:
    """Fold both branches and rebind any variable assigned in either one to a conditional over its two values."""
    then_scope = dict(bindings)
    else_scope = dict(bindings)
    folded = Conditional(
        node.test,
        fold_constants(node.then, then_scope),
        fold_constants(node.otherwise, else_scope),
    )
    for name in then_scope | else_scope:
        if then_scope.get(name) is not else_scope.get(name):
            values = (
                scope.get(name, Constant(None)) for scope in (then_scope, else_scope)
            )
            bindings[name] = _check_expression_size(Conditional(node.test, *values))
    return folded


def _check_expression_size(expression: Any) -> Any:
    def get_size(node: Any) -> int:
        match node:
            case Constant(value):
                return len(repr(value))
            case Apply(_, children) | (Conditional() as children):
                return 1 + sum(map(get_size, children))
        return 1

    if get_size(expression) > MAX_VALUE_SIZE:
        raise TemplateError("the template sets a value that is too large")
    return expression


def _merge_statements(statements: Iterator[Any]) -> Block:
    merged = []
    for node in statements:
        for statement in node.statements if isinstance(node, Block) else [node]:
            match merged[-1:], statement:
                case [Output(Constant(prev), prev_generated)], Output(
                    Constant(value), generated
                ) if (prev_generated == generated):
                    merged[-1] = Output(
                        Constant(_to_text(prev) + _to_text(value)), generated
                    )
                case _:
                    merged.append(statement)
    return Block(tuple(merged))


def _compile_node(node: Any) -> Callable[[Scope, Emit], Any]:
    match node:
        case Constant(value):
            return lambda scope, emit: value
        case Variable(name):
            return lambda scope, emit: scope[name]
        case Apply(function, arguments):
            operands = [*map(_compile_node, arguments)]
            return lambda scope, emit: function(
                *[operand(scope, emit) for operand in operands]
            )
        case Conditional():
            test, then, otherwise = map(_compile_node, node)
            return lambda scope, emit: (
                then(scope, emit) if test(scope, emit) else otherwise(scope, emit)
            )
        case Output(value, generated):
            evaluate = _compile_node(value)
            return lambda scope, emit: emit(_to_text(evaluate(scope, emit)), generated)
    renderers = [*map(_compile_node, node.statements)]

    def render_block(scope: Scope, emit: Emit) -> None:
        for render in renderers:
            render(scope, emit)

    return render_block


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (keyword, content) tokens. Plain text, expressions and end of input use <text>, <value> and <end>."""
    parts = ["", *TAG_PATTERN.split(source), ""]
    for prev_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        text = text.rstrip() if tag[2:3] == "-" else text
        if text:
            yield "<text>", text
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "<value>", content
        elif tag.startswith("{%"):
            yield re.fullmatch(r"(\w*)\s*(.*)", content, re.DOTALL).groups()
    yield "<end>", ""


def _parse_expression(source: str, filters: Mapping[str, Callable]) -> Any:
    """Parse an expression with Python's parser after rewriting filters as method calls and `~` as `>>`."""

    def to_python(match: re.Match) -> str:
        return (
            " >> "
            if match[0] == "~"
            else match[1] or f" .{FILTER_PREFIX}{match[2]}{match[3] or '()'} "
        )

    def convert(node: ast.expr) -> Any:
        match node:
            case ast.Constant(str() | int() | None as value):
                return Constant(value)
            case ast.Name(name):
                return Variable(name)
            case ast.Subscript(ast.Name("messages"), ast.Constant(0)):
                return Variable(FIRST_MESSAGE)
            case ast.Call(ast.Attribute(ast.Name("messages"), name), [], []) if (
                name == f"{FILTER_PREFIX}length"
            ):
                return Variable(MESSAGE_COUNT)
            case ast.Call(ast.Name("raise_exception"), [reason], []):
                return Apply(_reject_conversation, (convert(reason),))
            case ast.Compare(value, [ast.Is()], [ast.Name(test)]) if test in TESTS:
                subject = (
                    Variable(value.id, optional=True)
                    if isinstance(value, ast.Name)
                    else convert(value)
                )
                return Apply(TESTS[test], (subject,))
            case ast.Compare(value, [ast.IsNot()], [test]):
                return Apply(
                    operator.not_, (convert(ast.Compare(value, [ast.Is()], [test])),)
                )
            case ast.List(items) | ast.Tuple(items):
                return Apply(lambda *values: values, tuple(map(convert, items)))
            case ast.Attribute(container, key):
                return Apply(_get_field, (convert(container), Constant(key)))
            case ast.Subscript(container, key):
                return Apply(_get_field, (convert(container), convert(key)))
            case ast.UnaryOp(op, operand) if type(op) in OPERATORS:
                return Apply(OPERATORS[type(op)], (convert(operand),))
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in OPERATORS
            ):
                return Apply(OPERATORS[type(op)], (convert(left), convert(right)))
            case ast.BoolOp(op, [first, *others]):
                first = convert(first)
                rest = convert(ast.BoolOp(op, others) if others[1:] else others[0])
                return (
                    Conditional(first, rest, first)
                    if isinstance(op, ast.And)
                    else Conditional(first, first, rest)
                )
            case ast.IfExp(test, then, otherwise):
                return Conditional(convert(test), convert(then), convert(otherwise))
            case ast.Call(ast.Attribute(value, name), arguments, []) if (
                name in filter_methods
            ):
                return Apply(
                    filter_methods[name], tuple(map(convert, [value, *arguments]))
                )
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")

    filter_methods = {
        FILTER_PREFIX + name: function for name, function in filters.items()
    }
    try:
        return convert(
            ast.parse(
                f"({STRING_FILTER_OR_TILDE_PATTERN.sub(to_python, source)})",
                mode="eval",
            ).body
        )
    except SyntaxError as error:
        raise TemplateError(f"cannot read the expression {source!r}") from error
