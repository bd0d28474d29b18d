"""Parse the assignments in a text and trace literals to the variables they flow into.

Supports ``name = value`` and similar syntax in code, shell, INI, TOML, YAML, JSON and query
strings, as well as XML elements and ``#define``. A value is a concatenation of quoted strings,
bare words and variable references, which may also be interpolated as ``$name`` or ``${name}``.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# (weight, pattern) pairs: how strongly a keyword in a variable name indicates a secret.
SENSITIVE_NAME_PATTERNS = (
    (
        1.0,
        r"pass(word|wd|phrase)|_(pwd|pass)_|secret|credential|(api|private|access)_?key",
    ),
    (0.9, r"token_|bearer|_auth(orization)?_|(signing|encryption|master|license)_?key"),
    (0.5, r"_(key|salt|dsn|cookie|signature)_"),
)
# Suffixes that indicate metadata about a secret rather than the secret itself.
METADATA_NAME_PATTERN = (
    r"_(id|name|label|prompt|hint|field|type|path|file|url|length|count|expiry)_$"
)

_IDENTIFIER = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_TARGET = re.compile(
    rf"""<(?P<element>{_IDENTIFIER})>(?=[^<>\n]*+</(?P=element)>)[ \t]*+
    | \#define[ \t]++(?P<macro>\w++)[ \t]++
    | (?<![\w.-])[.-]*+(?P<name>{_IDENTIFIER})["']?\]?
      (?::[ \t]++[\w.\[\]&]++(?=[ \t]++=))?
      [ \t]*+(?::=|=>|<-|\+=|=(?!=)|:(?![:/]))[ \t]*+""",
    re.VERBOSE,
)
_OPERAND = re.compile(
    r"""[bfru]{0,2}(?P<quote>"{3}|'{3}|["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    | (?P<bare>(?:\$\{[\w.]++\}|[^\s"'`,;:=&<>()\[\]{}])++(?:={1,2}(?!\S))?)(?![(\[])""",
    re.VERBOSE,
)
_CONCATENATION = re.compile(r"[ \t]*+(?:\+|\|\||\.(?=[ \t]++[\"'$]))[ \t]*+")
_INTERPOLATION = re.compile(r"\$?\{([\w.]++)\}|\$(\w++)")
_WORD_BREAK = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[^A-Za-z]+")


class SensitiveLiteral(NamedTuple):
    """A literal, the variable it is assigned to, and the most sensitive variable it flows into."""

    start: int
    end: int
    value: str
    quoted: bool
    name: str
    target: str
    sensitivity: float


def score_name_sensitivity(name: str) -> float:
    """Score the sensitivity of a snake_case, camelCase, dotted or hyphenated name from 0 to 1."""
    normalised = _WORD_BREAK.sub("_", f"_{name}_").lower()
    if re.search(METADATA_NAME_PATTERN, normalised):
        return 0.0
    return next(
        (
            weight
            for weight, pattern in SENSITIVE_NAME_PATTERNS
            if re.search(pattern, normalised)
        ),
        0.0,
    )


def _iter_operands(text: str, position: int) -> Iterator[re.Match]:
    while operand := _OPERAND.match(text, position):
        yield operand
        if not (operator := _CONCATENATION.match(text, operand.end())):
            return
        position = operator.end()


def find_sensitive_literals(text: str) -> Iterator[SensitiveLiteral]:
    """Yield each literal that flows into a sensitive variable, directly or transitively.

    A reference resolves to the latest preceding assignment, or else to the first one after it.
    """
    targets = [
        (match[match.lastgroup], match.end())
        for match in _ASSIGNMENT_TARGET.finditer(text)
    ]
    bindings = {name: index for index, (name, _) in reversed(list(enumerate(targets)))}
    literals = [[] for _ in targets]
    sources = [[] for _ in targets]
    for index, (name, position) in enumerate(targets):
        for operand in _iter_operands(text, position):
            group = "quoted" if operand["quote"] else "bare"
            value = operand[group]
            references = [
                braced or plain for braced, plain in _INTERPOLATION.findall(value)
            ]
            if group == "bare" and value in bindings:
                references = [value]
            elif _INTERPOLATION.sub("", value):
                literals[index].append(
                    (*operand.span(group), value, group == "quoted", name)
                )
            sources[index] += [bindings[ref] for ref in references if ref in bindings]
        bindings[name] = index

    weights = {name: score_name_sensitivity(name) for name in bindings}
    visited = set()
    for index in sorted(range(len(targets)), key=lambda i: -weights[targets[i][0]]):
        target = targets[index][0]
        stack = [index] if weights[target] else []
        while stack:
            if (source := stack.pop()) not in visited:
                visited.add(source)
                stack += sources[source]
                yield from (
                    SensitiveLiteral(*literal, target, weights[target])
                    for literal in literals[source]
                )
