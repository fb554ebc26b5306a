"""Parse assignments in source code and configuration files, with constant propagation.

A single lenient grammar covers Python, JavaScript, Go, Java, PHP, shell, JSON, YAML, TOML, INI and XML, including
snippets embedded in prose. Parsing is linear in the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_ASSIGNMENT_TARGET = re.compile(
    r"""
    <(?P<element>[A-Za-z_][\w.:-]*+)>(?=[^<>\n]++</(?P=element)>)
  | (?<![\w$.-]) -{0,2} \$? (?P<name>[A-Za-z_][\w.-]*+) ["']?\]? [ \t]*+
    (?: :[ \t]*+&?(?:str|bytes|string|String|Final|Optional)\b[\w\[\]]*+[ \t]*+=
      | (?P<appends>[+.]=) | := | => | =(?!=) | :(?![:/]) ) [ \t]*+
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r'''
    (?P<prefix>[rRbBuUfF]{0,2})
    (?: """(?P<long>(?s:.*?))""" | \'\'\'(?P<long_single>(?s:.*?))\'\'\'
      | "(?P<double>(?:[^"\\\n]++|\\.)*+)" | '(?P<single>(?:[^'\\\n]++|\\.)*+)' | `(?P<ticks>[^`\n]*+)` )
  | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;(){}\[\]<>&])++) (?P<call>[(\[])?
    ''',
    re.VERBOSE | re.ASCII,
)
_OPENING_PAREN = re.compile(r"(?:\(\s*+)?")
_CONCAT_OPERATOR = re.compile(r"[ \t]*+(?:\+|\|\||\.(?=[ $\"']))\s*+|[ \t]*+(?=[\"'])")
_CONCAT_OPERATOR_IN_PARENS = re.compile(r"\s*+(?:\+\s*+|(?=[\"']))")
_NESTED_END = re.compile(r"[=:]|\Z")
_VARIABLE = re.compile(r"\$\{(\w++)\}|\$(\w++)", re.ASCII)
_FORMAT_FIELD = re.compile(r"\{(\w++)\}", re.ASCII)

# In lists of name/value pairs, one of these fields gives the setting name for the "value" field that follows.
_NAMING_FIELDS = frozenset({"name", "key"})


@dataclass(eq=False)
class ExpressionValue:
    """A parsed expression: its own ``literals``, as text spans, and the earlier values it references (``sources``).

    ``length`` and ``alphabet`` describe the resulting string without materializing it, because a few lines that
    repeatedly double a constant would exhaust memory.
    """

    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[ExpressionValue] = field(default_factory=list)
    length: float = 0.0
    alphabet: frozenset[str] = frozenset()
    quoted: bool = False

    def add_literal(self, text: str, start: int, end: int, quoted: bool) -> None:
        if start < end:
            self.literals.append((start, end))
            self._extend(end - start, frozenset(text[start:end]), quoted)

    def add_source(self, source: ExpressionValue) -> None:
        self.sources.append(source)
        self._extend(source.length, source.alphabet, source.quoted)

    def _extend(self, length: float, alphabet: frozenset[str], quoted: bool) -> None:
        self.length += length
        self.alphabet = self.alphabet | alphabet if self.alphabet else alphabet
        self.quoted |= quoted


def parse_assignments(text: str) -> Iterator[tuple[str, ExpressionValue]]:
    """Yield ``(name, value)`` for each assignment, in order. References resolve to a name's most recent value."""
    constants: dict[str, ExpressionValue] = {}
    setting_name, parsed_end = None, 0
    for target in _ASSIGNMENT_TARGET.finditer(text):
        name = target["name"] or target["element"]
        value = ExpressionValue()
        # Assignments nested in a value (e.g. a connection string) are parsed too, but only up to the next
        # assignment operator. Otherwise a chain of them would be rescanned repeatedly.
        limit = (
            len(text)
            if target.start() >= parsed_end
            else _NESTED_END.search(text, target.end()).start()
        )
        if target["element"]:
            value.add_literal(
                text, target.end(), text.index("<", target.end()), quoted=True
            )
        else:
            if target["appends"] and name in constants:
                value.add_source(constants[name])
            parsed_end = max(
                parsed_end,
                _parse_expression(text, target.end(), limit, constants, value),
            )
        if setting_name and name.lower() == "value":
            name = setting_name
        setting_name = (
            text[slice(*value.literals[0])]
            if name.lower() in _NAMING_FIELDS and value.literals
            else None
        )
        constants[name] = value
        yield name, value


def _parse_expression(
    text: str,
    position: int,
    limit: int,
    constants: dict[str, ExpressionValue],
    value: ExpressionValue,
) -> int:
    """Add the concatenated terms at ``position`` to ``value`` and return the end offset. Parsing stops at a call."""
    opening_paren = _OPENING_PAREN.match(text, position, limit)
    position = opening_paren.end()
    concat_pattern = (
        _CONCAT_OPERATOR_IN_PARENS if opening_paren[0] else _CONCAT_OPERATOR
    )
    while term := _TERM.match(text, position, limit):
        position = term.end()
        if term["call"]:
            break
        if not term["bare"]:
            reference_pattern = (
                _FORMAT_FIELD if "f" in term["prefix"].lower() else _VARIABLE
            )
            _interpolate(
                text,
                *term.span(term.lastgroup),
                reference_pattern,
                constants,
                value,
                quoted=True,
            )
        elif all(name in constants for name in term["bare"].rstrip("+").split("+")):
            for name in term["bare"].rstrip("+").split("+"):
                value.add_source(constants[name])
        else:
            if not value.length:
                _interpolate(
                    text, *term.span(), _VARIABLE, constants, value, quoted=False
                )
            break
        if not (concat_match := concat_pattern.match(text, position, limit)):
            break
        position = concat_match.end()
    return position


def _interpolate(
    text: str,
    start: int,
    end: int,
    reference_pattern: re.Pattern,
    constants: dict[str, ExpressionValue],
    value: ExpressionValue,
    quoted: bool,
) -> None:
    for reference in reference_pattern.finditer(text, start, end):
        if source := constants.get(reference[reference.lastindex]):
            value.add_literal(text, start, reference.start(), quoted)
            value.add_source(source)
            start = reference.end()
    value.add_literal(text, start, end, quoted)
