"""Find literals assigned to sensitive names in source code and configuration files.

The parser supports syntax common to most languages: ``name = value``, ``name: value``, ``"name" => value``,
typed and tuple assignments, ``table["name"] = value``, ``#define NAME value``, ``ENV NAME value``,
``<name>value</name>``, ``--name value``, ``setName(value)``, ``put("name", value)``, records with ``name``
and ``value`` fields, and passwords in URLs or SQL statements. A value is a concatenation of strings, bare words
and identifiers, or a list of concatenations. Every possible result of an expression counts as a value:
conditional branches, fallbacks, lookup defaults, and constructor or decoder arguments.

Previously assigned names are resolved as constants, so a literal is scored against the most sensitive
name it flows into. Strings, comments and blocks may contain embedded code and are parsed recursively.
"""

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, reduce
from itertools import compress
from typing import NamedTuple

from tallyworks.llm.lexer import (
    BARE,
    BLOCK,
    COMMENT,
    JOIN,
    PASSWORD,
    SETTING,
    STRING,
    Tokens,
    tokenize,
    unescape,
)

# These patterns match against the string of token kinds (one character per token); see `lexer`.
_ASSIGNMENT_TARGET = re.compile(
    r"""
      (?<=\n) v? (?P<several>w(?:,w)++) =
    | (?P<typed>w:(?:b|w(?!=))) (?:\[[w,]*+\]|\+w|\?ww)*+ =
    | v (?P<declared>w(?:\[\])?ww?) =
    | w (?P<label>s) \{
    | (?P<name>[ws]|b(?==)) \]? (?:\[w?\])? (?:[=:]|(?P<appends>a))
    | (?P<callee>[wb]) \( (?:(?P<argument>s),)? (?!w=)
    | (?=u)
    """,
    re.VERBOSE,
)
_TERM = r"(?:[stu]|[wbc](?![(\[]))"
_CONCATENATION = re.compile(rf"{_TERM}(?:\++\n*+{_TERM}|s)*+")
_ITEM = rf"{_CONCATENATION.pattern}(?![=:])"
# A string on a following line, a bracketed list, or a dash-prefixed list.
_LIST_VALUES = re.compile(
    rf"""
      \n++ (?=s) {_ITEM}
    | \n*+ [(\[{{] \n*+ {_ITEM} (?:(?:,\n*+|\n++) {_ITEM})*+
    | (?:\n++-{_ITEM})++
    """,
    re.VERBOSE,
)
_TUPLE_VALUES = re.compile(rf"{_ITEM}(?:,{_ITEM})++(?=[\n;])")
# Nesting is limited to three levels, so a token is scanned for at most three enclosing calls.
_BRACKETS = reduce(
    lambda inner, _: rf"[(\[](?:[^()\[\]]++|{inner})*+[)\]]", range(3), "(?!)"
)
# Skips chained assignment targets, then matches a sequence of calls and subscripts, or a concatenation.
_OPERAND = re.compile(
    rf"(?:[wb]=(?=[bst])){{0,3}}(?:(?:w|\[\])?[wb]{_BRACKETS}(?:(?:\+w)?{_BRACKETS})*+|(?P<chain>{_CONCATENATION.pattern}))"
)
_CALL = re.compile(
    rf"[wb]\((?=\n*+(?P<first>{_ITEM})(?:,\n*+(?:w=)?(?P<second>{_ITEM}))?)"
)
# Skips any condition and matches the operator before the next branch. A colon only counts after the first operator.
_BRANCH, _LATER_BRANCH = (
    re.compile(rf"(?:w|\?s?)*+{operator}\n*+") for operator in (r"\|", "[|:]")
)
# The body of a section like ``variable "name" { ... }``, whose ``default`` is treated as assigned to that name.
_SECTION = re.compile(r"[^{}]*+")

_QUOTED_KINDS = STRING + BLOCK + PASSWORD
_SIGILS = "-$@"
_SETTER_CALL = re.compile(
    r"(set|with)[A-Z_]\w*|(?i:pwd|passw(or)?d|(api|secret)_?key|client_?secret)"
)
# Wrapper calls may return a converted first argument; calls with a default may return their second argument.
_WRAPPER_CALL = re.compile(
    r"(?i)(secret)?(str|string|bytes?)|from(hex)?|valueof|atob|b(ase)?64_?decode|unwrap_or|orelse"
)
_CALL_WITH_DEFAULT = re.compile(
    r"(?i)(get_?)?env|get|getproperty|getordefault|fetch|config|coalesce"
)
_KEYED_CALLS = ("env", "get", "set", "put", "define", "Property", "setdefault")
_INTERPOLATION = re.compile(
    r"[$#]?\{\{? *([A-Za-z_][\w.]*+) *\}\}?|\$([A-Z_][A-Z_0-9]*+)\b"
)
_VARIABLE_REFERENCE = re.compile(r"\$[{(]?\w+[})]?|\*[A-Za-z_-]+")
_IDENTIFIER = re.compile(r"[A-Za-z_.]+[!?:]?")
# A run of letters that is too long to be a word and is not camelCase or PascalCase.
_LONG_LETTER_RUN = re.compile(
    r"[a-z]{12,}|(?![a-z]*+(?:[A-Z][a-z]{2,}+)++\Z)[A-Za-z]{12,}"
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Patterns for snake_case names that indicate a secret, a possible secret, or only metadata about one.
_PASSWORD_NAME = re.compile(r"(password|passwd|passphrase)s?(_|$)|(^|_)(pwd|pass)(_|$)")
_SENSITIVE_NAME = re.compile(
    r"(secrets?|token|credentials?)(_|$)|(api|access|private|signing|encryption|license|master)_?(key|tokens)"
)
_SUSPICIOUS_NAME = re.compile(
    r"(^|_)(key|tokens|auth|authorization|bearer|salt|signature|cookie|session|dsn)(_|$)"
)
_METADATA_SUFFIX = re.compile(
    r"_(name|path|file|dir|url|uri|type|length|size|count|field|label|prompt|env|header|ttl|limit|timeout|expiry)$"
    r"|^(max|min|num|n)_"
)
# Case-insensitive prefilter: every sensitive name above and all password syntax contains one of these.
SECRET_KEYWORDS = "pass pwd secret token credential key auth bearer salt signature cookie session dsn :// identified".split()
# Placeholder values that are not real secrets.
_PLACEHOLDER = re.compile(
    r"(.)\1*+|<.*>|%\(?\w*\)?s|none|null|nil|true|false|change_?me|todo|redacted|required|optional|(en|dis)abled"
    r"|(your|example|dummy|placeholder).*",
    re.IGNORECASE,
)
MIN_VALUE_CHARS = 6
# Numbers with fewer digits are not treated as secrets unless assigned to a password name.
_MIN_SECRET_DIGITS = 16
# Values with at least this much entropy get the maximum randomness score.
_MIN_ENTROPY_BITS = 80
_MAX_VALUE_CHARS = 1 << 20
# Comments and blocks nested this deep are parsed as plain code. String nesting is naturally bounded by escaping.
_MAX_REGION_DEPTH = 3


class ScoredLiteral(NamedTuple):
    """A literal's span, the name it flows into, and a score from 0 to 1."""

    start: int
    end: int
    name: str
    score: float


@dataclass(slots=True, eq=False)
class _Assignment:
    name: str
    number: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)
    constants: list["_Assignment"] = field(default_factory=list)
    length: int = 0
    # (sensitivity, total value length, name) of the most sensitive target this assignment flows into.
    target: tuple[float, int, str] = (0.0, 0, "")


class _AssignmentParser:
    """Parses assignments from the tokens of one text. Tokens are referenced by index."""

    def __init__(self, text: str, tokens: Tokens):
        self._text = text
        self._kinds = tokens.kinds.replace(COMMENT, "")
        is_code = tokens.kinds.replace(COMMENT, "\0").encode()
        self._starts, self._ends = (
            array("i", compress(offsets, is_code))
            for offsets in (tokens.starts, tokens.ends)
        )
        self._known: dict[str, _Assignment] = {}
        # Each branch belongs to the first expression that reaches it, so a long conditional is scanned only once.
        self._branches_end = 0

    def assignments(self) -> Iterator[_Assignment]:
        """Yield one assignment per name-value pair, in source order."""
        previous = _Assignment("")
        previous_value = range(0)
        label = ""
        label_end = 0
        for target in _ASSIGNMENT_TARGET.finditer(self._kinds):
            if target["label"]:
                (label,), label_end = (
                    self._names(target, "label"),
                    _SECTION.match(self._kinds, target.end()).end(),
                )
                continue
            for name, value in self._pairs(target):
                is_section_default = name == "default" and target.end() <= label_end
                assignment = _Assignment(
                    label if is_section_default else name, previous.number + 1
                )
                if (
                    name.lower() == "value"
                    and previous.name.lower() in ("name", "key")
                    and previous_value
                ):
                    # In a name/value record, the previous field only supplies this assignment's name.
                    assignment.name, previous.spans = (
                        self._spelling(previous_value[0]),
                        [],
                    )
                if target["appends"] and name in self._known:
                    assignment.constants.append(self._known[name])
                self._read(value, assignment)
                self._known[assignment.name] = previous = assignment
                previous_value = value
                yield assignment

    def _spelling(self, index: int) -> str:
        return self._text[self._starts[index] : self._ends[index]]

    def _names(self, target: re.Match, group: str) -> list[str]:
        return [
            self._spelling(i).lstrip(_SIGILS)
            for i in range(*target.span(group))
            if self._kinds[i].isalpha()
        ]

    def _chains(self, values: re.Match | None) -> list[range]:
        return (
            [
                range(*match.span())
                for match in _CONCATENATION.finditer(self._kinds, *values.span())
            ]
            if values
            else []
        )

    def _callee(self, index: int) -> str:
        return self._spelling(index).replace("::", ".").rpartition(".")[2]

    def _results(self, index: int) -> Iterator[range]:
        """Yield the token range of each concatenation that the expression at `index` may evaluate to."""
        branch_pattern = _BRANCH
        while operand := _OPERAND.match(self._kinds, index):
            if operand["chain"]:
                yield range(*operand.span("chain"))
            for call in _CALL.finditer(self._kinds, *operand.span()):
                if _WRAPPER_CALL.fullmatch(callee := self._callee(call.start())):
                    yield range(*call.span("first"))
                elif call["second"] and _CALL_WITH_DEFAULT.fullmatch(callee):
                    # In ``get("database", "password")`` the second argument is a key, not a default value.
                    second_arg = self._spelling(call.start("second"))
                    if not (
                        _IDENTIFIER.fullmatch(second_arg) and sensitivity(second_arg)
                    ):
                        yield range(*call.span("second"))
            if (
                not (operator := branch_pattern.match(self._kinds, operand.end()))
                or operator.end() <= self._branches_end
            ):
                return
            branch_pattern, index, self._branches_end = (
                _LATER_BRANCH,
                operator.end(),
                operator.end(),
            )

    def _pairs(self, target: re.Match) -> list[tuple[str, range]]:
        """Return a target's (name, value token range) pairs. Non-constant values have an empty range."""
        if target["name"]:
            name = self._spelling(target.start()).lstrip(_SIGILS)
        elif target["several"]:
            names = self._names(target, "several")
            values = self._chains(_TUPLE_VALUES.match(self._kinds, target.end()))
            if len(names) == len(values):
                return list(zip(names, values))
            name = names[-1]
        elif target["callee"]:
            name = self._callee(target.start())
            if target["argument"] and name.endswith(_KEYED_CALLS):
                (name,) = self._names(target, "argument")
            elif target["argument"] or not _SETTER_CALL.fullmatch(name):
                return []
        elif target.lastgroup:
            # In prose, an apparent type may actually be the name, so use the most sensitive candidate.
            name = max(self._names(target, target.lastgroup), key=sensitivity)
        else:
            name = "password"
        values = list(self._results(target.end())) or self._chains(
            _LIST_VALUES.match(self._kinds, target.end())
        )
        return [(name, value) for value in values or [range(0)]]

    def _is_literal(self, index: int, word: str) -> bool:
        """Return whether an unquoted, unresolved word is a literal rather than an unknown identifier."""
        if _VARIABLE_REFERENCE.fullmatch(word):
            return False
        if not _IDENTIFIER.fullmatch(word):
            return True
        if self._kinds[index] == SETTING:
            return word.isalpha()
        is_whole_line = (
            self._kinds[index - 3] in "\n-" and self._kinds[index + 1] == "\n"
        )
        return (
            is_whole_line
            and bool(_LONG_LETTER_RUN.fullmatch(word))
            and not sensitivity(word)
        )

    def _read(self, value: range, assignment: _Assignment) -> None:
        """Add a value's literal spans and referenced constants to the assignment."""
        symbol_table, length = self._known, 0
        for index in value:
            if (kind := self._kinds[index]) == JOIN:
                continue
            lexeme = self._spelling(index)
            if kind in _QUOTED_KINDS:
                names = list(map("".join, _INTERPOLATION.findall(lexeme)))
                is_literal = _INTERPOLATION.sub("", lexeme) if names else lexeme
            elif lexeme in symbol_table:
                names, is_literal = [lexeme], False
            else:
                names = [name.strip("${}()*") for name in lexeme.rstrip("+").split("+")]
                # A constant may be qualified by its class or module.
                names = [
                    name if name in symbol_table else name.rpartition(".")[2]
                    for name in names
                ]
                is_literal = names[0] not in symbol_table and self._is_literal(
                    index, lexeme
                )
            if is_literal:
                assignment.spans.append((self._starts[index], self._ends[index]))
                length += len(lexeme)
            assignment.constants += [
                symbol_table[name] for name in names if name and name in symbol_table
            ]
        assignment.length = min(
            length + sum([constant.length for constant in assignment.constants]),
            _MAX_VALUE_CHARS,
        )


def _to_snake_case(name: str) -> str:
    return "_".join(_NAME_WORD.findall(name)).lower()


def _has_secret_keyword(text: str) -> bool:
    return any(map(text.lower().__contains__, SECRET_KEYWORDS))


def sensitivity(name: str) -> float:
    """Score from 0 to 1 how strongly a name, in any casing style, suggests a secret."""
    if not _has_secret_keyword(name) or _METADATA_SUFFIX.search(
        words := _to_snake_case(name)
    ):
        return 0.0
    return (
        1.0
        if _PASSWORD_NAME.search(words) or _SENSITIVE_NAME.search(words)
        else 0.625 if _SUSPICIOUS_NAME.search(words) else 0.0
    )


def _score_literal(literal: str, value_length: int, name: str) -> float:
    """Score how closely a literal resembles a secret, given the length of the full value it is part of."""
    is_short_number = (
        literal.isdigit() and len(literal) == value_length < _MIN_SECRET_DIGITS
    )
    if value_length < MIN_VALUE_CHARS or _PLACEHOLDER.fullmatch(literal):
        return 0.0
    if is_short_number and not _PASSWORD_NAME.search(_to_snake_case(name)):
        return 0.0
    entropy = -sum(
        count * math.log2(count / len(literal)) for count in Counter(literal).values()
    ) / len(literal)
    randomness = min(entropy * value_length / _MIN_ENTROPY_BITS, 1.0)
    is_prose = (
        sum(
            line.strip().count(" ")
            for line in literal.split("\n")
            if "-----" not in line
        )
        > 1
    )
    return (0.5 + 0.5 * randomness) * (0.4 if is_prose else 1.0)


def _score_top_level_literals(text: str, tokens: Tokens) -> Iterator[ScoredLiteral]:
    """Score literals in sensitive assignments and their constants, propagating targets in reverse source order."""
    cached_sensitivity = cache(sensitivity)
    cached_score = cache(_score_literal)
    stack = [
        item
        for item in _AssignmentParser(text, tokens).assignments()
        if cached_sensitivity(item.name)
    ]
    visited = set()
    while stack:
        if (assignment := stack.pop()) not in visited:
            visited.add(assignment)
            stack += assignment.constants
    best_by_span: dict[tuple[int, int], tuple[float, str]] = {}
    for assignment in sorted(visited, key=lambda item: -item.number):
        direct_target = (
            cached_sensitivity(assignment.name),
            assignment.length,
            assignment.name,
        )
        weight, length, name = best_target = max(assignment.target, direct_target)
        for constant in assignment.constants:
            constant.target = max(constant.target, best_target)
        for span in assignment.spans:
            candidate = weight * cached_score(text[slice(*span)], length, name), name
            best_by_span[span] = max(candidate, best_by_span.get(span, candidate))
    return (
        ScoredLiteral(*span, name, score)
        for span, (score, name) in best_by_span.items()
    )


def find_scored_literals(text: str, depth: int = 0) -> Iterator[ScoredLiteral]:
    """Yield every literal that flows into a sensitive name, unordered. Takes linear time per nesting level."""
    if not _has_secret_keyword(text):
        return
    tokens = tokenize(text, with_regions=depth < _MAX_REGION_DEPTH)
    yield from _score_top_level_literals(text, tokens)
    nested_kinds = (
        (STRING, COMMENT, BLOCK, BARE, SETTING)
        if depth < _MAX_REGION_DEPTH
        else (STRING,)
    )
    for kind, start, end in zip(*tokens):
        if (
            kind in nested_kinds
            and end - start > MIN_VALUE_CHARS
            and _has_secret_keyword(body := text[start:end])
        ):
            inner_text, map_offset = unescape(body) if kind == STRING else (body, int)
            for literal in find_scored_literals(inner_text, depth + (kind != STRING)):
                yield literal._replace(
                    start=start + map_offset(literal.start),
                    end=start + map_offset(literal.end),
                )
