"""Single-pass lexer for source code, configuration and the surrounding prose.

Besides plain code, the lexer has states for strings, comments, indented blocks and heredocs, and
unquoted values after an assignment operator. Unterminated strings and comments are memoized, so no
range is scanned twice for the same closing delimiter and lexing runs in linear time.
"""

import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Each token kind is a single character, so a parser can pattern-match token sequences. Brackets, commas,
# semicolons, colons, newlines and list-item dashes use their own character as the kind.
WORD, DECLARATOR, STRING, BLOCK, COMMENT = "w", "v", "s", "t", "#"
ASSIGN = "="
APPEND = "a"
JOIN = "+"
OTHERWISE = "|"
OTHER = "?"
# A value identified as a password by the surrounding syntax, e.g. in a URL.
PASSWORD = "u"
# Unquoted values. SETTING is used in contexts where the value cannot be code.
BARE, SETTING = "b", "c"


class Tokens(NamedTuple):
    """Token kinds and spans, stored in nine bytes per token. String and comment spans exclude the delimiters."""

    kinds: str
    starts: array
    ends: array


# Only the last three words in a run of plain words can matter, so earlier ones are skipped.
_CODE_TOKEN = re.compile(
    r"""
    [^\S\n]*+ (?:\\\r?\n[^\S\n]*+)*+ (?:
        (?P<sign>[\n,;()\[\]{}+.|](?<!\n(?=[ ]*+-[ ]))(?<!\+(?==))(?<!\|(?=\|)))
      | \n [ ]*+ (?P<item>-) [ ]
      | (?:\#define|ENV|(?i:setenv)) [ \t]++ (?P<macro>\w++) [ \t]++ (?!=)
      | (?:(?<=\()(?:def[a-z]*+|setq)[ ]|set[ ]\$?|(?<![^\s{]):) (?P<symbol>[\w-]++) [ ]++ (?=")
      | (?P<option>--\w[\w-]*+(?=[ ]++[^\s=:-])|PASSWORD(?=[ ]'))
      | (?<=:[ ]) & (?P<anchor>[\w-]++) (?=[ ])
      | < (?:\w++[ ](?:name|key)=")? (?P<tag>[A-Za-z_][\w.-]*+) "? > (?:<!\[CDATA\[|(?=[^<\s]++</))
      | (?P<heredoc><<) [<~-]? ["']? [A-Z_]++ ["']? \r?\n
      | :// [^\s:/@]*+ : (?P<password>[^\s/@"']++) @
      | (?:IDENTIFIED[ ](?:WITH[ ]\w++[ ])?BY[ ]['"] | (?<![^\n])(?:requirepass|masterauth)[ ]"?
          | machine[ ]\S++\s++login[ ]\S++\s++password[ ]) (?P<directive>[^\s"']++)
      | (?P<operator>:=|=>|\+=|\|\|=|\?\??=|<<?-(?=[ ])|=(?!=)|:(?![:/]))
      | (?P<otherwise>\|\||\?[?:]|(?<=[ ])(?:\?|or|else)(?=[ ]))
      | (?<!\w) [bfruL@]{0,2}+ (?P<quote>"{3}|'{3}|\\?"|['`])
      | (?P<declarator>(?:var|const|let|Dim|Const)(?=[ ]\w))
      | (?:[a-z]++[ ](?=(?:[a-z]++[ ]){3}))*+ (?P<word>[\w$@-][\w$.-]*+)
      | (?P<comment>(?<!\S)(?:\#|//|/\*)|<!--)
      | (?P<other>[=!<>]=++|::|\\?.|\Z)
    )
    """,
    re.VERBOSE,
)
_HEREDOC_TERMINATOR = r"\r?\n[ \t]*+[A-Z_]++(?![^;\r\n])"
# Body and closing patterns per opening delimiter. A quote followed by a word character never closes a string.
_BODY_PATTERNS = {
    opening: re.compile(f"(?P<body>{body})(?P<closing>{closing})?")
    for opening, body, closing in [
        *(
            (quote, rf"(?:[^{quote}\\\n]++|\\(?s:.))*+", rf"{quote}(?!\w)")
            for quote in "\"'`"
        ),
        *(
            (
                quote * 3,
                rf"(?:[^{quote}\\]++|\\(?s:.)|{quote}(?!{quote * 2}))*+",
                quote * 3,
            )
            for quote in "\"'"
        ),
        ('\\"', r'(?:[^"\\\n]++|\\[^"\n])*+', r'\\"'),
        ("#", ".*", ""),
        ("//", ".*", ""),
        ("/*", r"(?:[^*]++|\*(?!/))*+", r"\*/"),
        ("<!--", r"(?:[^-]++|-(?!->))*+", "-->"),
        ("<<", rf"(?:[^\r\n]++|(?!{_HEREDOC_TERMINATOR})\s)*+", _HEREDOC_TERMINATOR),
    ]
}
_TOKEN_KINDS = {
    "declarator": DECLARATOR,
    "password": PASSWORD,
    "directive": PASSWORD,
    "otherwise": OTHERWISE,
}
_REGION_KINDS = {"comment": COMMENT, "heredoc": BLOCK}
# Regex groups for names assigned without an operator, mapped to the token kind of an unquoted value.
_IMPLICIT_ASSIGNMENT_KINDS = {
    "macro": SETTING,
    "tag": SETTING,
    "symbol": BARE,
    "option": BARE,
    "anchor": BARE,
}
_OPERATORS = {":": ":", "+=": APPEND}

# An unquoted value starts after an optional authorization scheme and must not be a string, call or another key.
# A separator terminates it only when another setting follows.
_VALUE_START = (
    r"[ \t]*+(?:(?:Bearer|Basic|Token) )?"
    r"""(?![bfruL@]{0,2}\\?["'`]|[\w.-]++:(?!\S)|(?:new |await )?[A-Za-z_.]++[(\[]|\#\s|/\*|\\\r?\n|&[\w-]++ )"""
)
_BARE_VALUE = re.compile(
    _VALUE_START
    + r"""((?:\$[{(]\w++[})]|[^\s"'`,;&=<>(){}\[\]]|=(?!["'])|&(?![\w.-]++=|[&\s]|amp;))++)"""
)
_SETTING_VALUE = re.compile(
    _VALUE_START
    + r"""(?![(\[{<]|\$\()((?:[^\s"'`,;&]|[,;&](?![\w.-]++=|[&\s]|\Z))++)"""
)
_SETTING_NAME = re.compile(r"(?<!\S)(?:[A-Z][A-Z0-9_]*+|--[\w-]++)=")
_BLOCK_SCALAR = re.compile(
    r"[ ]++[|>][+-]?[ \r]*+\n([ ]++)(\S(?:.*\S)?(?:\s*\n\1.*\S)*+)"
)
_ESCAPE_SEQUENCE = re.compile(r"""\\([\\"'`/nrt])""")
_ESCAPE_REPLACEMENTS = {"n": "\n", "r": "\r", "t": "\t"}


def _scan(text: str, with_regions: bool) -> Iterator[tuple[str, int, int]]:
    pos = 0
    name_start = 0
    unterminated_until = dict.fromkeys(_BODY_PATTERNS, 0)
    yield "\n", 0, 0
    while pos < len(text):
        token_match = _CODE_TOKEN.match(text, pos)
        value_rule = None
        group = token_match.lastgroup
        pos = token_match.end()
        start, end = token_match.span(group)
        lexeme = text[start:end]
        if group == "sign":
            yield JOIN if lexeme in ".|" else lexeme, start, end
        elif group == "word":
            name_start = start
            yield WORD, start, end
        elif group == "quote" or group in _REGION_KINDS and with_regions:
            body_match = start >= unterminated_until[lexeme] and _BODY_PATTERNS[
                lexeme
            ].match(text, pos)
            if body_match and body_match["closing"] is not None:
                pos = body_match.end()
                yield _REGION_KINDS.get(group, STRING), *body_match.span("body")
            else:
                unterminated_until[lexeme] = (
                    body_match.end() if body_match else unterminated_until[lexeme]
                )
                yield OTHER, start, end
        elif group == "operator":
            yield _OPERATORS.get(lexeme, ASSIGN), start, end
            if (
                lexeme == ":"
                and with_regions
                and (block_match := _BLOCK_SCALAR.match(text, pos))
            ):
                pos = block_match.end()
                yield BLOCK, *block_match.span(2)
            else:
                value_rule = (
                    (SETTING, _SETTING_VALUE)
                    if _SETTING_NAME.fullmatch(text, name_start, pos)
                    else (BARE, _BARE_VALUE)
                )
            name_start = pos
        elif group in _IMPLICIT_ASSIGNMENT_KINDS:
            yield from ((WORD, start, end), (ASSIGN, end, end))
            value_rule = _IMPLICIT_ASSIGNMENT_KINDS[group], _BARE_VALUE
        elif group == "item":
            yield from (("\n", start, start), ("-", start, end))
            value_rule = BARE, _BARE_VALUE
        else:
            yield _TOKEN_KINDS.get(group, OTHER), start, end
        if value_rule and (value_match := value_rule[1].match(text, pos)):
            pos = value_match.end()
            yield value_rule[0], *value_match.span(1)
    yield "\n", pos, pos


def tokenize(text: str, *, with_regions: bool = True) -> Tokens:
    """Tokenize `text`, adding a newline token at each end. Without regions, comments and blocks are lexed as code."""
    kinds = bytearray()
    starts = array("i")
    ends = array("i")
    for kind, start, end in _scan(text, with_regions):
        kinds.append(ord(kind))
        starts.append(start)
        ends.append(end)
    return Tokens(kinds.decode(), starts, ends)


def unescape(body: str) -> tuple[str, Callable[[int], int]]:
    """Return the unescaped string body and a function that maps its offsets back to offsets in `body`."""
    escape_offsets = array(
        "i",
        (
            escape.start() - i
            for i, escape in enumerate(_ESCAPE_SEQUENCE.finditer(body))
        ),
    )
    unescaped = _ESCAPE_SEQUENCE.sub(
        lambda escape: _ESCAPE_REPLACEMENTS.get(escape[1], escape[1]), body
    )
    return unescaped, lambda offset: offset + bisect_left(escape_offsets, offset)
