"""PII detectors, each pairing anchor substrings with a parser that expands an anchor into a full match.

Anchors are searched for in the normalized text (see `skeleton`). A parser then reads the original text around
the anchor. It never scans back past the end of its previous match, and anchors inside that match are skipped,
so each detector finds leftmost, non-overlapping matches in time linear in the text length.
"""

import hashlib
import ipaddress
import re
import string
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

# Maps (text, anchor start, end of the previous match) to (start, end, is_valid), or None if nothing matches.
Parser = Callable[[str, int, int], tuple[int, int, bool] | None]


class PiiDetector(NamedTuple):
    """A detector for one type of PII. Multiple detectors may share a name."""

    name: str
    anchors: Sequence[str]
    parser: Parser


_LATIN_1 = bytes(range(256)).decode("latin-1")
_NORMALIZATION_TABLE = (
    re.sub("[0-9]", "0", _LATIN_1.lower()).replace("-", " ").encode("latin-1")
)
# Maximum length of the part of a street address that precedes its anchor.
_MAX_LOOKBEHIND = 80


def skeleton(text: str) -> str:
    """Lowercase the text and map digits to ``0`` and hyphens to spaces, preserving code point offsets."""
    return (
        text.encode("latin-1", "replace")
        .translate(_NORMALIZATION_TABLE)
        .decode("latin-1")
    )


def _expand_combinations(*choices: Sequence[str]) -> list[str]:
    return ["".join(parts) for parts in product(*choices)]


def _make_backscan_parser(
    backscan_chars: Collection[str],
    pattern: str,
    is_valid: Callable[[str], bool] = bool,
) -> Parser:
    """Build a parser that scans back over ``backscan_chars``, then matches ``pattern``. A ``value`` group narrows the span."""
    char_set = frozenset(backscan_chars)
    regex = re.compile(pattern)
    group = regex.groupindex.get("value", 0)

    def parse(text: str, pos: int, prev_end: int) -> tuple[int, int, bool] | None:
        while pos > prev_end and text[pos - 1] in char_set:
            pos -= 1
        match = regex.match(text, pos)
        return match and (*match.span(group), is_valid(match[group]))

    return parse


def _make_context_parser(left_pattern: str, right_pattern: str) -> Parser:
    """Build a parser that matches ``left_pattern`` up to the anchor's start and ``right_pattern`` from there on."""
    left_regex = re.compile(rf"(?<![\w.,/-])(?:{left_pattern})\Z")
    right_regex = re.compile(right_pattern)

    def parse(text: str, pos: int, prev_end: int) -> tuple[int, int, bool] | None:
        right_match = right_regex.match(text, pos)
        left_match = right_match and left_regex.search(
            text, max(prev_end, pos - _MAX_LOOKBEHIND), pos
        )
        return left_match and (left_match.start(), right_match.end(), True)

    return parse


def _make_keyword_detector(
    name: str,
    keywords: Sequence[str],
    value: str,
    is_valid: Callable[[str], bool] = bool,
) -> PiiDetector:
    """Build a detector for a value that follows a keyword, allowing a few separators and filler words in between."""
    keyword_pattern = "|".join(
        re.escape(keyword).replace(r"\ ", "[ -]") for keyword in keywords
    )
    gap = r"""[ \t:.#=_"'°-]{1,4}(?:(?:no|nr|n|num|number|id|is|ist|est|es|me|at|on)[ \t:.#="'°-]{1,4}){0,3}"""
    pattern = rf"(?<![^\W_])(?i:(?:{keyword_pattern}){gap})(?P<value>{value})(?!\w)"
    return PiiDetector(
        name,
        _expand_combinations(keywords, " \t:.#=_\"'"),
        _make_backscan_parser("", pattern, is_valid),
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(value: str) -> bool:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)[::-1]
    weighted_digits = (
        sum(divmod(int(digit) << index % 2, 10)) for index, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and sum(weighted_digits) % 10 == 0


def _is_ipv6(value: str) -> bool:
    """Validate an IPv6 address, rejecting short forms such as ``a::b``, which are usually source code identifiers."""
    try:
        return len(re.findall(r"\w+", value)) > 2 and bool(
            _extract_digits(value) and ipaddress.IPv6Address(value)
        )
    except ValueError:
        return False


def _is_iban(value: str) -> bool:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the number is 1 modulo 97."""
    iban = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _is_wallet_address(value: str) -> bool:
    """Validate Base58Check: the last 4 of the 25 bytes must match the start of the payload's double SHA-256."""
    number = reduce(
        lambda acc, digit: acc * 58 + _BASE58_ALPHABET.index(digit), value, 0
    )
    decoded = number.to_bytes(26)[1:]
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest())
        .digest()
        .startswith(decoded[-4:])
    )


def _is_valid_coordinate(value: str) -> bool:
    latitude, longitude = map(float, value.split(","))
    return abs(latitude) <= 90 and abs(longitude) <= 180


_BASE58_ALPHABET = re.sub(
    "[0IOl]", "", string.digits + string.ascii_uppercase + string.ascii_lowercase
)
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
# Detectors that match on format alone. Cards are anchored on their first eight digits, with optional separators.
FORMAT_DETECTORS = (
    PiiDetector(
        "email",
        ["@"],
        _make_backscan_parser(
            _EMAIL_LOCAL_CHARS,
            r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ),
    ),
    PiiDetector(
        "ip",
        ["0.0"],
        _make_backscan_parser(string.digits, r"[0-9]++(?:\.[0-9]++){3}", _is_ipv4),
    ),
    PiiDetector(
        "card",
        _expand_combinations("0", *[["0", " 0"]] * 7),
        _make_backscan_parser("", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    ),
    PiiDetector(
        "phone",
        ["+0"],
        _make_backscan_parser(
            "", r"\+[0-9][ ().0-9-]+[0-9]", _make_digit_count_validator(10, 15)
        ),
    ),
)

# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE GI IL",
    24: "AD CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR EG UA",
    31: "MT",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
# Street name markers: English street types, German suffixes and Romance-language prefixes.
_STREET_TYPES = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Dr Court Ct Place Square Terrace Way".split()
_STREET_SUFFIXES = ["straße", "strasse", "str.", "gasse", "allee", "platz", "weg"]
_STREET_PREFIXES = [
    "rue",
    "avenue",
    "boulevard",
    "chemin",
    "impasse",
    "calle",
    "avenida",
    "plaza",
    "paseo",
    "piazza",
]
_PROPER_NOUN = r"[A-ZÀ-Þ][\w'-]{0,30}+"
_POSTCODE_CITY = rf"(?:,? [0-9]{{4,5}} {_PROPER_NOUN})?"
# Non-ASCII Latin, Greek and Cyrillic letters. Scripts without spaces would leave an email address no left boundary.
_NON_ASCII_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x530))))
_DOMAIN_LABEL = rf"[A-Za-z0-9{_NON_ASCII_LETTERS}-]++"
_HEX_PAIRS = _expand_combinations("0abcdef", ":", "0abcdef:")
_OBFUSCATED_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"
_DOMAIN = rf"{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++"
# URL, HTML and JSON escape sequences for "@".
_ESCAPED_AT_SIGNS = ["%40", "&#64;", "&#064;", "&#x40;", "&commat;", r"\u0040"]
# Optional address suffix: a city followed by a state and ZIP code, or by a UK postcode.
_CITY_POSTCODE = rf"(?:\.?,(?: {_PROPER_NOUN}){{1,3}},? (?:[A-Z]{{2}} [0-9]{{5}}(?:-[0-9]{{4}})?|[A-Z]\w{{1,3}} [0-9][A-Z]{{2}}))?"
# URL prefixes that are followed by a username or account number.
_PROFILE_PREFIXES = "skype: callto: facetime: linkedin.com/in/ xing.com/profile/ reddit.com/user/ paypal.me/ wa.me/".split()
# Issuer prefixes for 16-digit cards. 15-digit cards start with 34 or 37.
_CARD_ISSUER_PREFIXES = "4[0-9]{3}|5[1-5][0-9]{2}|6011|65[0-9]{2}|35[2-8][0-9]"

# Detectors that match on both format and surrounding context.
CONTEXT_DETECTORS = (
    PiiDetector(
        "intl_email",
        ["@"],
        _make_backscan_parser(
            _EMAIL_LOCAL_CHARS + _NON_ASCII_LETTERS, rf"[^@]++@{_DOMAIN}"
        ),
    ),
    PiiDetector(
        "quoted_email",
        ["@"],
        _make_context_parser(
            r"""(?:\w++[.-])?[DOdo]['’][\w.-]++|"[^"\n]++\"""", f"@{_DOMAIN}"
        ),
    ),
    PiiDetector(
        "escaped_email",
        list(map(skeleton, _ESCAPED_AT_SIGNS)),
        _make_backscan_parser(
            _EMAIL_LOCAL_CHARS.replace("%", ""),
            rf"[\w.+-]++(?:{'|'.join(map(re.escape, _ESCAPED_AT_SIGNS))})(?![0-9]){_DOMAIN}",
        ),
    ),
    PiiDetector(
        "spelled_email",
        [" at ", *_expand_combinations(["", " "], ["[at]", "(at)", "{at}"])],
        _make_backscan_parser(
            _EMAIL_LOCAL_CHARS,
            rf"(?ia)[\w.%+-]++(?: ?[\[({{]at[\])}}] ?(?:[\w-]++(?:\.|{_OBFUSCATED_DOT})){{1,4}}[a-z]{{2,}}"
            rf"| at (?:[\w-]++{_OBFUSCATED_DOT}){{1,4}}(?:com|org|net|edu|gov|io|uk|de|fr|es))\b",
        ),
    ),
    PiiDetector(
        "url_user",
        ["://"],
        _make_backscan_parser(
            "", r"(?<=[A-Za-z0-9])://(?P<value>[^\s/?#@\"'<>]++)@[\w\[]"
        ),
    ),
    PiiDetector(
        "profile",
        _PROFILE_PREFIXES,
        _make_backscan_parser(
            "",
            rf"\b(?i:{'|'.join(map(re.escape, _PROFILE_PREFIXES))})(?://)?(?P<value>[\w+][\w.%-]+\w)",
        ),
    ),
    _make_keyword_detector(
        "wallet",
        ["bitcoin", "btc", "wallet"],
        f"[13][{_BASE58_ALPHABET}]{{25,33}}",
        _is_wallet_address,
    ),
    _make_keyword_detector(
        "location",
        ["geo", "gps"],
        r"(?<!-)-?[0-9]{1,2}\.[0-9]{4,15}, ?-?[0-9]{1,3}\.[0-9]{4,15}",
        _is_valid_coordinate,
    ),
    # The "card" detector misses numbers followed by an expiry date or another number; digit grouping shows where they end.
    PiiDetector(
        "grouped_card",
        _expand_combinations(["0000"], ["", " ", "."], ["0000"]),
        _make_backscan_parser(
            "",
            rf"(?<![\w.])(?:(?:{_CARD_ISSUER_PREFIXES})([ .-]?)[0-9]{{4}}(?:\1[0-9]{{4}}){{2}}"
            r"|3[47][0-9]{2}([ .-]?)[0-9]{6}\2[0-9]{5})(?!\w)",
            _is_card_number,
        ),
    ),
    PiiDetector(
        "grouped_phone",
        ["+0 "],
        _make_backscan_parser(
            "", r"\+1[ -]\(?[2-9][0-9]{2}\)?[ -][0-9]{3}[ -][0-9]{4}(?!\w)"
        ),
    ),
    PiiDetector(
        "ipv6",
        _HEX_PAIRS,
        _make_backscan_parser(
            string.ascii_letters + string.digits + ":",
            r"[\w:]*[\w:](?<!\w:)(?:\.[0-9]+)*",
            _is_ipv6,
        ),
    ),
    PiiDetector(
        "mac",
        _HEX_PAIRS,
        _make_backscan_parser(
            string.hexdigits, r"(?i)(?<![\w:])[0-9a-f]{2}(?::[0-9a-f]{2}){5}(?!:?\w)"
        ),
    ),
    PiiDetector(
        "iban",
        _expand_combinations(
            " ".join(_IBAN_COUNTRIES_BY_LENGTH.values()).lower().split(), ["00"]
        ),
        _make_backscan_parser("", rf"\b(?:{_IBAN})\b", _is_iban),
    ),
    PiiDetector(
        "national_id",
        ["000 00 0000"],
        _make_backscan_parser(
            "",
            r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?!-?\w)",
        ),
    ),
    _make_keyword_detector(
        "national_id",
        [
            "ssn",
            "social security",
            "passport",
            "passeport",
            "pasaporte",
            "reisepass",
            "national id",
            "tax id",
            "dni",
        ],
        r"[A-Z]{0,3}[0-9](?:[ -]?[0-9]|[A-Z]){5,18}",
        _make_digit_count_validator(6, 15),
    ),
    _make_keyword_detector(
        "national_id",
        [
            *_expand_combinations(
                ["driver's ", "drivers ", "driving "], ["license", "licence"]
            ),
            "nhs",
            "medicare",
            "steuer id",
        ],
        r"[A-Z]{0,5}[0-9](?:[ -]?[0-9]|[A-Z]){5,18}",
        _make_digit_count_validator(6, 15),
    ),
    _make_keyword_detector("account", ["sort code"], r"[0-9]{2}(?:[ -]?[0-9]{2}){2}"),
    _make_keyword_detector(
        "account",
        [
            "account",
            "acct",
            "routing",
            "konto",
            "kontonummer",
            "compte",
            "cuenta",
            "customer",
            "patient",
            "policy",
        ],
        r"[A-Z]{0,4}-?[0-9](?:[ -]?[0-9]|[A-Z]){5,24}",
        _make_digit_count_validator(6, 24),
    ),
    PiiDetector(
        "local_phone",
        ["(000) 000 0000", "(000)000 0000", "000 000 0000", "000.000.0000"],
        _make_backscan_parser(
            "",
            r"(?<![\w.-])(?:\([2-9][0-9]{2}\) ?[0-9]{3}[ -]|[2-9][0-9]{2}([.-])[0-9]{3}\1)[0-9]{4}(?![.-]?\w)",
        ),
    ),
    _make_keyword_detector(
        "local_phone",
        [
            "tel",
            "tél",
            "phone",
            "telephone",
            "téléphone",
            "telefon",
            "teléfono",
            "mobile",
            "fax",
            "call",
            "sms",
        ],
        r"\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}",
    ),
    _make_keyword_detector(
        "birth_date",
        [
            "date of birth",
            "birth date",
            "birthdate",
            "dob",
            "geburtsdatum",
            "date de naissance",
            "fecha de nacimiento",
        ],
        rf"[0-9]{{1,4}}(?:[./-][0-9]{{1,4}}){{2}}|(?:[0-9]{{1,2}}\.? \w{{3,10}}|{_PROPER_NOUN} [0-9]{{1,2}},?) [0-9]{{4}}",
    ),
    PiiDetector(
        "address",
        _expand_combinations(" ", [street.lower() for street in _STREET_TYPES]),
        _make_context_parser(
            rf"[0-9]{{1,5}}[A-Za-z]?(?: (?:{_PROPER_NOUN}\.?|[0-9]{{1,3}}(?:st|nd|rd|th))){{1,4}}",
            rf" (?:{'|'.join(_STREET_TYPES)})\b(?:\.?,? (?:Apt|Suite|Unit|Flat)\.? \w{{1,5}})?{_CITY_POSTCODE}",
        ),
    ),
    PiiDetector(
        "address",
        _expand_combinations(["p.o. box", "po box", "postfach"], [" 0"]),
        _make_backscan_parser(
            "", rf"\b[^0-9]++[0-9]{{1,8}}\b{_CITY_POSTCODE}{_POSTCODE_CITY}"
        ),
    ),
    PiiDetector(
        "address",
        _expand_combinations(_STREET_SUFFIXES, [" 0"]),
        _make_context_parser(
            rf"{_PROPER_NOUN} ?", rf"\S+ [0-9]{{1,3}}[a-z]?\b{_POSTCODE_CITY}"
        ),
    ),
    PiiDetector(
        "address",
        _expand_combinations(["0 ", "0, "], _STREET_PREFIXES, " "),
        _make_context_parser(
            "[0-9]{0,3}",
            rf"[0-9],? \w+ (?:(?:de|du|des|la) |[dl]'){{0,2}}{_PROPER_NOUN}(?: {_PROPER_NOUN}){{0,3}}{_POSTCODE_CITY}",
        ),
    ),
    PiiDetector(
        "address",
        _expand_combinations(_STREET_PREFIXES, " "),
        _make_context_parser(
            "",
            rf"{_PROPER_NOUN}(?: (?:de|del|la|los)\b){{0,2}}(?: {_PROPER_NOUN}){{1,4}},? [0-9]{{1,3}}\b{_POSTCODE_CITY}",
        ),
    ),
)
