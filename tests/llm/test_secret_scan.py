"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import json
import random
import re
import string
import time

import pytest

from tallyworks.llm import jobs, secret_scan
from tallyworks.llm.assignments import find_scored_literals
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    unruly_rows,
    write_documents,
)
from tests.support import assert_rows_equal

VALUE = "q7Zp-41xK9vTm2Lw"
HEX = "0123456789abcdef" * 2
TEXTS = [
    f'\U0001f600 token = "{HEX}" and PassWord:hunter2',
    "secret=short token=password=abcdef api_key' :  'a.b/c+d=' apikey=\tabcdefgh",
    "ſecret=abcdefgh toKen=abcdefgh",
    f"AKIA{'X' * 15} AKIA{'X' * 16} xAKIAAKIA{'7' * 30}",
    f"{HEX[:23]} {HEX[:24]}G{HEX.upper()}",
    f"{'filler ' * 200_000}passwd={VALUE}",
]
ROWS = [*unruly_rows(), *((1000 + n, text, "web") for n, text in enumerate(TEXTS))]
ADVERSARIAL_INPUTS = [
    "a=",
    'a="',
    "pwd = pwd + pwd + 'x1'\n",
    "a.",
    "a: ",
    "<a>",
    "a=b(",
    "a=b=c",
    '"a": "b" ',
]
ADVERSARIAL_INPUTS += ['a="""\n', "setA", 'get("a", ', "ENV a ", "name: a value: "]
ADVERSARIAL_INPUTS += [
    '\\"',
    ' "a\\"',
    "# ",
    " /* ",
    "<!--",
    "a,",
    "A_",
    "=:",
    "a: |\n ",
]
ADVERSARIAL_INPUTS += ["://a:", "a=&", "a=[", " \n", "' ", "`'\""]

ADVERSARIAL_INPUTS += [
    '"a" ? "b" : ',
    "a = b or ",
    "a = ",
    "a = <<A\nb ",
    "\\\n",
    "--a b ",
    "machine a ",
    'a "b" { ',
]
ADVERSARIAL_INPUTS += ["a=b(c).d(", "a: &b ", "a = b ? c = ", "a: b | "]


def reference_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def find_flagged_literals(text: str) -> dict[str, str]:
    return {
        text[literal.start : literal.end]: literal.name
        for literal in find_scored_literals(text)
        if literal.score >= secret_scan.MIN_SCORE
    }


@pytest.mark.parametrize("rows", [ROWS, []], ids=len)
def test_pattern_findings_and_spans_match_reference_regexes(spark, tmp_path, rows):
    expected = []
    for doc_id, text, _ in rows:
        spans = reference_pattern_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    report = jobs.secret_findings(spark, write_documents(tmp_path, rows)).collect()
    pattern_spans = [
        ",".join(
            span for span in row.spans.split(",") if not span.startswith("literal")
        )
        for row in report
    ]
    assert_rows_equal(
        [
            (*row[:5], serialized_spans)
            for row, serialized_spans in zip(report, pattern_spans)
        ],
        expected,
    )


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark):
    docs = make_documents_df(spark, f"\U0001f600 my_Token' : '{HEX}'", "secret=short")
    findings = [
        row.secrets
        for row in secret_scan.find_secrets(docs).orderBy("doc_id").collect()
    ]
    pattern_spans = [
        [span[:3] for span in spans if span.kind != secret_scan.LITERAL_KIND]
        for spans in findings
    ]
    assert pattern_spans == [[("assign", 5, 47), ("hex", 15, 47)], []]
    assert (
        secret_scan.redact_secrets(docs).orderBy("doc_id").first().text
        == "\U0001f600 my_Token' : '<SECRET>'"
    )


ASSIGNMENT_CASES = [
    (f'dbPass = "{VALUE}"', "dbPass"),
    (f"const signingKey: string = `{VALUE}`;", "signingKey"),
    (f'privateKey := "{VALUE}"', "privateKey"),
    (f'{{"user": "ann", "client_credentials": "{VALUE}"}}', "client_credentials"),
    (f"'PWD' => '{VALUE}',", "PWD"),
    (f'settings["passphrase"] = b"{VALUE}"', "passphrase"),
    (f"export SMTP_PASS={VALUE} # mail", "SMTP_PASS"),
    (f"db:\n  master-key: {VALUE}\n", "master-key"),
    (f'#define LICENSE_KEY "{VALUE}"', "LICENSE_KEY"),
    (f"<db><pwd>{VALUE}</pwd></db>", "pwd"),
    (f"run --auth={VALUE}", "auth"),
    (f'link = "Server=db;Pwd={VALUE};Port=1"', "Pwd"),
    (f'a = "{VALUE}"\nb = a\nconnect(user="ann", pwd=b)', "pwd"),
    (f'A={VALUE}\nDB_PASS="${{A}}"', "DB_PASS"),
    (f"$a = '{VALUE}'; $pwd = $a;", "pwd"),
    (f'class Settings:\n    K1 = "{VALUE}"\nlogin(pwd=Settings.K1)', "pwd"),
    (f"ENV DB_PASS {VALUE}", "DB_PASS"),
    (f'source.setPassword("{VALUE}");', "setPassword"),
    (f'System.setProperty("db.pwd", "{VALUE}");', "db.pwd"),
    (f"define('DB_PASSWORD', '{VALUE}');", "DB_PASSWORD"),
    (f'a = os.getenv("SMTP_PASS", "{VALUE}")', "SMTP_PASS"),
    (f"env:\n  - name: DB_PASS\n    value: {VALUE}\n", "DB_PASS"),
    (f'<add key="DatabasePassword" value="{VALUE}"/>', "DatabasePassword"),
    (f"url = postgres://ann:{VALUE}@db:5432/app", "password"),
    (f'static char pwd[] = "{VALUE}";', "pwd"),
    (f'var pwd string = "{VALUE}"', "pwd"),
    (f'user, pwd = "ann-4711x", "{VALUE}"', "pwd"),
    (f'login(user, pwd="{VALUE}", retries=3)', "pwd"),
    (f'api_keys = [\n    "{VALUE}",\n]', "api_keys"),
    (f"api_keys:\n  - {VALUE}\nhosts:\n  - db-4711x", "api_keys"),
    (f'{{"password":\n    "{VALUE}"}}', "password"),
    (f"password: |\n  {VALUE}\nuser: ann-4711x\n", "password"),
    (f"config: |\n  db:\n    password: >-\n      {VALUE}\n    user: ann\n", "password"),
    (f"a = 1  # don't keep pwd = '{VALUE}' here", "pwd"),
    (f'pwd = /* for now */ "{VALUE}"', "pwd"),
    (f"'Tis said that the password = '{VALUE}' isn't safe.", "password"),
    (f"Settings: password = {VALUE}", "password"),
    (f"OPTIONS=-Ddb.password={VALUE}", "Ddb.password"),
    (f"see https://example.org/a?user=ann&token={VALUE}&page=2", "token"),
    (
        json.dumps(
            {
                "body": json.dumps(
                    {"note": 'a "b"\n', "inner": json.dumps({"secret": VALUE})}
                )
            }
        ),
        "secret",
    ),
    (f'cut off \\"secret\\": \\"{VALUE}\\", \\"us', "secret"),
    (f"mysql --user ann-4711x --password {VALUE} shop", "password"),
    (f"CREATE USER 'ann-4711x' IDENTIFIED BY '{VALUE}';", "password"),
    (f"ALTER ROLE ann WITH PASSWORD '{VALUE}';", "PASSWORD"),
    (f"machine db.example.org\n  login ann\n  password {VALUE}\n", "password"),
    (f"port 6379\nrequirepass {VALUE}\n", "password"),
    (f'curl -H "Authorization: Bearer {VALUE}" example.org', "Authorization"),
    (f'client.user("ann-4711x").password("{VALUE}").build()', "password"),
    (
        f'variable "pwd" {{\n  type = string\n  default = "{VALUE}"\n}}\ndefault = "ann-4711x"',
        "pwd",
    ),
]
# Templates that assign a value to ``pwd``.
EXPRESSION_TEMPLATES = [
    'pwd <- "{}"',
    "pwd ?= {}",
    'pwd ||= "{}"',
    '(def pwd "{}")',
    '{{:user "ann-4711x" :pwd "{}"}}',
    'set $pwd "{}";',
    'pwd = os.environ.get("SETTING_17") or "{}"',
    'a = "{}"\npwd = os.environ["SETTING_17"] or a',
    'pwd = os.getenv("SETTING_17", "{}")',
    'pwd = config(\n    "SETTING_17",\n    default="{}",\n)',
    'const pwd = process.env.X ?? "{}";',
    'const pwd = read("SETTING_17") || "{}";',
    'let pwd = env::var("SETTING_17").unwrap_or("{}");',
    'pwd = stage == "release-17" ? read() : "{}"',
    'pwd = "" if stage == "release-17" else "{}"',
    'pwd = new String("{}")',
    'let pwd = String::from("{}");',
    'pwd := []byte("{}")',
    'pwd = base64.b64decode("{}").strip()',
    'const pwd: &\'static str = "{}";',
    'pwd: str | None = "{}"',
    'Dim pwd As String = "{}"',
    'std::string pwd("{}");',
    'wchar_t *pwd = L"{}";',
    'a = pwd = "{}"',
    'pwd = a = "{}"',
    'pwd = \\\n    "{}"',
    '<property name="pwd">{}</property>',
    "<pwd><![CDATA[{}]]></pwd>",
    "pwd = <<-EOT\n{}\n  EOT\nuser = ann-4711x",
    "shared: &first {}\npwd: *first",
    "pwd: &first {}",
]
ASSIGNMENT_CASES += [
    (template.format(VALUE), "pwd") for template in EXPRESSION_TEMPLATES
]


@pytest.mark.parametrize("text, name", ASSIGNMENT_CASES)
def test_literal_is_attributed_to_its_assignment_target(text, name):
    assert find_flagged_literals(text) == {VALUE: name}


def test_detects_multiline_strings():
    assert find_flagged_literals(f'private_key = """\n{VALUE}\n{VALUE}"""') == {
        f"\n{VALUE}\n{VALUE}": "private_key"
    }


def test_redacts_secrets_without_assignment_operator(spark):
    texts = [
        f"ENV DB_PASS {VALUE}",
        f'a.setPassword("{VALUE}")',
        f"put('pwd', '{VALUE}')",
    ]
    redacted = (
        secret_scan.redact_secrets(make_documents_df(spark, *texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == [
        text.replace(VALUE, "<SECRET>") for text in texts
    ]


def test_literal_with_two_targets_is_reported_once():
    assert (
        len(list(find_scored_literals(f'pwd = os.getenv("DB_PASS", "{VALUE}")'))) == 1
    )


def test_detects_literals_in_all_conditional_branches():
    assert list(find_flagged_literals(f'pwd = a ? "{VALUE}" : b ? "{HEX}" : null')) == [
        HEX,
        VALUE,
    ]


def test_prefilter_passes_all_assignment_cases_to_lexer(spark):
    redacted = secret_scan.redact_secrets(
        make_documents_df(spark, *(text for text, _ in ASSIGNMENT_CASES))
    ).collect()
    assert [row.text for row in redacted if VALUE in row.text] == []


def test_detects_all_parts_of_concatenated_secret():
    text = 'head = "q7Z"\ntail = "p-4" "1xK"\ntail += "9vT"\npwd = head + tail'
    assert find_flagged_literals(text) == dict.fromkeys(
        ["q7Z", "p-4", "1xK", "9vT"], "pwd"
    )


NEGATIVE_CASES = [
    f'title = "{VALUE}"',
    f'a = "{VALUE}"\na = read()\npwd = a',
    f'pwd = a\na = "{VALUE}"',
    f'if pwd == "{VALUE}": pass',
    'pwd = os.environ["DB_PASSWORD_2"]',
    "pwd = config.password",
    'pwd = "${DB_PASSWORD}"',
    'pwd = "changeme"; passphrase = "xxxxxxxx"; key = "colour"; pass = ""',
    'password_file = "/etc/app/secret.txt"',
    'tokenizer = "byte-level-50k"',
    'secret: "there is none at all"',
    'fields = require("password", "user_name_2")',
    f"- name: DB_HOST\n  value: {VALUE}",
    "source.setPassword(entered)",
    'max_tokens = 100000\n{"prompt_tokens": 123456, "eos_token_id": 128001}',
    'tokens = ["quickly", "jumped"]',
    "PASSWORD=$OTHER_ONE\nTOKEN=$(cat file)\nSECRET_KEY=DEFAULT_KEY\nAUTH=disabled",
    "password: SecretString\ntoken = currentValue\npassword = newpasswords",
    "postgres://ann:${DB_PASS}@db and https://example.org:8080/a@b",
    'credentials = {\n  "user_name": "ann-4711x"\n}',
    'pwd = input("Password-4711:")\npwd = vault.read("shop/db-4711")\npwd = os.getenv("SETTING_17")',
    'pwd = settings.get("database", "password")\npwd = raw.decode("iso-8859-1")\npwd = raw.encode("latin-1")',
    "Use the --password option, or --token TOKEN_VALUE, or --secret --verbose-output.",
    "password: *shared_password",
    'token = get_token("service-17")\nThe token "quickly" is an adverb.',
]


@pytest.mark.parametrize("text", NEGATIVE_CASES)
def test_benign_assignments_are_not_flagged(text):
    assert find_flagged_literals(text) == {}


@pytest.mark.parametrize(
    "form, value",
    [
        ("DB_PASS={}", "correcthorsebattery"),
        (
            "export AWS_SECRET_ACCESS_KEY={}\n",
            "wJalrXUtnFEMIKMDENGbPxRfiCYmadeUPforTEST",
        ),
        ("DB_PASS={};USER=ann", "q7Zp&41x(K9,vTm2Lw"),
        ("db:\n  password: {}\n", "correcthorsebattery"),
        ("password = {}", "12345678"),
        (
            "private_key: |\n  {}\nnext: 1",
            "-----BEGIN MADE UP KEY-----\n  bWFkZSB1cA==\n  -----END MADE UP KEY-----",
        ),
    ],
)
def test_unquoted_values_are_matched_in_full(form, value):
    assert list(find_flagged_literals(form.format(value))) == [value]


def test_precision_and_recall_on_injected_secrets():
    rng = random.Random(1)
    injected = set()
    detected = set()
    for seed in range(400):
        value = "".join(
            rng.choices(string.ascii_letters + string.digits * 3, k=rng.randint(20, 40))
        )
        assignment, _ = rng.choice(ASSIGNMENT_CASES)
        benign_code = (
            rng.choice(NEGATIVE_CASES).replace("a = ", "z = ").replace("= a", "= z")
        )
        injected.add(value)
        detected.update(
            find_flagged_literals(
                "\n".join(
                    [
                        generate_text(seed, 60),
                        benign_code,
                        assignment.replace(VALUE, value),
                        generate_text(-seed, 60),
                    ]
                )
            )
        )
    assert len(detected & injected) >= 0.99 * max(len(detected), len(injected))


def test_scans_large_escaped_json_in_linear_time():
    def measure_scan_seconds(n_links: int) -> float:
        text = json.dumps(
            {"html": '<a href="x" id="y">z</a>' * n_links + f'<input token="{VALUE}">'}
        )
        start_time = time.process_time()
        assert find_flagged_literals(text) == {VALUE: "token"}
        return time.process_time() - start_time

    assert measure_scan_seconds(36_000) < 40 * measure_scan_seconds(3600)


@pytest.mark.parametrize("unit", ADVERSARIAL_INPUTS)
@pytest.mark.parametrize("ending", ["", "("])
def test_scans_adversarial_input_in_linear_time(unit, ending):
    start_time = time.process_time()
    list(find_scored_literals("pwd " + unit * 40_000 + " key" + ending))
    assert time.process_time() - start_time < 5


def test_overlapping_findings_are_redacted_once(spark):
    docs = make_documents_df(
        spark, f'token = "{HEX}", x = "{VALUE}"; pwd = x', "nothing here", None
    )
    redacted = [
        row.text for row in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()
    ]
    assert redacted == [
        'token = "<SECRET>", x = "<SECRET>"; pwd = x',
        "nothing here",
        None,
    ]
