"""Test that detected PII spans match simple reference rules. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pickrank.llm.pii import detect_pii
from pickrank.llm.queries import personal_data
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.made_up import table, with_clashing_columns, write_tables


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_result(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, pii_type, match.end())
        for rule_index, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized = ",".join(
        f"{pii_type}:{start}:{end}" for start, _, pii_type, end in spans
    )
    return (
        doc_id,
        *(serialized.count(pii_type) for pii_type in REFERENCE_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_base_spans_match_reference_rules(spark, folders, tmp_path):
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "007",
        "256",
        "1.2.3",
        "📈",
        "é",
        "\n",
        "x@y.z",
    ]
    fragments += ["4111 1111 1111 1111", "+55 (11) 5555-0100", "00000000000000"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += [
        None,
        *(row[1] for row in read_table_rows(folders["sf0.01"], "documents")),
    ]
    result_df = personal_data(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    ).drop("spans")
    assert_same_rows(result_df, [reference_result(*row) for row in enumerate(texts)])


MASKING_CASES = {
    "📈 ana@mail.example\ufeff, 10.0.0.256 or 10.0.0.25.": "📈 [EMAIL]\ufeff, 10.0.0.256 or [IP].",
    "4111-1111-1111-1111 but 4111-1111-1111-1112": "[CARD] but 4111-1111-1111-1112",
    "BE68 5390 0754 7034 BIC, GB82WEST12345698765432, not GB83WEST1234A698765432": (
        "[IBAN] BIC, [IBAN], not GB83WEST1234A698765432"
    ),
    "529.982.247-25, not 529.982.247-26 or 111.111.111-11": "[CPF], not 529.982.247-26 or 111.111.111-11",
    "Pedido 529.982.247-25": "Pedido 529.982.247-25",
    "SSN: 219-09-9999": "SSN: [SSN]",
    "Part 219-09-9999": "Part 219-09-9999",
    "SSN: 666-09-9999": "SSN: 666-09-9999",
    "Telefone (11) 5555-0100": "Telefone [LOCAL_PHONE]",
    "Scores 202-555-0100": "Scores 202-555-0100",
    "version 1.2.3.4": "version [IP]",
    "x1.2.3.4@5.6.7.8!": "[EMAIL]!",
    "": "",
    None: "",
}


def test_masking_depends_on_checksums_and_context(spark):
    docs_df = with_clashing_columns(
        table(spark, "documents", [(None, text) for text in MASKING_CASES] * 2)
    )
    assert_same_rows(
        detect_pii(docs_df).select("text", "masked"), [*MASKING_CASES.items()] * 2
    )


def test_context_adjusts_score_and_international_phone_matches_once(spark):
    texts = [
        "Server 1.2.3.4",
        "1.2.3.4",
        "1.2.3.4 is the release",
        "call +1 (202) 555-0100",
    ]
    result_df = detect_pii(table(spark, "documents", enumerate(texts))).orderBy(
        "doc_id"
    )
    assert collect_rows(result_df.select("spans.score")) == [
        ([1.0],),
        ([0.75],),
        ([0.55],),
        ([1.0],),
    ]


def test_handles_long_repeated_text_and_many_matches(spark):
    texts = [
        "7" * 1_000_000,
        "a" * 1_000_000 + " a@b.c",
        "a@" + "b." * 300_000,
        "a@b.c " * 50_000,
    ]
    result_df = detect_pii(table(spark, "documents", enumerate(texts))).orderBy(
        "doc_id"
    )
    expected = [texts[0], "a" * 1_000_000 + " [EMAIL]", "[EMAIL].", "[EMAIL] " * 50_000]
    assert [
        masked for (masked,) in collect_rows(result_df.select("masked"))
    ] == expected
