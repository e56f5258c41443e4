"""Test PII masking: direct identifiers against reference regexes, quasi-identifiers against hand-written cases.

All names, addresses and numbers in these tests are synthetic.
"""

import hashlib
import random
import re

from pyspark.sql.functions import length

from offerlens.llm import queries, sanitizing
from tests.helpers import get_physical_plan
from tests.llm.corpus import DOCUMENT_SCHEMA, table

CARD_NUMBER = "4111 1111-1111 1111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(pii_type: str, value: str) -> bool:
    digits = [int(digit) for digit in value if digit.isdigit()][::-1]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 8 <= len(digits) <= 15


def find_expected_spans(text: str | None) -> list[str]:
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]


def test_identifier_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        "a@b.example",
        "@",
        "_",
        "x.y",
        ".",
        "-",
        " ",
        "😀é",
        "\n",
        "192.0.2.1",
    ]
    fragments += ["256", "0", "00255", CARD_NUMBER, "+1 (555) 010-9"]
    texts = [
        "".join(random.Random(n).choices(fragments, k=n % 14)) for n in range(1500)
    ]
    texts += [
        None,
        "",
        "a@b" + ".c" * 50_000,
        "10.0.0.1, " * 3000,
        "a@b.example_c@d.example",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "a@b.example")]
    expected = {doc_id: find_expected_spans(text) for doc_id, text in rows}
    # The reference regexes would take quadratic time on this input.
    rows.append((-1, "7" * 500_000 + " a@b.example"))
    expected[-1] = ["email:500001:500012"]
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    actual = queries.personal_data(spark, str(tmp_path)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        base_spans = ",".join(expected[row.doc_id])
        assert row[1:5] == tuple(base_spans.count(pii_type) for pii_type in PATTERNS)
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert re.fullmatch(
            r"(,(generalized|removed):\d+:\d+)*" if base_spans else "",
            row.spans.removeprefix(base_spans),
        )


def test_generalizes_or_removes_quasi_identifiers(spark):
    texts = [
        "Zqorvath of Thornwick wrote 😀 from zq@mail.example today",
        "Write to ZQ@mail.example, says zqorvath, near Thornwick",
        "Thornwick: ask Zqorvath (zq@mail.example) about the unique kiln",
        "Thornwick has a fair",
        f"Only once: Xylander paid with {CARD_NUMBER} from 192.0.2.7",
        f"+1 555 010 9999@mail.example and {CARD_NUMBER}",
        None,
        *["Copied notice for Quillfeather: 198.51.100.3"] * 40,
        *(f"the thing number {n} of today, from a mail example" for n in range(400)),
    ]
    docs = table(spark, DOCUMENT_SCHEMA, enumerate(texts)).withColumn(
        "n_chars", length("text").cast("BIGINT")
    )
    sanitized_df = sanitizing.sanitize(docs, sanitizing.find_spans(docs))
    rows = sorted(sanitized_df.collect())
    assert sanitized_df.dtypes == docs.dtypes and not re.search(
        "Python|Arrow", get_physical_plan(sanitized_df)
    )
    assert [row.text for row in rows] == [
        "[REMOVED] of th* wrote 😀 from [EMAIL] today",
        "Write to [EMAIL], says [REMOVED], near th*",
        "th*: ask [REMOVED] ([EMAIL]) about the unique kiln",
        "Thornwick has a fair",
        "Only once: [REMOVED] paid with [CARD] from [IP]",
        "[PHONE][EMAIL] and [CARD]",
        None,
        # "Copied" only co-occurs with this address, so it is indistinguishable from a name.
        *["[REMOVED] notice for [REMOVED]: [IP]"] * 40,
        *texts[47:],
    ]
    assert all(row.n_chars == (row.text and len(row.text)) for row in rows)


def test_masks_rare_names_and_preserves_unrelated_rare_words(spark):
    masked_by_text = {
        f"Xylander paid with {CARD_NUMBER} for a kiln at the fair of Ombrelle": (
            "[REMOVED] paid with [CARD] for a kiln at the fair of Ombrelle"
        ),
        "Write to Vexmoor at 192.0.2.9": "Write to [REMOVED] at [IP]",
        "Write to 192.0.2.9": "Write to [IP]",
        "Paid at 192.0.2.9": "Paid at [IP]",
        "Write to jubwick at j@mail.example": "Write to [REMOVED] at [EMAIL]",
        "j@mail.example for jubwick": "[EMAIL] for [REMOVED]",
        "Write to Quillfeather: 198.51.100.3": "Write to [REMOVED]: [IP]",
    }
    texts = [*masked_by_text, *["Write to Quillfeather: 198.51.100.3"] * 39]
    texts += [
        f"write to the fair of {n} for a mail example, paid with at once"
        for n in range(400)
    ]
    docs = table(spark, DOCUMENT_SCHEMA, enumerate(texts))
    rows = sorted(sanitizing.sanitize(docs, sanitizing.find_spans(docs)).collect())
    assert [row.text for row in rows] == [
        masked_by_text.get(text, text) for text in texts
    ]


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, DOCUMENT_SCHEMA, [])
    spans = sanitizing.find_spans(docs)
    assert (
        sanitizing.sanitize(docs, spans).isEmpty()
        and sanitizing.with_spans(docs, spans).isEmpty()
    )
