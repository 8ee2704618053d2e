"""Test ledger-based secret scanning against a row-by-row scan. All credentials are fake."""

from dataclasses import replace

from faultcast.llm.queries import secret_findings
from faultcast.llm.secret_scan import BASE_RULES, SecretLedger
from tests.llm import plain

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX_FOUND = ("hex", 0, 32, 0, 32)
ACCESS_FOUND = ("access", 0, 20, 0, 20)
TEXTS = [
    *plain.EDGE_CASE_TEXTS,
    f'😀 é TOKEN" : "{HEX}" and {ACCESS}',
    f"token=token: abcdefg, toKen=abcdefg, ſecret=abcdefg, passwd=short {HEX[:23]} {ACCESS[:19]} apikey=sixsix",
    plain.generate_text(1, 100_000) + "password = hunter22",
]


def secrets_by_id(findings_df):
    return {
        row.doc_id: [tuple(secret) for secret in row.secrets]
        for row in findings_df.collect()
    }


def test_corpus_findings_match_reference(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in plain.read_table(corpus)}
    rows = secret_findings(spark, corpus).collect()
    assert len(rows) == len(texts) and sum(row.n_assign for row in rows) > 0
    for row in rows:
        secrets = plain.base_secrets(texts[row.doc_id])
        spans = [f"{kind}:{start}:{end}" for kind, start, end, *_ in secrets]
        assert row.base_sha256 == plain.sha256(",".join(spans))
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert set(spans) <= set(row.spans.split(","))
        assert {f"{kind}:{start}:{end}" for kind, *_, start, end in secrets} <= set(
            row.value_spans.split(",")
        )


def test_finding_has_separate_assignment_and_value_spans(spark):
    findings_df = SecretLedger(spark).scan(
        plain.create_documents_df(spark, [f'😀 token = "{HEX}"'])
    )
    assert secrets_by_id(findings_df) == {
        0: [("assign", 2, 43, 11, 43), ("hex", 11, 43, 11, 43)]
    }


def test_handles_edge_cases_and_duplicate_rows(spark):
    docs_df = plain.create_documents_df(
        spark, [*TEXTS, *TEXTS, HEX], [*range(len(TEXTS)), *range(len(TEXTS)), None]
    )
    findings_df = SecretLedger(spark).scan(docs_df)
    assert findings_df.count() == 2 * len(TEXTS) + 1
    assert secrets_by_id(findings_df) == {None: [HEX_FOUND]} | dict(
        enumerate(map(plain.base_secrets, TEXTS))
    )


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path):
    ledger_dir = str(tmp_path / "ledger")

    def scan(texts, rules=BASE_RULES):
        ledger = SecretLedger(spark, ledger_dir, rules)
        findings = secrets_by_id(ledger.scan(plain.create_documents_df(spark, texts)))
        return findings, sorted(
            len(row.rule_versions) for row in ledger.scans().collect()
        )

    assert scan([HEX, HEX, HEX, "plain"])[1] == [3, 3]
    assert scan(["plain", HEX]) == ({0: [], 1: [HEX_FOUND]}, [3, 3])
    assert scan([HEX, ACCESS]) == ({0: [HEX_FOUND], 1: [ACCESS_FOUND]}, [3, 3, 3])
    stricter_rules = (*BASE_RULES[:2], replace(BASE_RULES[2], min_length=40))
    assert scan([HEX, ACCESS], stricter_rules) == (
        {0: [], 1: [ACCESS_FOUND]},
        [1, 1, 3, 3, 3],
    )


def test_redaction_replaces_only_secrets(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        None: None,
        "": "",
        f'é token = "{HEX}" end': 'é token = "[SECRET]" end',
        f"a {private_key} b": "a [SECRET] b",
        "https://ann:madeup@example.com/ Bearer "
        + "z" * 24: "https://ann:[SECRET]@example.com/ Bearer [SECRET]",
        f"ghp_{'Z' * 36} xoxb-{'Z' * 12} eyJ{'Z' * 9}.eyJ{'Z' * 9}.{'Z' * 9}": "[SECRET] [SECRET] [SECRET]",
    }
    docs_df = plain.create_documents_df(spark, list(cases))
    redacted_df = SecretLedger(spark).redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [(row.text, row.blob) for row in redacted_df.sort("doc_id").collect()] == [
        (t, "own") for t in cases.values()
    ]


def test_handles_empty_input(spark):
    assert (
        SecretLedger(spark).scan(plain.create_documents_df(spark, [])).collect() == []
    )
