"""Test the secret ledger against a plain regex reference. All credentials here are fake."""

import hashlib
import re
from collections import Counter
from dataclasses import replace

from pyspark.sql.functions import explode, lit

from ridetide.llm import queries
from ridetide.llm.secret_ledger import BASE_RULES, SecretLedger
from tests.llm.support import (
    count_by_columns,
    make_doc,
    make_edge_case_documents,
    table,
)
from tests.support import collect_records

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "MADEUP00" * 2
SECRET_ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
TEXTS = [
    f'\U0001f3a2 é API_KEY\' = "{HEX}" and apikey:{ACCESS}',
    f"password=elevenchars passwd=twelve_chars {HEX[1:]} {ACCESS[:17]} {ACCESS[:18]}",
    "token=secret: made-up-but-swallowed toKen=made-up-with-a-kelvin-sign",
    f"{HEX}{ACCESS}{HEX}",
    f"ü{HEX} token=x " * 5_000,
]


def expected_row(row: dict) -> tuple:
    text = row["text"] or ""
    matches = {
        "assign": [
            m for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text) if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = [
        (kind, *match.span())
        for kind, rule_matches in matches.items()
        for match in rule_matches
    ]
    serialized_spans = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    return row["doc_id"], *map(len, matches.values()), digest, serialized_spans


def test_findings_match_regex_reference_for_every_row(spark, folder_with):
    rows = (
        make_edge_case_documents()
        + [make_doc(*row) for row in enumerate(TEXTS * 2)]
        + [make_doc(None, HEX)] * 2
    )
    findings_df = queries.secret_findings(spark, folder_with(rows))
    assert count_by_columns(findings_df, "*") == Counter(map(expected_row, rows))


def test_extra_rules_add_spans_without_changing_base_digest(spark, folder_with):
    token = "eyJmadeupup.eyJmadeupup.made-up-signature"
    text = f"-----BEGIN RSA PRIVATE KEY----- db://me:madeup@host {token} https://host:80/a@b"
    (actual,) = queries.secret_findings(
        spark, folder_with([make_doc(1, text)])
    ).collect()
    assert actual.spans == "pem:0:31,userinfo:34:47,jwt:52:93"
    assert actual.base_sha256 == hashlib.sha256(b"").hexdigest()


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, tmp_path):
    def scan(texts, rules):
        ledger = SecretLedger(spark, str(tmp_path / "the ledger"), rules)
        report_df = ledger.scan(
            table(spark, [make_doc(*version) for version in enumerate(texts)])
        )
        kinds = {
            r["doc_id"]: [span["kind"] for span in r["findings"]]
            for r in collect_records(report_df)
        }
        scanned_count = ledger.entries().select(explode("rules")).count()
        return [kinds[doc_id] for doc_id in range(len(texts))], scanned_count

    assert scan([HEX, "clean", HEX], BASE_RULES) == ([["hex"], [], ["hex"]], 6)
    assert scan([HEX, ACCESS], BASE_RULES) == ([["hex"], ["access"]], 9)
    stricter_rules = (*BASE_RULES[:2], replace(BASE_RULES[2], min_length=32))
    assert scan([HEX, ACCESS], stricter_rules) == ([[], ["access"]], 11)
    assert scan([HEX], BASE_RULES) == ([["hex"]], 11)


def test_scan_preserves_version_metadata_columns(spark, tmp_path):
    versions_df = table(spark, [make_doc(1, HEX)])
    report_df = SecretLedger(spark, str(tmp_path)).scan(
        versions_df.withColumn("findings", lit(0))
    )
    assert report_df.dtypes[:-2] == versions_df.drop("text").dtypes
    assert collect_records(report_df)[0]["findings"] == [
        {"kind": "hex", "start": 0, "end": 16}
    ]


def test_empty_input_returns_no_findings(spark, folder_with):
    assert queries.secret_findings(spark, folder_with([])).collect() == []
