"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import random
import re

from lendwatch.llm.queries import document_secrets
from lendwatch.llm.secret_scan import scan_secrets
from lendwatch.sources.scratch import create_local_dataframe
from tests.llm.corpus import LONG_TEXT, sorted_rows, read_rows, with_clashing_columns

FILES_SCHEMA = "doc_id bigint, owner string, repository string, text string"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *"token Token API_KEY apikey passwd ſecret toKen = : ' \" AKIA 😀 é ab x".split(),
    " ",
    "\n",
]
FRAGMENTS += ["AKIAQQ7Q2QQQ", "7Q2Q", "0a1b2c3d4e5f", "token=", "token = "]


def reference_spans(text: str) -> list[str]:
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


def collect_findings(spark, rows) -> list:
    return scan_secrets(
        with_clashing_columns(create_local_dataframe(spark, rows, FILES_SCHEMA))
    ).collect()


def test_base_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(4)
    texts = [doc["text"] for doc in read_rows(sample_dir, "documents")]
    texts += [
        None,
        "token=token = abcdefg",
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(1500)),
    ]
    docs = create_local_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).selectExpr("*", "'web' AS source")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = document_secrets(spark, str(tmp_path)).collect()
    assert len(report) == len(texts) and all(
        sum(row[column_index] for row in report) for column_index in (1, 2, 3)
    )
    for row in report:
        expected_spans = reference_spans(texts[row.doc_id] or "")
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind, *_ in REFERENCE_RULES
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ] == expected_spans


def test_assignment_span_starts_at_key_and_is_classified_by_value(spark, tmp_path):
    texts = [
        f'😀 token = "{"0a" * 12}"',
        "password=short",
        "token=Zk81qP0v",
        "SECRET: Zk81qP0v",
        "apikey=Zk81qP0v",
    ]
    rows = [(doc_id, text, f"site {doc_id}") for doc_id, text in enumerate(texts)]
    create_local_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report = document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in report] == [
        "assign:2:35,hex:11:35",
        "",
        "assign:0:14",
        "assign:0:16",
        "assign:0:15",
    ]
    assert [row.n_example for row in report] == [0, 0, 1, 1, 1]


def test_owner_count_distinguishes_examples_from_live_credentials(spark, no_broadcasts):
    example_token = "ghp_" + "q7Zt" * 9
    private_token = "ghp_" + "m2Xw" * 9
    rows = [
        (n, f"owner {n % 30}", f"repo {n % 60}", f"{example_token} password=hunter22")
        for n in range(300)
    ]
    rows += [(1000 + n, "acme", f"repo {n}", f"use {private_token}") for n in range(12)]
    rows += [
        (
            2000,
            "solo",
            "repo",
            "db://root:s3cr3t!x@host token: your_token_1 secret=Zk81qP0v",
        )
    ]
    findings = {
        doc_id: [tuple(finding) for finding in spans]
        for doc_id, spans in collect_findings(spark, rows)
    }
    assert findings[0] == findings[299] == [(50, 58, "assign", "example", 30, 60)]
    assert findings[1000] == [(4, 44, "vendor", "live", 1, 12)]
    assert [finding[:4] for finding in findings[2000]] == [
        (10, 18, "url", "live"),
        (31, 43, "assign", "placeholder"),
        (51, 59, "assign", "live"),
    ]


def test_handles_edge_case_rows(spark):
    secret_text = " token=Zk81qP0v"
    rows = [
        (1, "a", "r", None),
        (2, "a", "r", ""),
        (3, "a", "r", LONG_TEXT + secret_text),
        (4, "a", "r", "token=short"),
    ]
    rows += [(None, None, None, secret_text)] * 2
    findings_at_end, findings_at_start = (
        [(offset + 7, offset + 15, "assign", "live", 2, 2)]
        for offset in (len(LONG_TEXT), 0)
    )
    expected = [
        (1, []),
        (2, []),
        (3, findings_at_end),
        (4, []),
        (None, findings_at_start),
        (None, findings_at_start),
    ]
    assert sorted_rows(
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in collect_findings(spark, rows)
    ) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_findings(spark, []) == []
