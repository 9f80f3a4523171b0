"""Tests for trigram-indexed secret scanning against a full regex scan. All credentials used here are fake."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import queries
from storepulse.llm.documents import DOCUMENTS
from storepulse.llm.secret_scan import RULES, find_secrets, redact_secrets
from storepulse.llm.trigrams import TrigramIndex, build_trigram_query
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

SECRET_EXAMPLES = {
    "assign": "Api_Key : 'made/up'",
    "access": "AKIA" + "X" * 16,
    "hex": "ab12" * 6,
    "private_key": "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA\n-----END PRIVATE KEY-----",
    "github_token": "ghp_" + "X" * 36,
    "slack_token": "xoxb-" + "X" * 12,
    "google_key": "AIza" + "X" * 35,
    "stripe_key": "sk_live_" + "X" * 24,
    "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "url_password": "https://user:madeup@example.com",
    "base64": "Xy" * 21 + "==",
}

REGEX_ATOMS = st.sampled_from(
    [
        "a",
        "b",
        "C",
        "ab",
        "abc",
        "é",
        "[ab]",
        "[^a]",
        r"\d",
        ".",
        r"\b",
        "(?i:Ab)",
        "(?=a)",
    ]
)
REGEX_PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=4).map("".join),
        st.tuples(children, children).map("(?:{0[0]}|{0[1]})".format),
        st.tuples(
            children, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}"])
        ).map("(?:{0[0]}){0[1]}".format),
    ),
    max_leaves=8,
)


def find_reference_spans(text: str) -> list:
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


@settings(deadline=None, max_examples=300)
@given(REGEX_PATTERNS)
def test_trigram_index_has_no_false_negatives(pattern):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a", "b", "ab", "abc", "C", "A", "1", "é", " "], k=row % 8)
        )
        for row in range(300)
    ]
    matching_rows = {
        row for row, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_rows <= set(
        TrigramIndex(pa.array(texts)).search(build_trigram_query(pattern))
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    index = TrigramIndex(
        pa.array(["plain words only", None, "", *SECRET_EXAMPLES.values()])
    )
    assert [
        rule.kind
        for rule in RULES
        if 0 in index.search(build_trigram_query(rule.pattern))
    ] == ["base64"]


def test_each_rule_matches_its_example(spark):
    findings_by_id = index_by_doc_id(
        find_secrets(
            with_conflicting_columns(documents(spark, list(SECRET_EXAMPLES.values())))
        )
    )
    assert [
        [secret.kind for secret in findings_by_id[row].secrets]
        for row in range(len(RULES))
    ] == [[r.kind] for r in RULES]


def test_report_matches_full_scan(spark, tmp_path):
    fragments = [
        *'token PASSWD ſecret api _key = " abc AKIA 😀'.split(),
        "Z9" * 4,
        "0f" * 6,
        ": ",
        " ",
        "\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token:abcdefg",
        "f" * 23,
        "AKIA" + "X" * 15,
        f"{generate_text('long', 60_000)} secret=abcdef",
    ]
    documents(spark, texts).write.parquet(DOCUMENTS.path(tmp_path))
    report = index_by_doc_id(queries.secrets(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        row, spans = report[doc_id], find_reference_spans(text or "")
        kind_counts = Counter(span[0] for span in spans)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_redaction_preserves_rows_and_schema(spark):
    texts = [
        f"é token={SECRET_EXAMPLES['hex']} and {SECRET_EXAMPLES['access']}.",
        None,
        "",
        "clean",
        "clean",
    ]
    docs = with_conflicting_columns(documents(spark, texts, ids=[None, 1, 2, 3, 3]))
    redacted = redact_secrets(docs, mask="*")
    assert redacted.dtypes == docs.dtypes and collect_rows(
        redacted.drop("text")
    ) == collect_rows(docs.drop("text"))
    assert collect_rows(redacted, "doc_id", "text") == {
        (None, "é * and *."): 1,
        (1, None): 1,
        (2, ""): 1,
        (3, "clean"): 2,
    }


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
