"""Secret detection and redaction, using a trigram index to prefilter the texts that each rule scans.

The index is partitioned by document: each task indexes its own texts. No postings are shuffled, so a trigram that
occurs in every document does not become a hot key.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.documents import select_id_and_text
from storepulse.llm.tasks import Columns, map_texts
from storepulse.llm.trigrams import TrigramIndex, build_trigram_query

Finding = tuple[str, int, int]


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports the leftmost non-overlapping matches of the ASCII regex ``pattern``.

    A match is reported only if its capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common tokens and keys. The last rule has no required trigram, so it scans every text.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{6,128}@"),
    SecretRule("base64", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{42,}+={1,2}"),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``(doc_id, secrets)`` for every row, including duplicates and null ids. Null text has no secrets.

    Each secret is ``(kind, start, end)``, with offsets in code points. Secrets are sorted by start offset and then by
    rule order. Secrets of different kinds may overlap.
    """
    scan = _build_scanner(rules)
    schema = (
        "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return map_texts(
        select_id_and_text(docs),
        lambda batch: (batch["doc_id"], scan(batch["text"])),
        schema,
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, keeping all rows and columns. Overlapping secrets are merged."""
    scan = _build_scanner(rules)

    def redact(batch: pa.RecordBatch) -> Columns:
        texts = [
            _mask_findings(text, findings, mask)
            for text, findings in zip(batch["text"].to_pylist(), scan(batch["text"]))
        ]
        return texts, batch["row"]

    row_struct = F.struct("*").withField("text", F.lit(""))
    packed_df = docs.select(F.col("text").cast("string"), row_struct.alias("row"))
    redacted_df = map_texts(packed_df, redact, packed_df.schema.toDDL())
    return redacted_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _build_scanner(
    rules: Sequence[SecretRule],
) -> Callable[[pa.Array], list[list[Finding]]]:
    compiled_rules = [
        (rule, re.compile(rule.pattern, re.ASCII), build_trigram_query(rule.pattern))
        for rule in rules
    ]

    def scan(column: pa.Array) -> list[list[Finding]]:
        index = TrigramIndex(column)
        texts = column.to_pylist()
        findings = [[] for _ in texts]
        for rule, regex, query in compiled_rules:
            for row in index.search(query).tolist():
                for match in regex.finditer(texts[row] or ""):
                    if len(match[rule.group] or "") >= rule.min_length:
                        findings[row].append((rule.kind, *match.span()))
        return [
            sorted(row_findings, key=lambda finding: finding[1])
            for row_findings in findings
        ]

    return scan


def _mask_findings(text: str | None, findings: list[Finding], mask: str) -> str | None:
    if not text or not findings:
        return text
    parts, cursor = [], 0
    for _, start, end in findings:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
