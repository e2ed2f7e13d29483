"""Incremental secret scanning over every version of every file, in pure Spark SQL.

Each version's text is a blob addressed by its SHA-256, and each rule is versioned by a hash of its
definition. A ledger records which rule versions have scanned each blob, and their findings. A run
scans only the (blob, rule version) pairs missing from the ledger, so copies, reverts and unchanged
files are only hashed, and editing a rule reruns only that rule. Findings are then joined back to
every location of the blob. The ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.sql import is_in, literal, named_columns, recode, struct
from plumbline.llm.documents import sanitize_text, join_doc_attributes
from plumbline.llm.narrow_tables import build_lookup, materialize
from plumbline.operators.frames import with_columns
from plumbline.operators.joins import Lookup
from plumbline.sources.tables import create_append_writer, read_or_empty

# Each blob ID takes 32 bytes.
MAX_BROADCAST_BLOBS = 100_000
PLACEHOLDER = "[REDACTED]"

LEDGER_SCHEMA = {
    "blob_id": "binary",
    "rule_versions": "array<string>",
    "findings": "array<struct<rule_version: string, start: long, end: long, "
    "start_byte: long, end_byte: long, match_start: long>>",
}


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost non-overlapping matches are findings of one kind.

    A finding spans the secret: capture group ``secret_group``, which must end the match. A match
    is dropped if its secret is shorter than ``min_length``. ``hint`` is a substring of every
    match, used as a prefilter: texts without it skip the regex.
    """

    kind: str
    pattern: str
    hint: str = ""
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash that changes whenever the rule or the ledger's findings schema changes."""
        return hashlib.sha256(
            repr((astuple(self), LEDGER_SCHEMA["findings"])).encode()
        ).hexdigest()[:16]


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", "AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Service access tokens, identified by their documented prefixes.
SERVICE_RULES = (
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{82,})", "_"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}", "glpat-"),
    SecretRule("google", r"\bAIza[\w-]{35,}", "AIza"),
    SecretRule("slack", r"\bxox[abprs]-\d[A-Za-z0-9-]{20,}", "xox"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{24,}", "k_live_"),
)

# All of the above, plus named key assignments, PEM private keys, JWTs and HTTP credentials.
RULES = (
    *BASE_RULES,
    *SERVICE_RULES,
    SecretRule(
        "named_key",
        r"""(?i)(?:secret|access|private)[_-]?key["']?\x20*[:=]\x20*["']?([\w+/.=-]{16,})""",
        secret_group=1,
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:\s++[\w-]++: .*+){0,8}"
        r"[A-Za-z0-9+/=\s\\]++-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----",
        "-----BEGIN ",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"
    ),
    SecretRule(
        "bearer", r"\bBearer +([A-Za-z0-9+/_.~=-]{20,})", "Bearer ", secret_group=1
    ),
    SecretRule(
        "url_password", r"://[\w.%+-]*+:([^\s/@\[\]]++)(?=@)", "://", secret_group=1
    ),
)


def update_ledger(
    versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES
) -> int:
    """Scan ``text`` incrementally and return the number of (blob, rule version) pairs scanned.

    A blob's scan record and findings share one row, and each task commits its own rows. A failed
    run keeps its progress, and recording a pair twice is harmless.
    """
    return _scan_new_blobs(
        versions, versions.select(_blob_id()).distinct(), ledger_path, rules
    )


def scan_secrets(
    versions: DataFrame,
    ledger_path: str,
    location_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Update the ledger and return the ``location_cols`` and ``findings`` of each row.

    A location is, for example, a path and a revision. Each finding has a ``kind`` and the secret's
    ``start`` and exclusive ``end``, in both code points and bytes. Findings are sorted by start,
    then by rule order, and those from different rules may overlap. The full match, such as an
    assignment including its variable name, runs from code point ``match_start`` to ``end``.

    A null or empty text has no findings, and long texts are not truncated. Every row is returned,
    including duplicates and rows with a null location. Empty input returns no rows, and other
    columns are ignored.
    """
    locations = materialize(
        versions.select(F.struct(*location_cols).alias("place"), _blob_id())
    )
    blob_ids = locations.select("blob_id").distinct()
    _scan_new_blobs(versions, blob_ids, ledger_path, rules)
    joined_df = _load_findings(blob_ids, ledger_path, rules).attach(locations, "place")
    return joined_df.selectExpr("place.*", "coalesce(findings, array()) AS findings")


def redact_secrets(
    docs: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Redact each secret that ``scan_secrets`` finds in ``text``, keeping all rows and columns.

    Overlapping or adjacent secrets are merged into one placeholder. Texts without secrets,
    including nulls, are unchanged. An ``n_chars`` column, if present, is updated for redacted rows.
    """
    blob_ids = materialize(docs.select(_blob_id()).distinct())
    _scan_new_blobs(docs, blob_ids, ledger_path, rules)
    joined_df = join_doc_attributes(
        docs, _load_findings(blob_ids, ledger_path, rules), blob_id=_blob_id()
    )
    redacted_df = with_columns(
        joined_df, text=f"if(findings IS NULL, NULL, {_redact_text('row.text')})"
    )
    row = F.col("row").withField("text", F.expr("coalesce(text, row.text)"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return redacted_df.select(row.alias("row")).select("row.*")


def _redact_text(text_expr: str) -> str:
    """Build a SQL expression that replaces the findings in ``text_expr`` with placeholders.

    With starts and ends sorted independently, each end and the next start bound a secret-free
    segment. Segments are sliced by byte offset from a lambda variable, which unlike a column is
    not copied on each access. This avoids O(text length * findings) runtime.
    """
    slice_inputs = struct(
        data=f"binary(make_valid_utf8({text_expr}))",
        starts="sort_array(findings.start_byte)",
        ends="sort_array(findings.end_byte)",
    )
    gap = "substring(cuts.data, cuts.ends[n - 1] + 1, start - cuts.ends[n - 1])"
    segments = f"""transform(cuts.starts, (start, n) -> string(CASE
        WHEN n = 0 THEN substring(cuts.data, 1, start)
        WHEN start > cuts.ends[n - 1] THEN {gap} END))"""
    suffix = "string(substring(cuts.data, array_max(cuts.ends) + 1))"
    redacted = f"array_join(array_append({segments}, {suffix}), {literal(PLACEHOLDER)})"
    return f"transform(array({slice_inputs}), cuts -> {redacted})[0]"


def _blob_id() -> Column:
    # Make the hash non-nullable so Spark does not compute it again for a join's null filter.
    return F.coalesce(F.unhex(F.sha2(sanitize_text(), 256)), F.lit(b"")).alias(
        "blob_id"
    )


def _read(spark: SparkSession, ledger_path: str) -> DataFrame:
    return read_or_empty(spark, ledger_path, LEDGER_SCHEMA)


def _scan_new_blobs(
    versions: DataFrame,
    blob_ids: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule],
) -> int:
    scanned_df = (
        _read(versions.sparkSession, ledger_path)
        .join(blob_ids, "blob_id", "left_semi")
        .groupBy("blob_id")
        .agg(*named_columns(seen="flatten(collect_set(rule_versions))"))
    )
    rule_versions = literal([rule.version for rule in rules])
    pending_df = materialize(
        blob_ids.join(scanned_df, "blob_id", "left")
        .selectExpr(
            "blob_id",
            f"array_except({rule_versions}, coalesce(seen, array())) AS rule_versions",
        )
        .filter("size(rule_versions) > 0")
    )
    num_blobs, num_pairs = pending_df.selectExpr(
        "count(*)", "coalesce(sum(size(rule_versions)), 0)"
    ).first()
    if num_blobs:
        texts = versions.select(_blob_id(), sanitize_text().alias("text"))
        if num_blobs <= MAX_BROADCAST_BLOBS:
            texts = texts.join(
                F.broadcast(pending_df.select("blob_id")), "blob_id", "left_semi"
            )
        # Duplicates are dropped map-side before the shuffle, so no blob becomes a hot key.
        deduped_df = texts.dropDuplicates(["blob_id"]).join(
            pending_df.hint("merge"), "blob_id"
        )
        create_append_writer(_scan(deduped_df, rules)).parquet(ledger_path)
    return num_pairs


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs and return ledger rows. End offsets are running sums of gap and match lengths."""
    matches = f"concat({', '.join(map(_match_lengths, dict.fromkeys(rules)))})"
    window = "OVER (PARTITION BY blob_id, match.rule_version ORDER BY number)"
    offsets_df = blobs.selectExpr(
        "blob_id", "rule_versions", f"posexplode_outer({matches}) AS (number, match)"
    ).selectExpr(
        "*",
        f"sum(match.step) {window} AS stop",
        f"sum(match.step_bytes) {window} AS stop_byte",
    )
    finding = struct(
        rule_version="match.rule_version",
        start="stop - match.size",
        end="stop",
        start_byte="stop_byte - match.size_bytes",
        end_byte="stop_byte",
        match_start="stop - match.whole_size",
    )
    findings = f"collect_list({finding}) FILTER (WHERE match.counts)"
    return offsets_df.groupBy("blob_id", "rule_versions").agg(
        *named_columns(findings=findings)
    )


def _match_lengths(rule: SecretRule) -> str:
    """Build SQL for a rule's match lengths in ``text`` and the distances between match ends."""
    pattern = literal(rule.pattern)
    version = literal(rule.version)
    parts = f"""arrays_zip(
        split(text, {pattern}),
        regexp_extract_all(text, {pattern}, 0),
        regexp_extract_all(text, {pattern}, {rule.secret_group}))"""
    gap = "part.`0`"
    match = "part.`1`"
    secret = "part.`2`"
    sizes = struct(
        rule_version=version,
        step=f"length({gap}) + length({match})",
        step_bytes=f"octet_length({gap}) + octet_length({match})",
        size=f"length({secret})",
        size_bytes=f"octet_length({secret})",
        whole_size=f"length({match})",
        counts=f"length({secret}) >= {rule.min_length}",
    )
    return f"""CASE
        WHEN array_contains(rule_versions, {version})
            AND contains(text, {literal(rule.hint)}) AND text RLIKE {pattern}
        THEN transform({parts}, part -> {sizes}) ELSE array() END"""


def _load_findings(
    blob_ids: DataFrame, ledger_path: str, rules: Sequence[SecretRule]
) -> Lookup:
    """Load the findings of the current rule versions, omitting blobs that have none."""
    kind_by_version = {rule.version: rule.kind for rule in rules}
    rank_by_version = {version: rank for rank, version in enumerate(kind_by_version)}
    finding = struct(
        kind=recode("rule_version", kind_by_version),
        **{
            name: f"`{name}`"
            for name in ("start", "end", "start_byte", "end_byte", "match_start")
        },
    )
    sort_struct = struct(
        start="start", rank=recode("rule_version", rank_by_version), finding=finding
    )
    return build_lookup(
        _read(blob_ids.sparkSession, ledger_path)
        .selectExpr("blob_id", "inline(findings)")
        .filter(is_in("rule_version", kind_by_version))
        .join(blob_ids, "blob_id", "left_semi")
        .groupBy("blob_id")
        .agg(
            *named_columns(findings=f"sort_array(collect_set({sort_struct})).finding")
        ),
        "blob_id",
    )
