"""Incremental secret scanning backed by a ledger of content-addressed blobs, using only Spark SQL expressions."""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.arrays import with_pushdown_barrier
from tallyforge.llm.frames import unpack_row, pack_row
from tallyforge.operators.joins import lookup_join
from tallyforge.runtime import materialize
from tallyforge.sources.tables import Table

LEDGER_SCHEMA = "blob binary, rules array<bigint>, findings array<struct<rule: bigint, start: bigint, end: bigint>>"
CHUNK_CHARS = 256


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of the Java regex ``pattern``.

    A match is reported only if capture group ``group`` has at least ``min_length`` characters. The pattern must not
    match the empty string. A finding spans the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule's fields, so that any change to the rule triggers a rescan."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


# Values assigned to credential-like names, AWS access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# PEM private keys, JSON web tokens, service tokens with a known prefix, and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,31}-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("url_password", r"://[^\s:/@]{1,64}+:[^\s/@]{3,128}+@"),
)


def scan_secrets(
    file_versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    path_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a ``findings`` array to each file version, with ``kind`` and ``[start, end)`` offsets in code points.

    Each row has a ``text`` column and is identified by ``path_columns``. Texts are content-addressed by SHA-256, and the
    ledger at ``ledger_path`` records the rule versions applied to each blob and their findings. Only missing
    (blob, rule) pairs are scanned. Results are appended in a single commit, so an interrupted run leaves the ledger
    unchanged. The ledger never stores the secrets themselves.

    Findings are sorted by start offset, then by rule order; findings from different rules may overlap. Texts are never
    truncated, and null is treated as empty. Each input row produces one output row, including duplicates and rows with
    a null path. Other columns pass through, but an existing ``findings`` column is replaced.
    """
    ledger = Table(file_versions.sparkSession, ledger_path, LEDGER_SCHEMA)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blob_hash = F.unhex(F.sha2(text, 256)).alias("blob")
    _scan_new_blobs(
        file_versions.select(
            blob_hash, F.xxhash64(*path_columns).alias("place"), text.alias("text")
        ),
        ledger,
        rules,
    )

    rule_rank = F.array_position(_rule_versions(rules), F.col("rule")).cast("int")
    ledger_findings = (
        ledger.read()
        .select("blob", F.inline("findings"))
        .withColumn("rank", rule_rank)
        .filter("rank > 0")
    )
    kind = F.element_at(F.lit([rule.kind for rule in rules]), F.col("rank")).alias(
        "kind"
    )
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("start", "rank", "end", kind))
    )
    spans = F.transform(
        sorted_findings,
        lambda finding: F.struct(
            *(finding[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    findings_by_blob = materialize(
        ledger_findings.groupBy("blob").agg(spans.alias("findings"))
    )

    joined = lookup_join(
        file_versions.select(blob_hash, pack_row()), findings_by_blob, ["blob"], "left"
    )
    return unpack_row(
        joined.withColumn("findings", F.coalesce("findings", F.array())), "findings"
    )


def redact(scanned: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
    """Replace each span of ``text`` covered by ``findings`` with ``marker``. Texts without findings are unchanged."""
    # With starts and ends sorted independently, any text between the k-th end and the next start is outside all findings.
    gaps_expr = """filter(
        zip_with(
            concat(array(0L), sort_array(findings.end)),
            concat(findings.start, array(bigint(length(text)))),
            (start, end) -> struct(int(start) AS start, int(end - start) AS length)),
        gap -> gap.length >= 0)"""
    # Seeking to a code point scans from the start of the string, so extract each gap from only the chunks around it.
    gap_chunks_expr = f"slice(chunks, int(gap.start div {CHUNK_CHARS}) + 1, int(gap.length div {CHUNK_CHARS}) + 2)"
    gap_texts_expr = f"transform({gaps_expr}, gap -> substr(array_join({gap_chunks_expr}, ''), gap.start % {CHUNK_CHARS} + 1, gap.length))"
    chunks = F.when(
        F.size("findings") > 0,
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHUNK_CHARS}}}+"), 0),
    )
    rows = scanned.select(
        pack_row(), "text", "findings", with_pushdown_barrier(chunks).alias("chunks")
    )
    redacted_text = F.when(
        F.size("findings") > 0, F.array_join(F.expr(gap_texts_expr), marker)
    ).otherwise(F.col("text"))
    return unpack_row(
        rows.select(F.col("row").withField("text", redacted_text).alias("row"))
    )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<bigint>")


def _scan_new_blobs(
    texts: DataFrame, ledger: Table, rules: Sequence[SecretRule]
) -> None:
    """Scan one copy of each blob with its pending rules and append the results. Planning the scan shuffles no text."""
    blobs = texts.groupBy("blob").agg(
        F.min("place").alias("place"), F.count("*").alias("copies")
    )
    applied_rules = (
        ledger.read()
        .groupBy("blob")
        .agg(F.flatten(F.collect_list("rules")).alias("seen"))
    )
    scan_state = materialize(
        blobs.join(applied_rules, "blob", "left").withColumn(
            "seen", F.coalesce("seen", F.array())
        )
    )
    pending_rules = F.array_except(_rule_versions(rules), "seen")
    is_pending = F.size(pending_rules) > 0
    is_repeated = F.expr("copies > 1 OR size(seen) > 0")
    num_pending, num_repeated = scan_state.select(
        F.count_if(is_pending), F.count_if(is_repeated)
    ).first()
    if not num_pending:
        return

    # Either lookup table yields the same scans, so join the smaller one. When most blobs are new, that is repeated_blobs.
    pending_blobs = scan_state.filter(is_pending)
    repeated_blobs = scan_state.filter(is_repeated)
    to_scan = (
        lookup_join(texts, pending_blobs, ["blob", "place"])
        if num_pending <= num_repeated
        else _deduplicate_blobs(texts, repeated_blobs)
    )
    entries = pending_blobs.join(
        _extract_findings(to_scan, rules), "blob", "left"
    ).select("blob", pending_rules.alias("rules"), "findings")
    ledger.append(entries, delivery=uuid.uuid4().hex)


def _deduplicate_blobs(texts: DataFrame, repeated_blobs: DataFrame) -> DataFrame:
    """Keep each blob's lowest ``place`` and add its ``seen`` rules. Blobs not in ``repeated_blobs`` are new and unique."""
    joined = lookup_join(
        texts,
        repeated_blobs.withColumnRenamed("place", "first_place"),
        ["blob"],
        "left",
        uses="copies",
    )
    return joined.filter("place = coalesce(first_place, place)").withColumn(
        "seen", F.coalesce("seen", F.array())
    )


def _extract_findings(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the findings for each blob, omitting blobs that have none.

    Spark's regex functions do not return match offsets, so each end offset is a running sum of gap and match lengths.
    """
    by_rule = blobs.select("blob", F.inline(F.array(*map(_match_rule, rules))))
    matches = (
        by_rule.select("blob", "rule", F.posexplode("matches"))
        .select("blob", "rule", "pos", "col.*")
        .distinct()
    )
    with_offsets = matches.selectExpr(
        "*", "sum(gap + length) OVER (PARTITION BY blob, rule ORDER BY pos) AS end"
    )
    spans = F.expr("collect_list(struct(rule, end - length AS start, end)) AS findings")
    return with_offsets.filter("passes").groupBy("blob").agg(spans)


def _match_rule(rule: SecretRule) -> Column:
    """Return a struct of the rule version and each match's preceding gap, length and ``min_length`` check.

    ``matches`` is null if the rule has already been applied to the blob or does not match.
    """

    def group_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all("text", F.lit(rule.pattern), group),
            lambda part: F.length(part),
        )

    match_stats = F.arrays_zip(
        F.transform(F.split("text", rule.pattern), lambda part: F.length(part)).alias(
            "gap"
        ),
        group_lengths(0).alias("length"),
        F.transform(
            group_lengths(rule.group), lambda length: length >= rule.min_length
        ).alias("passes"),
    )
    should_scan = ~F.array_contains("seen", rule.version) & F.col("text").rlike(
        rule.pattern
    )
    return F.struct(
        F.lit(rule.version).cast("bigint").alias("rule"),
        F.when(should_scan, match_stats).alias("matches"),
    )
