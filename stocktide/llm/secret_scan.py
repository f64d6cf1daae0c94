"""Incremental secret scanning across all versions of a set of texts, with results cached by content hash.

Each text is identified by its SHA-256 hash, the ``blob`` column. The scan cache records which rule versions have
been applied to each blob and the match offsets, but never the secret itself. A run scans only the (blob, rule
version) pairs missing from the cache, then joins the findings back to every row with that blob.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.folder import Folder
from stocktide.llm.batches import Columns, map_texts
from stocktide.llm.tables import broadcast_or_salted_join, materialize, nest_rows
from stocktide.llm.texts import text_bytes
from stocktide.skew.joins import MAX_BROADCAST_KEYS

PLACEHOLDER = "[REDACTED]"

_CACHE_SCHEMA = "blob binary, rules array<string>, matches array<struct<rule:string,start:long,end:long>>"
_FINDINGS_TYPE = "array<struct<kind:string,start:long,end:long>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex detection rule whose capture ``group`` must meet a minimum length and entropy (bits per character).

    ``clue`` is a prefilter: an RE2 pattern over bytes that every match must contain. It is much cheaper than the
    full pattern, which is skipped for texts that fail it. An empty ``clue`` matches every text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    min_entropy: float = 0.0
    clue: str = ""

    @property
    def version(self) -> str:
        """The cache key for this rule definition. Any change to the rule produces a new version."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the full span, in code points, of each leftmost non-overlapping match that meets the thresholds."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[self.group]
            if len(value) >= self.min_length and _entropy(value) >= self.min_entropy:
                yield match.span()


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        clue="(?i)passw|secret|token|api_?key",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18, clue="AKIA"),
    SecretRule("hex", r"[0-9a-f]{16,}", clue="[0-9a-f]{16}"),
)
# Publicly documented key and token formats, followed by a catch-all for long high-entropy strings.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-{5}(?:(?:[^-]++|-(?!-{4}))*+-{5}END [A-Z ]{0,31}-{5})?",
        clue="PRIVATE KEY",
    ),
    SecretRule(
        "service_token",
        r"(?:gh[pousr]_|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}",
        clue="[A-Za-z0-9_-]{24}",
    ),
    SecretRule(
        "web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", clue="eyJ"
    ),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@", clue="://"),
    SecretRule(
        "random",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}",
        min_entropy=4.5,
        clue="[A-Za-z0-9+/_-]{32}",
    ),
)


class ScanCache:
    """Scan results stored as Parquet under ``path``. Supports only one writer at a time.

    The cache is append-only and each entry is valid on its own. After an interrupted run, the next run scans
    whatever is still missing.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ) -> None:
        self._spark, self._path = spark, path
        self._rules = {rule.version: rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the versions of the ``rules`` applied and their ``matches``."""
        if not Folder(self._spark, self._path).last_name("part-*"):
            return self._spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
        return self._spark.read.schema(_CACHE_SCHEMA).parquet(self._path)

    def scan(self, versions: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Update the cache and return each row's ``keys``, ``blob`` and ``findings``.

        ``keys`` identify where a text occurs, such as a path and a revision; they may be null or duplicated.
        Findings are sorted by start offset, then by rule order. A null or empty text gets an empty list.
        """
        locations_df = materialize(
            versions.select(F.struct(*keys).alias("place"), _content_hash())
        )
        self._catch_up(versions, locations_df)
        findings = F.coalesce("findings", F.array().cast(_FINDINGS_TYPE)).alias(
            "findings"
        )
        return self._with_findings(locations_df).select("place.*", "blob", findings)

    def redact(self, docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
        """Update the cache and replace findings with ``placeholder``, merging those that overlap.

        All rows are preserved. Texts without findings, including nulls, are unchanged and never leave the JVM.
        """

        @F.arrow_udf("binary")
        def redact_texts(texts: pa.Array, findings: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), findings.to_pylist())
            return pa.array(
                [
                    spans and _redact_findings(text, spans, placeholder)
                    for text, spans in pairs
                ],
                pa.binary(),
            )

        self._catch_up(docs, docs.select(_content_hash()))
        text_to_redact = F.when(F.col("findings").isNotNull(), text_bytes("row.text"))
        redacted_text = F.coalesce(
            redact_texts(text_to_redact, "findings").cast("string"), "row.text"
        )
        annotated_df = self._with_findings(nest_rows(docs, _content_hash()))
        return annotated_df.select(
            F.col("row").withField("text", redacted_text).alias("row")
        ).select("row.*")

    def _catch_up(self, versions: DataFrame, blobs: DataFrame) -> None:
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        pending_rules = F.array_except(
            F.lit(list(self._rules)), F.coalesce("seen", F.array())
        ).alias("rules")
        pending_df = (
            blobs.select("blob")
            .distinct()
            .join(scanned_df, "blob", "left")
            .select("blob", pending_rules)
        )
        with ExitStack() as scope:
            pending_df = materialize(pending_df.filter(F.size("rules") > 0), scope)
            if not (pending_count := pending_df.count()):
                return
            texts_df = versions.select(_content_hash(), text_bytes())
            if pending_count <= MAX_BROADCAST_KEYS and not self.entries().isEmpty():
                # For a small update, shuffle only the pending texts. Skipped on the first run, when all are pending.
                texts_df = texts_df.join(
                    F.broadcast(pending_df.select("blob")), "blob", "left_semi"
                )
            # Duplicates are also dropped map-side, before the shuffle, so no blob becomes a hot key.
            texts_df = texts_df.dropDuplicates(["blob"]).join(pending_df, "blob")
            map_texts(
                texts_df, partial(_scan_chunk, self._rules), _CACHE_SCHEMA
            ).write.mode("append").parquet(self._path)

    def _with_findings(self, df: DataFrame) -> DataFrame:
        """Add a ``findings`` column with the current rules' matches for each row's blob, or null if there are none."""
        rank = (
            F.array_position(F.lit(list(self._rules)), F.col("rule"))
            .cast("int")
            .alias("rank")
        )
        matches_df = (
            self.entries()
            .select("blob", F.inline("matches"))
            .select("blob", "start", rank, "end")
        )
        kind = F.element_at(
            F.lit([rule.kind for rule in self._rules.values()]), F.col("rank")
        ).alias("kind")
        sorted_matches = F.sort_array(
            F.collect_set(
                F.struct("start", "rank", F.struct(kind, "start", "end").alias("span"))
            )
        )
        findings_df = materialize(
            matches_df.filter(F.col("rank") > 0)
            .groupBy("blob")
            .agg(sorted_matches["span"].alias("findings"))
        )
        return broadcast_or_salted_join(
            df,
            findings_df,
            ["blob"],
            "left",
            size=findings_df.select(F.explode("findings")).count(),
        )


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256)).alias("blob")


def _entropy(value: str) -> float:
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    ) / len(value)


def _scan_chunk(rules: dict[str, SecretRule], chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"]
    pending_rules = chunk["rules"].to_pylist()
    matches = [[] for _ in pending_rules]
    for version, rule in rules.items():
        row_indices = np.flatnonzero(
            [version in versions for versions in pending_rules]
        )
        for row_idx in row_indices[
            pc.match_substring_regex(texts.take(row_indices), rule.clue).to_numpy(
                zero_copy_only=False
            )
        ]:
            text = texts[row_idx].as_py().decode(errors="surrogateescape")
            matches[row_idx] += [(version, *span) for span in rule.spans(text)]
    return {"blob": chunk["blob"], "rules": chunk["rules"], "matches": matches}


def _redact_findings(raw_text: bytes, findings: list[dict], placeholder: str) -> bytes:
    text = raw_text.decode(errors="surrogateescape")
    parts = []
    cursor = 0
    for finding in findings:
        if finding["start"] >= cursor:
            parts += [text[cursor : finding["start"]], placeholder]
        cursor = max(cursor, finding["end"])
    return "".join([*parts, text[cursor:]]).encode(errors="surrogateescape")
