"""Secret scans that read each text once, however often it recurs or is scanned again.

Every version of every document is a *blob*, named by the SHA-256 of its text. A ledger
keeps what each rule found in each blob. A scan looks only at pairs of blob and rule
version that the ledger lacks: new texts are scanned with all rules, known ones only
with rules that changed. Findings are then joined back to every document with that text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.tables import in_blocks, read_table, stored

LEDGER_SCHEMA = "blob binary, rule string, spans array<struct<begin:int,end:int>>"
PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    #: A match holds one of these, in either case; texts without any are not searched.
    hints: tuple[str, ...] = ()

    @cached_property
    def version(self) -> str:
        """Names the rule and changes with anything that alters what it finds."""
        told = repr((self.pattern, self.least, self.group))
        return f"{self.kind}-{hashlib.sha256(told.encode()).hexdigest()[:12]}"

    @cached_property
    def _compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def find(self, text: str, lowered: str) -> list[tuple[int, int]]:
        if self.hints and not any(h in lowered for h in self.hints):
            return []
        return [m.span() for m in self._compiled.finditer(text) if len(m[self.group]) >= self.least]


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6, 2, ("password", "passwd", "secret", "token", "apikey", "api_key"),
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20, hints=("akia",)),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 40, hints=("private key",)),
)
#: The rules whose findings are counted by kind.
BASE_KINDS = ("assign", "access", "hex")


def _scan(frames: Iterator[pd.DataFrame], rules: tuple[Rule, ...]) -> Iterator[pd.DataFrame]:
    by_version = {r.version: r for r in rules}
    for frame in in_blocks(frames):
        rows = []
        for blob, text, versions in zip(frame["blob"], frame["text"], frame["rules"], strict=True):
            lowered = text.lower()
            for version in versions:
                spans = by_version[version].find(text, lowered)
                rows.append((blob, version, [{"begin": a, "end": b} for a, b in spans]))
        yield pd.DataFrame(rows, columns=["blob", "rule", "spans"])


def update_ledger(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger with every text of ``docs(doc_id, text)`` scanned by every rule.

    ``ledger`` is what an earlier call returned, or None at first. Its entries are kept
    as they are; only missing pairs of blob and rule version are scanned. Documents without
    an id are scanned like all others.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blob = F.unhex(F.sha2("text", 256))
    blobs = texts.groupBy(blob.alias("blob")).agg(F.min("doc_id").alias("holder"))
    due = blobs.withColumn("rules", F.array(*(F.lit(r.version) for r in rules)))
    if ledger is not None:
        known = ledger.groupBy("blob").agg(F.collect_set("rule").alias("known"))
        due = due.join(known, "blob", "left").withColumn(
            "rules", F.array_except("rules", F.coalesce("known", F.array().cast("array<string>")))
        ).where(F.size("rules") > 0)
    due = due.select("holder", "blob", "rules")
    scanned = (
        texts.join(due, F.col("doc_id").eqNullSafe(F.col("holder")) & (F.col("blob") == blob))
        .select("blob", "text", "rules")
        .mapInPandas(lambda frames: _scan(frames, rules), LEDGER_SCHEMA)
        .dropDuplicates(["blob", "rule"])
    )
    return stored(scanned if ledger is None else ledger.unionByName(scanned))


def find_secrets(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in each of ``docs(doc_id, text)``; other columns are ignored.

    Returns ``doc_id`` and ``findings``, an array of ``begin``, ``rank`` (place of the
    rule in ``rules``), ``kind`` and ``end``, ordered in that way; positions count code
    points and ``end`` is exclusive. One row per input row, with an empty array where
    nothing is found; a null text counts as empty.
    """
    ledger = update_ledger(docs, ledger, rules)
    named = F.create_map(*(F.lit(x) for k, r in enumerate(rules) for x in (r.version, k)))
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    rank = named[F.col("rule")]
    per_blob = (
        ledger.where(F.col("rule").isin([r.version for r in rules]) & (F.size("spans") > 0))
        .select("blob", rank.alias("rank"), F.explode("spans").alias("span"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_list(F.struct(
            F.col("span.begin").alias("begin"), "rank", F.get(kinds, F.col("rank")).alias("kind"), F.col("span.end").alias("end")
        ))).alias("findings"))
    )
    per_blob = stored(per_blob)
    versions = docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob"))
    none = F.array().cast("array<struct<begin:int,rank:int,kind:string,end:int>>")
    return versions.join(per_blob, "blob", "left").select("doc_id", F.coalesce("findings", none).alias("findings"))


def redacted(text: F.Column, findings: F.Column) -> F.Column:
    """``text`` with every finding replaced by a placeholder; overlapping findings share one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def replace(state, found):
        skipped = found["end"] <= state["at"]
        gap = F.substring(text, state["at"] + 1, F.greatest(F.lit(0), found["begin"] - state["at"]))
        mark = F.when(found["begin"] >= state["at"], F.lit(PLACEHOLDER)).otherwise(F.lit(""))
        return F.struct(
            F.when(skipped, state["done"]).otherwise(F.concat(state["done"], gap, mark)).alias("done"),
            F.greatest(state["at"], found["end"]).alias("at"),
        )

    rest = F.aggregate(findings, start, replace)
    return F.when(F.size(findings) == 0, text).otherwise(
        F.concat(rest["done"], F.substring(text, rest["at"] + 1, F.length(text)))
    )


def _told(findings: F.Column) -> F.Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["begin"], f["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of the ``documents`` table: counts by kind, a checksum of the counted findings and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in BASE_KINDS]
    base = F.filter("findings", lambda f: f["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(_told(base), 256).alias("base_sha256"), _told(F.col("findings")).alias("spans")
    )
