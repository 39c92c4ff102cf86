"""Secret scans that look at each different text once for each version of each rule.

A ledger keeps, by the text's digest, which rule versions have scanned it and what they found. A
run scans only pairs of text and rule version that the ledger lacks, appends them, and joins the
findings back to every row that has, or had, the text. All of it is SQL expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis.llm.text import content_key, distinct_texts, merge_spans, spread, stored
from lapis.sources.storage import exists


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like.

    ``pattern`` finds candidates from the left, without overlaps; one counts if its ``group`` has at
    least ``least`` characters. A text without a match of ``hint`` is not searched further.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    hint: str = ""

    @property
    def version(self) -> str:
        return hashlib.md5(repr(self).encode()).hexdigest()


#: Assigned passwords and tokens, access key ids, and long runs of hexadecimal digits. As every
#: character of a run of digits belongs to it, asking for 32 at once finds the same runs.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, r"(?i)passw|secret|token|api_?key"),
    Rule("access", r"AKIA[A-Z0-9]+", 16, hint="AKIA"),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)

#: What may stand between lines of a key: line ends, also escaped ones, indents, quotes.
_GAP = r"[^\p{L}\p{N}-]*"
_NEW_LINE = rf"(?>{_GAP}[\r\n\\]){_GAP}+"

#: A private key from its first line to its last. If the last is missing, the key goes on as long as
#: lines of base64 do, the final one of which may be short, or to where the text breaks off.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:"
    rf"(?:{_GAP}+[A-Za-z0-9+/=]{{40,}}+)++(?:{_NEW_LINE}[A-Za-z0-9+/=]++(?=\h*+(?:[\r\n\\\"']|\z)))?+"
    rf"|{_NEW_LINE}[A-Za-z0-9+/=]++(?=\s*+\z)))?+"
)

#: Public formats of private keys, signed web tokens and repository or chat tokens.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY, hint="PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", hint=r"\.eyJ"),
    Rule("service_token", r"gh[opsu]_[A-Za-z0-9]{36,}|xox[abp]-[A-Za-z0-9-]{10,}", hint=r"gh[opsu]_|xox[abp]-"),
)
RULES = BASE_RULES + MORE_RULES

LEDGER_SCHEMA = (
    "content binary, rules array<string>, "
    "findings array<struct<start: int, place: int, kind: string, version: string, end: int>>"
)


def _candidates(text: Column, rule: Rule, place: int, wanted: Column) -> Column:
    """A rule's matches, each with its length and that of the text since the one before."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)
    right = (lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.least) if rule.group else (lambda m: F.length(m) >= rule.least)
    found = F.zip_with(
        matches, F.slice(between, 1, F.size(matches)),
        lambda m, gap: F.struct(
            F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
            F.length(gap).alias("gap"), F.length(m).alias("size"), right(m).alias("counts"),
        ),
    )
    return F.when(wanted & text.rlike(rule.hint or rule.pattern), found)


def scan_texts(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date for all texts; ``content`` with the ``findings`` of ``rules``.

    ``ledger`` is a folder that all executors share. Findings are sorted by start, then in the order
    of the rules; places count characters, ends are exclusive. Texts without findings are not
    returned. Null texts are empty. A run that stops leaves the ledger as it was.
    """
    spark = documents.sparkSession
    versions = F.array(*(F.lit(r.version) for r in rules))

    def known() -> DataFrame:
        if exists(spark, ledger):
            return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
        # ``createDataFrame`` would start Python workers on every executor, which then stay, for no rows.
        return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(LEDGER_SCHEMA)))

    done = known().groupBy("content").agg(F.flatten(F.collect_set("rules")).alias("done"))
    texts = distinct_texts(documents).join(done, "content", "left")
    texts = texts.withColumn("rules", F.array_except(versions, F.coalesce("done", F.array().cast("array<string>")))).filter(F.size("rules") > 0)
    matches = [_candidates(F.col("text"), r, k, F.array_contains("rules", r.version)) for k, r in enumerate(rules)]
    scanned = stored(texts.select("content", "rules", F.flatten(F.array_compact(F.array(*matches))).alias("matches")), "scanned")
    # A match ends where all that was passed over or matched before it, and itself, ends.
    so_far = Window.partitionBy("content", "match.place").orderBy("at")
    found = (
        scanned.filter(F.size("matches") > 0).select("content", F.posexplode("matches").alias("at", "match"))
        .withColumn("end", F.sum(F.col("match.gap") + F.col("match.size")).over(so_far).cast("int"))
        .filter("match.counts")
        .groupBy("content").agg(F.array_sort(F.collect_list(F.struct(
            (F.col("end") - F.col("match.size")).alias("start"), "match.place", "match.kind", "match.version", "end",
        ))).alias("findings"))
    )
    new = scanned.select("content", "rules").join(found, "content", "left")
    new.select("content", "rules", F.coalesce("findings", F.array().cast(found.schema["findings"].dataType)).alias("findings")).write.mode("append").parquet(ledger)
    place = F.create_map(*(F.lit(x) for k, r in enumerate(rules) for x in (r.version, k)))
    current = F.transform(
        F.filter(F.array_distinct(F.flatten(F.collect_list("findings"))), lambda f: F.array_contains(versions, f["version"])),
        lambda f: F.struct(f["start"].alias("start"), place[f["version"]].alias("place"), f["kind"].alias("kind"), f["end"].alias("end")),
    )
    return spread(known().filter(F.size("findings") > 0).groupBy("content").agg(F.array_sort(current).alias("findings")).filter(F.size("findings") > 0))


def find_secrets(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` with ``findings`` (see ``scan_texts``) of every row's whole ``text``."""
    found = scan_texts(documents, ledger, rules)
    rows = documents.select(*keep, content_key(F.col("text")).alias("_content"))
    none = F.array().cast(found.schema["findings"].dataType)
    return rows.join(found.withColumnRenamed("content", "_content"), "_content", "left").select(*keep, F.coalesce("findings", none).alias("findings"))


def written(findings: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Findings (of some kinds) as ``kind:start:end``, comma-joined."""
    if kinds is not None:
        findings = F.filter(findings, lambda f: f["kind"].isin(*kinds))
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def redact_secrets(documents: DataFrame, ledger: str, mark: str = "[SECRET]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with ``mark`` in place of every secret in ``text``; the rest is unchanged."""
    found = scan_texts(documents, ledger, rules).select(F.col("content").alias("_content"), merge_spans(F.transform("findings", lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end")))).alias("_spans"))
    text, spans = F.col("text"), F.col("_spans")
    parts = F.zip_with(
        F.concat(F.array(F.lit(0)), spans["end"]), F.concat(spans["start"], F.array(F.length(text))),
        lambda start, end: F.substring(text, start + 1, end - start),
    )
    clean = F.when(spans.isNull(), text).otherwise(F.array_join(parts, mark))
    rows = documents.withColumn("_content", content_key(text)).join(found, "_content", "left")
    return rows.select(*(clean.alias("text") if c == "text" else c for c in documents.columns))


def count_kind(findings: Column, kind: str) -> Column:
    return F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("long")


