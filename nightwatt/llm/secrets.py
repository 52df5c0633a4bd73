"""Secret scans over every version of a text, kept in a ledger of blobs.

A version is named by the hash of its text, its blob. However many paths or dates share a
text, it is scanned once per set of rules; a ledger records what was found for each pair
of blob and rules, so the next run scans only what it has not seen. Findings are then
joined back to every path that ever held the blob.

Rules are regular expressions that Spark evaluates itself. ``split`` gives the text
between the matches of a rule and ``regexp_extract_all`` the matches; the lengths of the
two in turn give every match's position.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatt.session import source_tag, warehouse_root
from nightwatt.sources.appends import append
from nightwatt.sources.scratch import ScratchTables
from nightwatt.sources.store import TableStore


class Rule(NamedTuple):
    """Matches of ``pattern`` count if their ``group`` has ``least`` characters or more."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Formats that vendors document: repository and chat tokens, signed web tokens, key blocks.
FORMAT_RULES = (
    Rule("vendor", r"gh[oprsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + FORMAT_RULES

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name for exactly these rules."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def _spans(rank: int, rule: Rule) -> Column:
    """Positions of the matches in ``_m<rank>`` whose measured group, in ``_g<rank>``, is
    long enough. Positions are code points, the end exclusive."""
    lengths = F.zip_with(F.slice(F.split("text", F.lit(rule.pattern), -1), 1, F.size(f"_m{rank}")), F.col(f"_m{rank}"),
                         lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin, end = done["at"] + x["gap"], done["at"] + x["gap"] + x["match"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(lengths, start, step, lambda done: done["spans"])
    long_enough = F.filter(F.arrays_zip(spans.alias("span"), F.col(f"_g{rank}").alias("group")),
                           lambda x: F.length(x["group"]) >= rule.least)
    return F.when(F.size(f"_m{rank}") > 0, F.transform(long_enough, lambda x: x["span"])).otherwise(F.array().cast(SPANS))


def scan(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``texts`` (with a column ``text``) with ``findings``, in order of their position."""
    matched = texts.withColumns(
        {f"_m{i}": F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)) for i, r in enumerate(rules)})
    grouped = matched.withColumns(
        {f"_g{i}": F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group)) if r.group else F.col(f"_m{i}")
         for i, r in enumerate(rules)})
    found = F.sort_array(F.concat(*[_spans(i, r) for i, r in enumerate(rules)]))
    return grouped.select(*texts.columns, found.alias("findings"))


def blob_of(text: str) -> Column:
    """The name of a text's content; NULL counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def new_entries(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                text_col: str = "text") -> DataFrame:
    """Ledger entries (blob, rules, findings) for the blobs of ``versions`` that
    ``ledger`` does not have under these rules. One entry per blob."""
    name = rules_version(rules)
    blobs = versions.select(blob_of(text_col).alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules") == name).select("blob"), "blob", "left_anti")
    return scan(blobs.dropDuplicates(["blob"]), rules).select("blob", F.lit(name).alias("rules"), "findings")


def scan_versions(versions: DataFrame, scratch: ScratchTables, ledger: DataFrame | None = None,
                  rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(``versions`` with ``findings``, the new ledger entries).

    Every row of ``versions`` is one path at one time; append the new entries to the
    ledger and pass it to the next run. A NULL text is scanned as empty, repeated rows
    get the same findings, and an existing column ``findings`` is replaced. An empty
    table gives empty results.
    """
    fresh = scratch.keep(new_entries(versions, ledger, rules, text_col))
    known = fresh if ledger is None else fresh.unionByName(ledger.where(F.col("rules") == rules_version(rules)))
    found = known.where(F.size("findings") > 0).select(F.col("blob").alias("_blob"), F.col("findings").alias("_found"))
    named = versions.drop("findings").withColumn("_at", blob_of(text_col))
    joined = named.join(found.dropDuplicates(["_blob"]) if ledger is not None else found, F.col("_at") == F.col("_blob"), "left")
    return (joined.withColumn("findings", F.coalesce("_found", F.array().cast(SPANS))).drop("_at", "_blob", "_found"), fresh)


def ledger_store(spark: SparkSession, source_dir: str) -> TableStore:
    """Where the ledger of one source folder is stored."""
    return TableStore(spark, f"{warehouse_root(spark).rstrip('/')}/secrets/{source_tag(source_dir)}")


def scan_unseen(versions: DataFrame, store: TableStore, scratch: ScratchTables, rules: tuple[Rule, ...] = RULES,
                text_col: str = "text", table: str = "ledger") -> DataFrame:
    """``versions`` with ``findings``, as ``scan_versions`` gives them, with the ledger kept
    in ``store``: texts that an earlier run scanned under these rules are not scanned again.
    """
    ledger = store.read(table) if store.has(table) else None
    found, fresh = scan_versions(versions, scratch, ledger, rules, text_col)
    append(store, fresh, table)
    return found


def redacted(text: str, findings: str, mask: str = "[SECRET]") -> Column:
    """``text`` with every finding replaced by ``mask``; findings that overlap share one."""
    done = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, x: Column) -> Column:
        before = F.substring(F.col(text), done["at"] + 1, x["start"] - done["at"])
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"),
                        F.when(x["start"] >= done["at"], F.concat(done["out"], before, F.lit(mask)))
                        .otherwise(done["out"]).alias("out"))

    whole = F.aggregate(F.col(findings), done, step,
                        lambda d: F.concat(d["out"], F.substring(F.col(text), d["at"] + 1, F.length(text))))
    return F.when(F.size(findings) > 0, whole).otherwise(F.col(text))


def listed(findings: Column) -> Column:
    """Findings as ``kind:start:end``, comma-joined in order."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets found in every document: counts per base kind and all spans. Later runs scan
    only texts that are new to the stored ledger."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = scan_unseen(docs, ledger_store(spark, source_dir), ScratchTables(spark, "secrets"))
    base = F.filter("findings", lambda x: x["rank"] < len(BASE_RULES))
    kinds = F.transform("findings", lambda x: x["kind"])
    counts = [F.size(F.filter(kinds, F.lit(r.kind).eqNullSafe)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))
