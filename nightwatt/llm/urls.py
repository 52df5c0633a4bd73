"""URL filters from a tree of path templates.

Lists of known hosts and paths decide some urls. The others are judged by the company
they keep: per host, the paths form a tree in which positions that take ever new values
(ids, slugs, dates) become wildcards, and branches whose known urls are bad equally often
are merged. What is left are a few templates per host, and a template is rejected if the
known urls in it are bad often enough, smoothed by the rate of its host, and that by the
rate of the site that the host belongs to.

Where nobody has labelled pages, ``page_label`` does so from the page itself: by words that
such hosts carry in their names, and by the share of symbols in the text.

The tree is built level by level from counts per distinct path, so the hottest host costs
as many rows as it has distinct paths, not pages.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatt.sources.scratch import ScratchTables

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class HostRule(NamedTuple):
    """``verdict`` for a host and its subdomains, where the path starts with ``path``."""
    verdict: str
    host: str
    path: str


#: Sections known to be good or bad.
KNOWN_SECTIONS = (
    HostRule("allow", "com", "/"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
    HostRule("block", "net", "/es/"),
    HostRule("block", "net", "/fr/"),
)


#: Words in a host's name that tell of gambling, sex, quack medicine, spam or tracking.
FLAGGED_WORDS = ("ads", "adult", "adserver", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "pills",
                 "poker", "porn", "slots", "spam", "tracker", "viagra", "xxx")


def page_label(host: str, html: str, symbols: float = 0.5) -> Column:
    """1 for a bad page, 0 for a good one, NULL where nothing is known.

    A page is bad if its host's name has one of ``FLAGGED_WORDS`` as a word of its own, or if
    its text, without markup, has ``symbols`` or more symbols a word. A page with a NULL or
    wordless text is known by its host only.
    """
    flagged = F.col(host).rlike(r"(^|[^a-z0-9])(" + "|".join(FLAGGED_WORDS) + r")([^a-z0-9]|$)")
    visible = F.regexp_replace(F.regexp_replace(
        F.col(html), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), "<[^>]*>", " ")
    words = F.regexp_count(visible, F.lit(r"\S+"))
    return F.when(flagged, 1).when(words > 0, (F.regexp_count(visible, F.lit(r"[#*$%|<>]")) >= symbols * words).cast("int"))


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for NULL or without ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def longest_rule(rules: tuple[HostRule, ...], host: str = "host", path: str = "path") -> Column:
    """The fitting rule with the longest host and path as struct (rule, verdict), else NULL."""
    cases = None
    for r in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((F.col(host) == r.host) | F.col(host).endswith("." + r.host)) & F.col(path).startswith(r.path)
        found = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        cases = F.when(fits, found) if cases is None else cases.when(fits, found)
    return cases


def path_templates(paths: DataFrame, scratch: ScratchTables, levels: int | None = 6, variable: int = 8,
                   alike: float = 2.0) -> DataFrame:
    """(host, path, template, known, bad) with a row per distinct host and path.

    ``paths`` has host, path, ``known`` and ``bad`` (numbers of pages). At each of the
    first ``levels`` positions, a segment becomes ``*`` if its parent has ``variable`` or
    more different segments there, at most two distinct paths each; else, segments with known pages whose bad
    rate is within ``alike`` standard errors of their parent's are merged into ``~``. Deeper
    positions are one ``**``; with ``levels`` None there are none, at the cost of a pass per
    position of the longest path.
    """
    counted = paths.groupBy("host", "path").agg(F.sum("known").alias("known"), F.sum("bad").alias("bad"))
    tree = scratch.keep(counted.withColumn("template", F.lit(""))
                        .withColumn("_rest", F.slice(F.split("path", "/"), 2, 1 << 30)))
    if levels is None:
        levels = tree.agg(F.max(F.size("_rest"))).first()[0] or 0
    for level in range(1, levels + 1):
        segment = F.get("_rest", F.lit(level - 1))
        here = tree.withColumn("_seg", segment)
        nodes = here.where(F.col("_seg").isNotNull()).groupBy("host", "template", "_seg").agg(
            F.count(F.lit(1)).alias("_n"), F.sum("known").alias("_known"), F.sum("bad").alias("_bad"))
        nodes = scratch.keep(nodes)
        # stored, so that Spark sees how small it is and a host with most paths need not meet in one task
        parents = scratch.keep(nodes.groupBy("host", "template").agg(
            F.count(F.lit(1)).alias("_kids"), F.sum("_n").alias("_all"), F.sum("_known").alias("_pknown"), F.sum("_bad").alias("_pbad")))
        rate = F.col("_pbad") / F.col("_pknown")
        error = F.sqrt(F.greatest(rate * (1 - rate), F.lit(1e-9)) / F.col("_known"))
        near = (F.col("_known") > 0) & (F.abs(F.col("_bad") / F.col("_known") - rate) <= alike * error)
        ending = F.regexp_extract("_seg", r"(\.[A-Za-z]{1,5})$", 1)
        name = (F.when((F.col("_kids") >= variable) & (F.col("_all") <= 2 * F.col("_kids")), F.concat(F.lit("*"), ending))
                .when((F.col("_kids") > 1) & near, F.lit("~")).otherwise(F.col("_seg")))
        named = nodes.join(parents, ["host", "template"]).select("host", "template", "_seg", name.alias("_name"))
        tree = scratch.keep(here.join(named, ["host", "template", "_seg"], "left").select(
            "host", "path", "known", "bad", "_rest",
            F.when(F.col("_name").isNull(), F.col("template"))
            .otherwise(F.concat("template", F.lit("/"), "_name")).alias("template")))
    deeper = F.when(F.size("_rest") > levels, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))
    return tree.withColumn("template", deeper).drop("_rest")


def template_verdicts(templates: DataFrame, prior: float = 4.0, reject_at: float = 0.7, least: int = 3) -> DataFrame:
    """(host, template, purity, verdict): ``purity`` is the share of bad pages among the
    known ones, smoothed by ``prior`` pages at the host's rate. A host's rate is smoothed in
    the same way by that of its site, the last three parts of its name, so hosts with few
    known pages borrow from their neighbours. Templates of sites with fewer than ``least``
    known pages, and those without any evidence, are allowed."""
    site = F.regexp_extract("host", r"([^.]*(\.[^.]*){0,2})$", 1)
    counts = [F.sum("known").alias("known"), F.sum("bad").alias("bad")]
    hosts = templates.groupBy("host").agg(*counts).withColumn("_site", site)
    sites = hosts.groupBy("_site").agg(F.sum("known").alias("_site_known"), F.sum("bad").alias("_site_bad"))
    site_rate = F.col("_site_bad") / F.greatest("_site_known", F.lit(1))
    hosts = hosts.join(sites, "_site").select(
        "host", "_site_known", ((F.col("bad") + prior * site_rate) / (F.col("known") + prior)).alias("_host_rate"))
    groups = templates.groupBy("host", "template").agg(*counts)
    purity = (F.col("bad") + prior * F.col("_host_rate")) / (F.col("known") + prior)
    return groups.join(hosts, "host").select(
        "host", "template", purity.alias("purity"),
        F.when((F.col("_site_known") >= least) & (purity >= reject_at), "block").otherwise("allow").alias("verdict"))


def judge_urls(pages: DataFrame, scratch: ScratchTables, rules: tuple[HostRule, ...] = KNOWN_SECTIONS,
               url_col: str = "url", bad: str | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``template`` and ``verdict``.

    A fitting rule decides; other pages get the verdict of their template. Known pages
    are those a rule decides, and those with 0 or 1 in the column ``bad``, if named. A
    NULL url, or one without ``://``, has an empty host and path and is allowed. Repeated
    rows are judged alike; columns of ``pages`` with one of the new names are replaced;
    an empty table gives an empty result.
    """
    host, path = host_and_path(url_col)
    names = ("host", "path", "rule", "template", "verdict")
    kept = [c for c in pages.columns if c not in names]
    named = pages.select(*[pages[c] for c in kept], host.alias("host"), path.alias("path"))
    named = named.withColumn("_rule", longest_rule(rules))
    label = (F.col("_rule.verdict") == "block").cast("int")
    label = F.coalesce(F.col(bad).cast("int"), label) if bad else label
    paths = named.select("host", "path", label.isNotNull().cast("long").alias("known"), F.coalesce(label, F.lit(0)).alias("bad"))
    templates = path_templates(paths, scratch)
    judged = scratch.keep(templates.join(template_verdicts(templates), ["host", "template"])
                          .select("host", "path", "template", F.col("verdict").alias("_by_template")))
    return named.join(judged, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("_rule.rule").alias("rule"), "template",
        F.coalesce("_rule.verdict", "_by_template", F.lit("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict and template of every crawled page; pages are labelled by what they hold."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    labelled = pages.withColumn("host", host_and_path("url")[0]).select("page_id", "url", page_label("host", "html").alias("bad"))
    scratch = ScratchTables(spark, "urls")
    return judge_urls(scratch.keep(labelled), scratch, bad="bad").select(
        "page_id", "host", "path", "rule", "verdict", "template")
