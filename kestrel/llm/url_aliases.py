"""Allow and block decisions for web addresses and everything that redirects to them.

Rules decide for the addresses they fit. Addresses that are linked by redirects or
canonical links are one place under several names, so a decision on one of them holds for
the others too; an explicit allow goes before a block."""

from __future__ import annotations

from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.tables import settled


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path of an address; both empty for a null and
    for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_addresses(pages: DataFrame) -> DataFrame:
    """``(source, target)`` from each page's url to its plain form: https, without query,
    fragment and slashes at the end. Addresses that differ only in these are so linked."""
    host, path = host_and_path(F.col("url"))
    plain = F.concat(F.lit("https://"), host, F.regexp_replace(path, "/+$", ""))
    return pages.where(host != "").select(F.col("url").alias("source"), plain.alias("target"))


def _whole(base: str, target: str) -> str | None:
    """The target as a whole address, seen from ``base``; None where it is malformed."""
    try:
        return target if "://" in target.split("?")[0] else urljoin(base, target)
    except ValueError:
        return None


def html_aliases(pages: DataFrame) -> DataFrame:
    """``(source, target)`` from each page (url, html) to the address that its canonical link
    or its refresh header names. Relative addresses are resolved against the page's own."""

    @F.arrow_udf("string")
    def resolved(pages: pa.Array, targets: pa.Array) -> pa.Array:
        return pa.array(map(_whole, pages.to_pylist(), targets.to_pylist()), pa.string())

    tag = F.regexp_extract("html", r"""(?i)<link\s[^>]*rel\s*=\s*["']?canonical["'\s>][^>]*>?""", 0)
    canonical = F.regexp_extract(tag, r"""(?i)href\s*=\s*["']?([^"'\s>]+)""", 1)
    tag = F.regexp_extract("html", r"""(?i)<meta\s[^>]*http-equiv\s*=\s*["']?refresh["'\s/>][^>]*>?""", 0)
    refresh = F.regexp_extract(tag, r"""(?i)content\s*=\s*["']?[^"'>]*?url\s*=\s*["']?([^"'\s>]+)""", 1)
    named = pages.select(F.col("url").alias("source"), F.explode(F.array(canonical, refresh)).alias("target"))
    named = named.where(F.col("source").isNotNull() & (F.col("target") != ""))
    return named.withColumn("target", resolved("source", "target")).where(F.col("target").contains("://"))


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, rule, verdict)`` for the distinct urls that a rule (host, path, verdict) fits:
    its host or a subdomain of it, with a path that starts with the rule's. The longest
    rule wins, and of equally long ones the one with the longer host."""
    host, path = host_and_path(F.col("url"))
    # Only parents with as many labels as a rule has; a host may have thousands.
    depths = [row[0] for row in rules.select(F.size(F.split("host", r"\."))).distinct().collect()]
    above = F.filter(F.array(*(F.substring_index("host", ".", -n) for n in depths)), lambda host: host != "")
    above = F.array_distinct(above)
    domains = addresses.select("url", host.alias("host"), path.alias("url_path")).select("url", "url_path", F.explode(above).alias("host"))
    fits = domains.join(rules, "host").where(F.expr("startswith(url_path, path)"))
    rule = F.concat("host", "path")
    best = F.max(F.struct(F.length(rule).alias("size"), F.length("host").alias("host_size"), rule.alias("rule"), "verdict"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def url_verdicts(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict, component_verdict)`` for every row of ``pages``
    (page_id, url).

    ``aliases`` (source, target) holds redirects and canonical links. An address that a rule
    fits has that rule's verdict. Any other takes the verdict of the addresses it is
    connected to, allow before block, and is allowed when they have none. Null addresses
    are allowed and connected to nothing."""
    groups = settled(connected_components(aliases, "source", "target").withColumnRenamed("node", "url"))
    addresses = pages.select("url").union(groups.select("url")).where("url IS NOT NULL").distinct()
    ruled = settled(fitting_rules(addresses, rules))
    # "allow" comes before "block", so the smallest verdict of a component is the one to take.
    shared = ruled.join(groups, "url").groupBy("component").agg(F.min("verdict").alias("component_verdict"))
    inherited = groups.join(shared, "component").select("url", "component_verdict")
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", "url").join(ruled, "url", "left").join(inherited, "url", "left")
    return judged.select(
        "page_id", host.alias("host"), path.alias("path"), "rule",
        F.coalesce("verdict", "component_verdict", F.lit("allow")).alias("verdict"), "component_verdict",
    )
