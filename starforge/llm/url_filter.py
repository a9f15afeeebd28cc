"""URL allow and block rules, carried over to the other addresses of the same page.

A page can be reached at several addresses: sites redirect plain http, ``www.`` and ``m.`` hosts,
index pages and tracking parameters to one address, and pages name their preferred address in a
canonical link or a refresh. A block decided for one of these addresses holds for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starforge.llm.stages import broadcast_if_small, components, stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_VALUE = r"""\s*=\s*["']?\s*"""
_CANONICAL = rf"(?is)<link\b(?=[^>]*\brel{_VALUE}canonical\b)[^>]*\bhref{_VALUE}([^\s\"'>]+)"
_REFRESH = rf"(?is)<meta\b(?=[^>]*\bhttp-equiv{_VALUE}refresh\b)[^>]*\burl\s*=\s*['\"]?([^\s\"'>]+)"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """The address that sites usually redirect ``url`` to, without its scheme."""
    site = F.regexp_replace(host(url), r"^(www|m)\.|:(80|443)$", "")
    page = F.regexp_replace(path(url), r"(/index)?(\.html?|\.php)?/*$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.array_sort(F.filter(F.split(query, "&"), lambda p: ~p.rlike(r"^(utm_\w+|ref|fbclid|gclid)(=|$)|^$")))
    return F.concat(site, page, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.concat_ws("&", query))).otherwise(F.lit("")))


def without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` parts carried out."""
    kept = F.aggregate(
        F.split(path, "/"), F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(part == ".", done).otherwise(F.concat(done, F.array(part))),
    )
    return F.when(path.contains("/."), F.array_join(kept, "/")).otherwise(path)


def alias_links(pages: DataFrame, url: str, html: str) -> DataFrame:
    """(a, b, target): the address of each page, and address and url of the page that its markup names as the real one."""
    here = F.col("here")
    found = pages.where(F.col(url).contains("://")).select(F.col(url).alias("here"), F.explode(F.array(*(F.regexp_extract(html, p, 1) for p in (_CANONICAL, _REFRESH)))).alias("to")).where("to != ''")
    folder = F.regexp_extract(here, r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    found = found.withColumn("to", F.regexp_replace("to", "(?i)&(amp|#38|#x26);", "&"))
    there = (
        F.when(F.col("to").contains("://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to"))
        .when(F.col("to").startswith("/"), F.concat(F.lit("http://"), host(here), "to"))
        .otherwise(F.concat(F.regexp_replace(folder, "/?$", "/"), "to"))
    )
    whole = found.select("here", there.alias("there"))
    site, rest = (F.regexp_extract("there", p, 1) for p in (r"(?s)^(.*?://[^/?#]*)", r"(?s)^[^?#]*(.*)$"))
    target = F.concat(site, without_dots(path(F.col("there"))), rest)
    return whole.select("here", target.alias("target")).select(address(here).alias("a"), address(F.col("target")).alias("b"), "target")


def match_rules(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """(url, rule, decision): the longest rule that fits each distinct url, for urls that have one.

    ``rules`` has ``rule`` (host and path, like ``example.org/news/``) and ``verdict``. A rule fits its
    host and all subdomains, if the url's path starts with the rule's. Urls meet rules by joining on
    the ends of their hosts, so the number of rules is not limited.
    """
    split = F.instr("rule", "/")
    rules = rules.select("rule", "verdict", F.expr("lower(substring_index(rule, '/', 1))").alias("site"), F.when(split > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise("").alias("start"))
    deepest = rules.agg(F.coalesce(F.max(F.size(F.split("site", r"\."))), F.lit(1))).first()[0]
    sites = F.expr(f"transform(sequence(1, least(size(split(host, '[.]')), {deepest})), i -> substring_index(host, '.', -i))")
    ends = urls.select(F.col(url).alias("url")).distinct().select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ends = ends.select("url", "path", F.explode(sites).alias("site"))
    fits = ends.join(broadcast_if_small(rules, 200), "site").where(F.col("path").startswith(F.col("start")))
    best = F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best")
    return fits.groupBy("url").agg(best).select("url", "best.rule", F.col("best.verdict").alias("decision"))


def judge(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, host, path, rule, verdict) for every page, ``allow`` or ``block``.

    A page with a fitting rule gets that rule's verdict. Any other page is blocked if one of its
    aliases is blocked by a rule and none is allowed by one: an explicit allow takes precedence. Aliases
    that ``pages`` does not hold are judged as well. A null url, or one without ``://``, has an empty host
    and path and is allowed. Repeated pages are judged alike, an empty table gives no rows, and other
    columns are left out.
    """
    given = pages.select(F.col(key).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"), F.lit(True).alias("given"))
    links = stored(alias_links(pages, url, html), "alias-links")
    targets = links.select(F.lit(None).cast(pages.schema[key].dataType).alias("key"), F.col("target").alias("url"), F.lit(False).alias("given"))
    rows = given.union(targets.distinct())
    rules_by_url = match_rules(rows, rules)
    alias = components(links.select("a", "b")).withColumnRenamed("node", "address")
    ruled = rows.join(rules_by_url, "url", "left").withColumn("address", address(F.col("url")))
    grouped = ruled.join(alias, "address", "left").withColumn("component", F.coalesce("component", "address"))
    decided = grouped.where(F.col("decision").isNotNull() & (F.col("address") != "")).groupBy("component").agg(
        F.min(F.col("decision") == "block").alias("spread")
    )
    verdict = F.coalesce("decision", F.when(F.col("spread"), "block"), F.lit("allow"))
    site = F.col("url")
    return grouped.where("given").join(decided.where("spread"), "component", "left").select(F.col("key").alias(key), host(site).alias("host"), path(site).alias("path"), "rule", verdict.alias("verdict"))
