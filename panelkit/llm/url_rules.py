"""Allow and block decisions for web addresses, shared among their aliases.

Explicit rules come first.  An address that no rule fits takes the decision of
the addresses it is equivalent to: those joined to it by redirects or canonical
links, followed through any number of steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components

CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """The host part with A-Z in lower case; empty for a missing or relative address."""
    host = F.regexp_extract(_rest(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty for a missing or relative address."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def plain_address(url: Column) -> Column:
    """Where sites redirect the variants of an address: no scheme, ``www.`` or
    ``m.``, no fragment or tracking parameters, no closing slash or ``.html``."""
    path = F.regexp_replace(path_of(url), r"(?:/|\.html?)$", "")
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    kept = F.regexp_replace(query, r"(?:^|&)(?:utm_\w+|ref)=[^&]*", "")
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.", "")
    return F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Equivalence edges ``src, dst`` between addresses that the pages state.

    Each address is joined to its plain form, and to the plain form of the
    address named by a canonical link or an immediate refresh in its page.
    """
    url, html = F.col(f"`{url_col}`"), F.col(f"`{html_col}`")
    named = [F.regexp_extract(html, p, 1) for p in (CANONICAL, REFRESH)]
    targets = F.array(plain_address(url), *[F.when(F.instr(t, "://") > 0, plain_address(t)) for t in named])
    links = pages.where(F.instr(url, "://") > 0).select(url.alias("src"), F.explode(targets).alias("dst"))
    return links.where("dst IS NOT NULL AND dst <> src")


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path`` prefix) that fits, or null.

    A rule fits its host and all subdomains when the path starts with the
    rule's.  Of two fitting rules equally long, an ``allow`` wins.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), rules[r] != "allow", r)):
        name, slash, rest = rule.partition("/")
        same_host = (host == name) | host.endswith("." + name)
        fits.append(F.when(same_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def judge_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: dict[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """A verdict per page: ``page_id, host, path, rule, verdict, aliases_say``.

    ``rules`` maps ``host/path`` prefixes to ``allow`` or ``block``.  Where a
    rule fits, its decision stands.  Otherwise the page takes the decision of
    its aliases, the addresses connected to it through ``links`` (``src, dst``):
    ``allow`` if any alias is explicitly allowed, else ``block`` if any is
    blocked (``aliases_say``; null without a decided alias).  What remains is
    allowed.  Missing or relative addresses have an empty host and path and are
    allowed; repeated rows are judged alike.
    """
    url = F.col(f"`{url_col}`")
    verdicts = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    judged = (
        pages.select(F.col(f"`{id_col}`").alias("page_id"), url.alias("url"))
        .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
        .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
        .withColumn("explicit", verdicts)
    )
    alias = connected_components(links)
    address = F.col("node")
    # a plain address has no scheme; the rules read it as if it had one
    full = F.when(F.instr(address, "://") > 0, address).otherwise(F.concat(F.lit("://"), address))
    decided = (
        alias.withColumn("rule", fitting_rule(host_of(full), path_of(full), rules))
        .withColumn("explicit", verdicts)
        .groupBy("component")
        .agg(F.min("explicit").alias("aliases_say"))  # "allow" sorts before "block"
        .where("aliases_say IS NOT NULL")
    )
    propagated = alias.join(decided, "component").select(address.alias("url"), "aliases_say")
    return judged.join(propagated, "url", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("explicit", "aliases_say", F.lit("allow")).alias("verdict"),
        "aliases_say",
    )
