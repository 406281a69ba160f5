"""Which pages to crawl or keep, judged by hand-kept rules and by host reputation.

Pages with a known outcome give every host a rate of good pages. A host with few of
them is not believed at once: its rate is shrunk towards that of its registered
domain, the domain's towards that of its suffix, and the suffix's towards that of all
pages. How strongly each level shrinks is learned from how much the rates of that
level differ (empirical Bayes with beta-binomial priors). A page passes if the lower
bound of its host's rate is high enough.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.lineage import checkpointed
from tidemark.llm.skew import joined_to_groups

# Suffixes of two labels below which anyone can register a domain; all others have one.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "gov.uk", "org.uk")


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: str | Column) -> Column:
    """Host of a url with A-Z in lower case: from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str | Column) -> Column:
    """Path of a url: from behind the host to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null if none does.

    Of two fitting rules, the one with the longer host and path together wins; then the first.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda x: len(x.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _levels(host: Column) -> dict[str, Column]:
    """Suffix and registered domain of a host."""
    two = F.substring_index(host, ".", -2)
    long = two.isin(list(TWO_LABEL_SUFFIXES))
    return {
        "suffix": F.when(long, two).otherwise(F.substring_index(host, ".", -1)),
        "domain": F.when(long, F.substring_index(host, ".", -3)).otherwise(two),
    }


def _shrunk(level: DataFrame, strongest: float) -> DataFrame:
    """Add ``rate`` to groups that have good, pages and ``prior`` (their parent's rate).

    The strength of the prior, in pages, comes from the spread of the groups'
    own rates around their priors beyond what chance explains (method of
    moments). Groups that differ no more than by chance shrink at ``strongest``.
    """
    own = F.col("good") / F.col("pages")
    chance = F.col("prior") * (1 - F.col("prior"))
    spread = level.agg(
        F.sum(F.col("pages") * (own - F.col("prior")) ** 2 - chance).alias("extra"),
        F.sum((F.col("pages") - 1) * chance).alias("scale"),
    ).first()
    # Share of a group's variance that is its own: 1 / (strength + 1).
    share = max(0.0, (spread["extra"] or 0.0) / spread["scale"]) if spread["scale"] else 0.0
    strength = min(strongest, max(1.0, 1 / share - 1)) if share > 0 else strongest
    rate = (F.col("good") + strength * F.col("prior")) / (F.col("pages") + strength)
    return level.withColumn("rate", rate).withColumn("strength", F.lit(strength))


def host_reputation(outcomes: DataFrame, *, deviations: float = 1.64, strongest: float = 1_000.0) -> DataFrame:
    """Good share of each host's pages and its lower bound, from ``outcomes`` (host, good).

    One row per host, domain and suffix (``level``, ``name``, ``rate``,
    ``bound``), and one of level ``all`` with an empty name, so that a host
    without outcomes can take the nearest level that has some. ``bound`` lies
    ``deviations`` standard deviations of the posterior beta distribution below
    its mean. Null hosts or outcomes are left out; without any outcome the rate
    of all pages is one half.
    """
    hosts = (
        outcomes.where(F.col("host").isNotNull() & F.col("good").isNotNull())
        .groupBy("host")
        .agg(F.sum(F.col("good").cast("long")).alias("good"), F.count("*").alias("pages"))
    )
    hosts = checkpointed(hosts.withColumns(_levels(F.col("host"))))
    total = hosts.agg(F.sum("good").alias("good"), F.sum("pages").alias("pages")).first()
    good, pages = total["good"] or 0, total["pages"] or 0
    overall = (good + 1) / (pages + 2)
    counts = [F.sum("good").alias("good"), F.sum("pages").alias("pages")]
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*counts).withColumn("prior", F.lit(overall)), strongest)
    parents = suffixes.select("suffix", F.col("rate").alias("prior"))
    domains = _shrunk(hosts.groupBy("suffix", "domain").agg(*counts).join(parents, "suffix"), strongest)
    parents = domains.select("domain", F.col("rate").alias("prior"))
    hosts = _shrunk(hosts.join(parents, "domain"), strongest)
    root = outcomes.sparkSession.range(1).select(
        F.lit("").alias("name"), F.lit(overall).alias("rate"), F.lit(2.0 + pages).alias("weight"), F.lit("all").alias("level")
    )
    for level, frame in (("suffix", suffixes), ("domain", domains), ("host", hosts)):
        weight = (F.col("pages") + F.col("strength")).alias("weight")
        root = root.unionByName(frame.select(F.col(level).alias("name"), "rate", weight, F.lit(level).alias("level")))
    error = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return root.select("level", "name", "rate", F.greatest(F.lit(0.0), F.col("rate") - deviations * error).alias("bound"))


def judged_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Iterable[Rule],
    *,
    key: str = "page_id",
    url: str = "url",
    least: float = 0.5,
) -> DataFrame:
    """A verdict for every page: that of the longest fitting rule, else by host reputation.

    A page without a fitting rule is allowed if the lower bound of its host's
    good share is ``least`` or more. Hosts without outcomes are judged by their
    domain, then their suffix, then all pages. Rows are never dropped or merged;
    a null url and a url without ``://`` have an empty host and path.
    """
    reputation = host_reputation(outcomes)
    judged = pages.select(F.col(key), url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    # Each distinct host is looked up once; pages then take their host's bound.
    hosts = judged.groupBy("host").agg(F.count("*").alias("n_pages")).withColumns(_levels(F.col("host")))
    order = ("host", "domain", "suffix")
    for level in order:
        known = reputation.where(F.col("level") == level)
        hosts = hosts.join(known.select(F.col("name").alias(level), F.col("bound").alias(f"{level}_bound")), level, "left")
    overall = reputation.where("level = 'all'").first()["bound"]
    bound = F.coalesce(*(f"{level}_bound" for level in order), F.lit(overall)).alias("bound")
    hosts = checkpointed(hosts.select("host", "n_pages", bound))
    n_pages = hosts.agg(F.sum("n_pages")).first()[0] or 0
    by_method = F.when(F.col("bound") >= least, "allow").otherwise("block")
    return joined_to_groups(judged, hosts, "host", "n_pages", n_pages).select(
        key,
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_method).alias("verdict"),
        "bound",
    )
