"""URL filtering: explicit rules first, else the host's reputation by empirical Bayes."""

from __future__ import annotations

import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUFFIX_LIST = Path(__file__).with_name("public_suffix_list.dat")  # as published at publicsuffix.org


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case (A to Z); else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_rules(lines: Iterable[str]) -> list[tuple[str, int, bool]]:
    """The rules of a public suffix list: the name that a host ends in, the labels of its suffix, and whether it is an exception.

    Names beyond ASCII are listed in their encoded form (``xn--``) too.
    """
    rules = []
    for rule in (line.split()[0] for line in lines if line.strip() and not line.startswith("//")):
        name = rule.removeprefix("!").removeprefix("*.")
        size = rule.count(".") + 1 - rule.startswith("!")
        rules += [(form, size, rule[0] == "!") for form in {name, name.encode("idna").decode()}]
    return rules


def with_domains(hosts: DataFrame, suffixes: Iterable[str] | None = None) -> DataFrame:
    """Add the public ``suffix`` of each distinct ``host`` and its registered ``domain``, the suffix and the label before it.

    ``suffixes`` are the lines of a public suffix list (some 10,000), by default
    the whole published one. The suffix of a host that no rule fits is its last label.
    A user name, a port and a final dot are no part of the name. An IP address is its own
    domain; all addresses share the empty suffix.
    """
    names, sizes, exceptions = zip(*suffix_rules(SUFFIX_LIST.read_text("utf-8").splitlines() if suffixes is None else suffixes))
    rules = hosts.sparkSession.createDataFrame(pa.table({"ending": names, "labels": sizes, "exception": exceptions}))
    name = F.regexp_replace("host", r"^.*@|:\d*$", "")
    address = name.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    hosts = hosts.withColumns({"name": F.regexp_replace(name, r"\.$", ""), "address": address})
    endings = F.array_distinct(F.array(*(F.substring_index("name", ".", -k) for k in range(1, max(n.count(".") for n in names) + 2))))
    fits = (F.col("labels") <= F.size(F.split("name", r"\."))) & ~F.col("address")
    found = hosts.withColumn("ending", F.explode(endings)).join(F.broadcast(rules), "ending", "left")
    best = F.max(F.when(fits, F.struct("exception", "labels")))  # exceptions come first, then the longest suffix
    found = found.groupBy(*hosts.columns).agg(F.coalesce(best["labels"], F.lit(1)).cast("int").alias("labels"))
    domain, suffix = (F.when(F.col("address"), own).otherwise(F.expr(f"substring_index(name, '.', -labels{less})")) for own, less in ((F.col("name"), " - 1"), (F.lit(""), "")))
    return found.select("*", domain.alias("domain"), suffix.alias("suffix")).drop("name", "address", "labels")


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of the rules (``host/path`` to verdict) that fits, and its verdict; NULL if none does.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for name in sorted(rules, key=len):  # a later, longer rule is asked first
        own, slash, rest = name.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, rules[name]).otherwise(verdict)
    return rule, verdict


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many observations a prior mean is worth to groups (``n``, ``bad``), by the method of moments.

    The squared distance of ``bad`` from its expectation exceeds that of a
    binomial by the share in which groups differ from their prior.
    """
    spread = prior * (1 - prior)
    sums = groups.agg(
        F.sum((F.col("bad") - F.col("n") * prior) ** 2 - F.col("n") * spread).alias("excess"),
        F.sum(F.col("n") * (F.col("n") - 1) * spread).alias("pairs"),
    ).first()
    share = min(max(sums.excess / sums.pairs, 1e-3), 0.9) if sums.pairs else 0.1
    return 1 / share - 1


def host_reputation(outcomes: DataFrame, suffixes: Iterable[str] | None = None) -> DataFrame:
    """Posterior mean and spread of the share of bad pages of each host: ``host``, ``n``, ``mean``, ``sd``.

    ``outcomes`` has a row per labelled page: ``host`` and ``bad`` (boolean).
    Each level is a beta-binomial whose prior is the posterior mean of the level
    above: host, registered domain, suffix, all pages. Hosts with few pages
    therefore lean on their domain. NULL hosts and outcomes are ignored.
    ``suffixes`` are those of ``with_domains``.
    """
    hosts = outcomes.where("host is not null and bad is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
    hosts = with_domains(hosts, suffixes).checkpoint()
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = (total.bad + 1) / (total.n + 2) if total.n else 0.5

    def shrunk(groups: DataFrame, prior: Column, name: str) -> DataFrame:
        worth = _strength(groups, prior)
        return groups.withColumn(name, (F.col("bad") + worth * prior) / (F.col("n") + worth)).withColumn("worth", F.lit(worth))

    suffixes = shrunk(suffixes, F.lit(overall), "suffix_mean").select("suffix", "suffix_mean")
    domains = shrunk(domains.join(suffixes, "suffix"), F.col("suffix_mean"), "domain_mean").select("domain", "domain_mean")
    hosts = shrunk(hosts.join(domains, "domain"), F.col("domain_mean"), "mean")
    return hosts.select("host", "n", "mean", F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + F.col("worth") + 1)).alias("sd"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], most_bad: float = 0.25, certainty: float = 1.64, suffixes: Iterable[str] | None = None) -> DataFrame:
    """Allow or block every page's url: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share``.

    A rule decides where one fits. Else the page is blocked if, by the lower
    bound of the posterior (``certainty`` standard deviations below the mean),
    over ``most_bad`` of its host's pages are bad. Hosts without outcomes are
    allowed. NULL urls and those without ``://`` have an empty host and path.
    ``suffixes`` are those of ``with_domains``.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    known = host_reputation(outcomes, suffixes).select("host", F.col("mean").alias("bad_share"), (F.col("mean") - certainty * F.col("sd") > most_bad).alias("is_bad"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).join(known, "host", "left")
    own = F.when(F.coalesce("is_bad", F.lit(False)), "block").otherwise("allow")
    return rows.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "bad_share")


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled outcomes of pages (``url``): ``host``, ``bad``.

    The number at the end of a url's path is the ``doc_id`` of the document that the page
    shows. A page is bad if ``labels`` gives that document a ``quality`` of 0. Pages whose
    document has no label say nothing; their hosts lean on their domain.
    """
    number = F.regexp_extract(url_path(F.col("url")), r"/0*(\d+)(?:\.html|/)?$", 1)
    rows = pages.select(url_host(F.col("url")).alias("host"), number.alias("shown")).where("shown != ''")
    known = labels.where("quality is not null").groupBy(F.col("doc_id").cast("string").alias("shown")).agg((F.min("quality") == 0).alias("bad"))
    return rows.join(known, "shown").select("host", "bad")
