"""URL filter: explicit rules first, then the reputation of the host.

Reputation is an empirical-Bayes estimate of the share of bad pages.  Labelled
pages are counted by public suffix, registered domain and host, and each level
is shrunk towards the one above it by a beta-binomial prior, whose strength is
estimated from how much the groups of that level differ.  A host is blocked
when the lower bound of its posterior is above a limit, so a few bad pages on
an unknown host are not enough.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repdesk.llm.tables import read_text_table
from repdesk.operators.joins import join_values
from repdesk.session import materialize

#: (verdict, host and path): a rule holds for its host, all subdomains, and paths that start like its own.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

# Public suffixes of two labels under which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp",
                 "com.br", "com.mx", "com.ar", "com.tr", "com.cn", "com.sg", "com.hk", "co.in", "co.kr", "co.za", "co.il")

BLOCK_ABOVE = 0.5       # share of bad pages
BOUND = 1.645           # standard deviations below the mean: the true share is higher with a chance of 95 %


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for urls without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null if none does."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def registered_domain(host: Column) -> Column:
    """The last label before the public suffix, with the suffix."""
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*LONG_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(last_two)


def public_suffix(host: Column) -> Column:
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*LONG_SUFFIXES), last_two).otherwise(F.substring_index(host, ".", -1))


def prior_strength(groups: DataFrame) -> float:
    """How many pages the prior of a level is worth: the moment estimate of the beta-binomial model.

    ``groups`` has n and bad pages, and as ``mean`` what the level above expects of the group, so that only
    what sets a group apart from its own parent counts as a difference.
    """
    noise = F.col("mean") * (1 - F.col("mean"))
    r = groups.agg(F.sum(noise).alias("noise"), F.sum((F.col("n") - 1) * noise).alias("more"),
                   F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("mean"), F.lit(2))).alias("seen")).first()
    if not r.more:
        return 10.0
    spread = min(max((r.seen - r.noise) / r.more, 0.001), 0.5)
    return (1 - spread) / spread


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Share of bad pages that each host is thought to have: host, n_labelled, bad_share and bad_bound (its lower bound).

    ``outcomes`` has host and bad (boolean) of labelled pages. Hosts without
    labelled pages take the estimate of their domain, and those that of their
    suffix.
    """
    levels = {"suffix": public_suffix(F.col("host")), "domain": registered_domain(F.col("host")), "host": F.col("host")}
    counts = materialize(outcomes.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad")).withColumns({k: v for k, v in levels.items() if k != "host"}), "outcomes")
    total = counts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    rate = total.bad / total.n if total.n else 0.0
    found = hosts.select("host").distinct().withColumns({k: v for k, v in levels.items() if k != "host"})
    mean, weight = F.lit(rate), F.lit(float(total.n or 0))
    above, expected = None, None
    for level in levels:
        groups = counts.groupBy(level, *([above] if above else [])).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.join(expected, above) if above else groups.withColumn("mean", F.lit(rate))
        strength = prior_strength(groups)
        above, expected = level, groups.select(level, ((F.col("bad") + strength * F.col("mean")) / (F.col("n") + strength)).alias("mean"))
        # a parent that is itself known from few pages can't be worth more than these
        prior = F.least(F.lit(strength), weight)
        found = (found.join(groups.select(level, "n", "bad"), level, "left")
                 .withColumn("n", F.coalesce("n", F.lit(0))).withColumn("bad", F.coalesce("bad", F.lit(0)))
                 .withColumn(f"{level}_weight", F.col("n") + prior)
                 .withColumn(f"{level}_share", F.coalesce(F.try_divide(F.col("bad") + prior * mean, F.col(f"{level}_weight")), F.lit(rate))))
        if level != "host":
            found = found.drop("n", "bad")
            mean, weight = F.col(f"{level}_share"), F.col(f"{level}_weight")
    found = found.withColumnRenamed("host_share", "share")
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("host_weight") + 1))
    return found.select("host", F.col("n").alias("n_labelled"), F.col("share").alias("bad_share"),
                        F.greatest(F.lit(0.0), F.col("share") - BOUND * spread).alias("bad_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Allow or block every page by its url.

    ``pages`` has page_id and url, ``outcomes`` page_id and bad for labelled
    pages; other columns are ignored. Returns page_id, host, path, rule (the
    longest rule that fits, else null), verdict (the rule's, else block when
    the host's bad_bound is above BLOCK_ABOVE) and bad_bound. Null urls and
    those without ``://`` have an empty host, which is judged like any
    other. Repeated rows are judged alike; outcomes without page or value
    count for nothing.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = outcomes.select("page_id", "bad").filter("bad IS NOT NULL").join(parts.select("page_id", "host"), "page_id")
    reputation = host_reputation(parts, labelled).select("host", "bad_bound")
    judged = join_values(parts, reputation, "host").withColumn("fits", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("bad_bound") > BLOCK_ABOVE, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", own).alias("verdict"), "bad_bound")


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Whether labelled pages are bad: page_id and bad.

    Labels are on documents. A page shows the document whose number ends the
    path of its url, before any file extension; its own page_id says nothing
    about that. Documents of low quality and toxic ones are bad.
    """
    _, path = url_parts(F.col("url"))
    shown = pages.select("page_id", F.regexp_extract(path, r"/(\d+)(?:\.\w+)?/?$", 1).try_cast("long").alias("doc_id"))
    known = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return shown.join(known, "doc_id").select("page_id", "bad").distinct()


def url_reputation_job(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts on all pages; pages of documents labelled as low quality or toxic are bad."""
    pages = read_text_table(spark, base, "pages")
    return judge_urls(pages, page_outcomes(pages, read_text_table(spark, base, "labels")))
