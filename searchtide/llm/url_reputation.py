"""URL filtering by explicit rules and by the reputation of hosts.

Rules decide where one fits. Elsewhere the host's reputation does: the share
of its pages that block rules hit, shrunk towards its registered domain's
share, which is shrunk towards its suffix's, which is shrunk towards that of
all pages. The strength of each prior is estimated from how much the groups of
its level differ (empirical Bayes). A page is blocked when its host's share is
surely high: the lower bound of the beta posterior must exceed a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as struct<rule, verdict>, null if none fits."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def shrunk(groups: DataFrame, prior: str) -> DataFrame:
    """Add ``share`` and ``weight``: each group's beta posterior mean and size.

    ``groups`` has pages and blocked counts and the mean of its prior. The
    prior counts as many pages as make the spread between the groups' shares
    fit (method of moments), from 1 to 1000; that is one row for all groups.
    """
    p, m = F.col("blocked") / F.col("pages"), F.col(prior)
    noise = F.sum(m * (1 - m))
    spread = F.sum(F.col("pages") * (p - m) * (p - m)) - noise
    within = F.sum(m * (1 - m) * (F.col("pages") - 1))
    strength = groups.agg(F.greatest(F.lit(1.0), F.least(F.lit(1000.0), F.when(spread > 0, within / spread).otherwise(1000.0))).alias("strength"))
    value = F.lit(float(strength.first()["strength"] or 1.0))
    return groups.withColumn("weight", F.col("pages") + value).withColumn("share", (F.col("blocked") + value * m) / F.col("weight"))


def host_reputation(pages: DataFrame) -> DataFrame:
    """(host, share, weight) from pages with columns host and blocked (0 or 1).

    The registered domain is the last two labels of a host, the suffix its
    last label.
    """
    count = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"))
    hosts = pages.groupBy("host").agg(F.count("*").alias("pages"), F.sum("blocked").alias("blocked"))
    hosts = hosts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1)).checkpoint()
    total = hosts.agg(F.sum("blocked") / F.sum("pages")).first()[0] or 0.0
    suffixes = shrunk(count(hosts, "suffix").withColumn("prior", F.lit(float(total))), "prior")
    domains = shrunk(count(hosts, "domain", "suffix").join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix"), "prior")
    return shrunk(hosts.join(domains.select("domain", F.col("share").alias("prior")), "domain"), "prior").select("host", "share", "weight")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], limit: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict (allow or block), reputation.

    ``rules`` are (verdict, host, path). Null urls and urls without ``://``
    have an empty host and path; together they form one host.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    known = host_reputation(ruled.select("host", F.coalesce((F.col("found.verdict") == "block").cast("long"), F.lit(0)).alias("blocked")))
    doubt = deviations * F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    bad = known.select("host", F.greatest(F.lit(0.0), F.col("share") - doubt).alias("reputation"))
    return ruled.join(bad, "host").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.when(F.col("reputation") > limit, "block").otherwise("allow")).alias("verdict"), "reputation"
    )
