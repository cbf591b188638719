"""URL filtering by host reputation, with a short list of rules that come first.

Labelled pages say how often a host's pages are bad.  Most hosts have few
labels, so their rates are shrunk: the rate over all pages is the prior of the
suffixes, a suffix's rate that of its registered domains, and a domain's rate
that of its hosts (beta-binomial, the priors' strength being estimated from how
much the rates vary).  A host is blocked when even the lower bound of its
posterior rate is above the limit.

Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.linking import checkpointed

#: (host, path, verdict)
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, A-Z lower-cased; empty without a ://."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """(rule, verdict) of the longest rule for the host or a parent of it whose path begins the url's; else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(rule_path)
        out = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def prior_strength(groups: DataFrame, rate: float) -> float:
    """How many labels the shared rate is worth as a prior of each group (n, bad), by the method of moments.

    Rates that vary no more than chance would have them make it the highest allowed, 1000.
    """
    p = F.col("bad") / F.col("n")
    row = groups.where("n > 0").agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"),
        F.sum(F.col("n") * (p - rate) * (p - rate)).alias("spread")).first()
    noise = rate * (1 - rate)
    if row["k"] < 2 or noise <= 0:
        return 1000.0
    share = (row["spread"] / noise - (row["k"] - 1)) / (row["n"] - row["nn"] / row["n"] - (row["k"] - 1) or 1)
    return min(1000.0, max(1.0, 1 / share - 1)) if share > 0 else 1000.0


#: Second labels under which country domains register names, as in example.co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gob", "gov", "gouv", "ltd", "mil", "ne", "net", "nom", "or", "org", "sch")


def public_suffix(host: Column, suffixes: Sequence[str] | None = None) -> Column:
    """The part of a host below which anyone can register a domain: ``com``, or ``co.uk``.

    ``suffixes`` lists those of more than one label, for instance from the public suffix list; the longest
    that fits counts.  Without it, two labels count where the last is a country's and the other is in SECOND_LEVEL.
    """
    labels = F.split(host, r"\.")
    last = F.substring_index(host, ".", -1)
    if suffixes is None:
        second = F.try_element_at(labels, F.lit(-2))
        return F.when((F.size(labels) > 2) & (F.length(last) == 2) & second.isin(*SECOND_LEVEL), F.substring_index(host, ".", -2)).otherwise(last)
    found = last
    for n in sorted({x.count(".") + 1 for x in suffixes} - {1}):
        part = F.substring_index(host, ".", -n)
        found = F.when((F.size(labels) > n) & part.isin(*[x for x in suffixes if x.count(".") + 1 == n]), part).otherwise(found)
    return found


def host_reputations(outcomes: DataFrame, most_bad: float = 0.5, deviations: float = 1.645,
                     suffixes: Sequence[str] | None = None) -> DataFrame:
    """(host, n, bad, bad_rate, bad_rate_bound, blocked) for each host of ``outcomes`` (host, is_bad).

    A null is_bad is an unlabelled page.  bad_rate is the posterior mean and
    bad_rate_bound lies ``deviations`` posterior standard deviations below it;
    1.645 makes it exceed the true rate once in twenty.  Domains are registered below the
    public ``suffixes``; see ``public_suffix``.
    """
    label = F.col("is_bad").cast("long")
    hosts = checkpointed(outcomes.groupBy("host").agg(F.count(label).alias("n"), F.coalesce(F.sum(label), F.lit(0)).alias("bad"))
                         .withColumn("suffix", public_suffix(F.col("host"), suffixes))
                         .withColumn("domain", F.expr("substring_index(host, '.', -1 - size(split(suffix, '[.]')))")))
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    rate = total["bad"] / total["n"] if total["n"] else 0.0
    strength = {name: prior_strength(level, rate) for name, level in
                (("suffix", suffixes), ("domain", domains), ("host", hosts))}

    def shrunk(prior: Column, level: str) -> Column:
        return (F.col("bad") + prior * strength[level]) / (F.col("n") + strength[level])

    by_suffix = suffixes.select("suffix", shrunk(F.lit(rate), "suffix").alias("prior"))
    by_domain = domains.join(by_suffix, "suffix").select("domain", shrunk(F.col("prior"), "domain").alias("prior"))
    mean = F.col("bad_rate")
    return (hosts.join(by_domain, "domain").withColumn("bad_rate", shrunk(F.col("prior"), "host"))
            .withColumn("bad_rate_bound", mean - deviations * F.sqrt(
                mean * (1 - mean) / (F.col("n") + strength["host"] + 1)))
            .select("host", "n", "bad", "bad_rate", "bad_rate_bound", (F.col("bad_rate_bound") > most_bad).alias("blocked")))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               most_bad: float = 0.5, suffixes: Sequence[str] | None = None) -> DataFrame:
    """page_id, host, path, rule, verdict and bad_rate for each row of ``pages`` (page_id, url).

    ``outcomes`` (page_id, is_bad) holds labelled pages; several labels of a
    page count as one, bad if any is.  A url without :// has an empty host,
    which has a reputation like any other.  Where no rule fits, the host's
    reputation decides.  Repeated rows each keep their row.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = outcomes.groupBy("page_id").agg(F.max(F.col("is_bad").cast("int")).alias("is_bad"))
    known = checkpointed(host_reputations(parts.join(labels, "page_id", "left").select("host", "is_bad"), most_bad, suffixes=suffixes))
    judged = parts.join(known.select("host", "bad_rate", "blocked"), "host")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (judged.withColumn("found", rule)
            .select("page_id", "host", "path", "found.rule",
                    F.coalesce("found.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
                    "bad_rate"))
