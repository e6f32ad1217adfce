"""Judges page URLs: by given rules first, then by the reputation of their hosts.

Few hosts have many judged pages, so a host's share of good pages is estimated with a beta prior that comes
from its registered domain; the domain's comes from its suffix, and the suffix's from all pages.  How strongly
the priors pull is learned from how much hosts differ.  A host is blocked only if even the upper bound of its
estimate is low; a host without judged pages shares the fate of its domain.  Everything here is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_GOOD = 0.5  # a host is blocked if its share of good pages is surely below this
DEVIATIONS = 1.645  # "surely": the 95% bound of the posterior
PRIOR_PAGES = (2.0, 1000.0)  # least and most pages that a prior counts for
# Second-level names under which countries register domains, as in example.co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gob", "gov", "net", "or", "org")
#: Rules on host and path, and their verdicts.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def host(url: Column | str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, in lower case; empty without one."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), UPPER, LOWER)


def path(url: Column | str) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix(host: Column | str) -> Column:
    """``com`` or ``co.uk``."""
    parts = F.split(host, r"\.")
    two = (F.size(parts) > 2) & (F.length(F.element_at(parts, -1)) == 2) & F.element_at(parts, -2).isin(*SECOND_LEVEL)
    return F.when(two, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column | str) -> Column:
    """The suffix and the name before it."""
    labels = F.size(F.split(suffix(host), r"\."))
    return F.when(labels == 2, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(rules: dict[str, str], host: str = "host", path: str = "path") -> Column:
    """The longest rule for the host or a domain above it whose path begins the URL's; null if none fits."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), -len(r.partition("/")[0]), r)):
        name, slash, start = rule.partition("/")
        same = (F.col(host) == name) | F.col(host).endswith("." + name)
        fits.append(F.when(same & F.col(path).startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_reputation(pages: DataFrame) -> DataFrame:
    """(host, judged, share, upper): judged pages, estimated share of good pages and its upper bound.

    ``pages`` has ``host`` and ``good``: true, false, or null if the page is not judged.
    """
    good = F.col("good").cast("int")
    hosts = pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum(good), F.lit(0)).alias("g"))
    hosts = stored(hosts.select("*", registered_domain("host").alias("domain"), suffix("host").alias("suffix")), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("g").alias("g"), F.count_if(F.col("n") > 0).alias("hosts"),
                      F.sum(F.expr("if(n > 0, g * g / n, 0)")).alias("squares")).first()
    n = total["n"] or 0
    mean = (total["g"] + 1) / (n + 2) if n else 0.5
    between = (total["squares"] / n - (total["g"] / n) ** 2 - mean * (1 - mean) * total["hosts"] / n) if n else 0.0
    weight = min(max(mean * (1 - mean) / between - 1, PRIOR_PAGES[0]), PRIOR_PAGES[1]) if between > 0 else PRIOR_PAGES[1]

    def estimate(prior: Column) -> Column:
        return (F.col("g") + weight * prior) / (F.col("n") + weight)

    counts = [F.sum("n").alias("n"), F.sum("g").alias("g")]
    suffixes = hosts.groupBy("suffix").agg(*counts).select("suffix", estimate(F.lit(mean)).alias("of_suffix"))
    domains = hosts.groupBy("suffix", "domain").agg(*counts).join(suffixes, "suffix")
    domains = domains.select("domain", estimate(F.col("of_suffix")).alias("of_domain"))
    share = hosts.join(domains, "domain").select("host", "n", estimate(F.col("of_domain")).alias("share"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + weight + 1))
    return share.select("host", F.col("n").alias("judged"), "share",
                        F.least(F.lit(1.0), F.col("share") + DEVIATIONS * spread).alias("upper"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, url: str = "url", good: str = "good",
               least_good: float = LEAST_GOOD) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block), and ``share`` and ``upper``, the
    host's estimated share of good pages and its upper bound.  These replace columns of the same name.

    ``good`` says of judged pages whether they are good.  A null URL has an empty host, which is judged like
    any other.  Repeated rows keep their number.
    """
    keyed = pages.select("*", host(url).alias("_host"), path(url).alias("_path"))
    known = host_reputation(keyed.select(F.col("_host").alias("host"), F.col(good).alias("good")))
    known = known.select(F.col("host").alias("_host"), F.col("share").alias("_share"), F.col("upper").alias("_upper"))
    named = keyed.join(known, "_host", "left").withColumn("_rule", matching_rule(rules, "_host", "_path"))
    given = F.coalesce(*[F.when(F.col("_rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    learned = F.when(F.col("_upper") < least_good, "block").otherwise("allow")
    new = {"host": "_host", "path": "_path", "rule": "_rule", "share": "_share", "upper": "_upper"}
    kept = [c for c in pages.columns if c not in (*new, "verdict")]
    return named.select(*kept, *[F.col(c).alias(n) for n, c in new.items()], F.coalesce(given, learned).alias("verdict"))


def judged_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(page_id, url, good): pages whose article is a labelled document take its label; others have none.

    A document is good if its quality is 1 and it is not toxic.  Texts are compared without white space; blank ones, and
    pages without an article, equal nothing.
    """
    plain = F.regexp_replace(F.regexp_extract("html", r"(?s)</h1>(.*)</article>", 1), r"<[^>]*>|\s+", "")
    for name, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
        plain = F.replace(plain, F.lit(name), F.lit(character))
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good")
    texts = docs.select("doc_id", F.md5(F.nullif(F.regexp_replace("text", r"\s+", ""), F.lit(""))).alias("digest"))
    known = texts.join(labels.select("doc_id", good), "doc_id").groupBy("digest").agg(F.min("good").alias("good"))
    return pages.select("page_id", "url", F.md5(F.nullif(plain, F.lit(""))).alias("digest")).join(known, "digest", "left").drop("digest")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every stored page's host, path, rule and verdict."""
    pages, docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("pages", "documents", "labels"))
    judged = stored(judged_pages(pages, docs, labels), "judged-pages")
    return judge_urls(judged).select("page_id", "host", "path", "rule", "verdict", "share", "upper")
