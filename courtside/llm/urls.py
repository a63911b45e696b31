"""URL filter: list rules first, then a character language model ratio.

URLs that a rule accepts or rejects train two smoothed variable-order Markov
models, kept as one table of character n-grams.  Every other URL is judged by
the difference of its log-likelihoods under the two models, divided by its
length, against a threshold calibrated on the URLs with a rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import read
from courtside.session import cut_lineage

# Verdict and address: a host, which stands for its subdomains too, and the start of the path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
ORDER = 4
SMOOTHING = 2.0

_START, _END = "\x02", "\x03"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str) -> Column:
    host = F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), _ADDRESS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    return F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), _ADDRESS, 2)


def longest_rule(host: str, path: str, rules: Sequence[tuple[str, str]]) -> Column:
    """``verdict`` and ``rule`` of the longest rule that fits, null if none does."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((F.col(host) == domain) | F.col(host).endswith("." + domain)) & F.col(path).startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _grams(address: Column, order: int) -> Column:
    """Every character of the address and its end mark, each after the ``order`` characters before it."""
    padded = F.concat(F.lit(_START * order), address, F.lit(_END))
    return F.transform(F.sequence(F.lit(1), F.length(address) + 1), lambda i: F.substring(padded, i, order + 1))


def likelihood_ratios(addresses: DataFrame, order: int = ORDER, smoothing: float = SMOOTHING) -> DataFrame:
    """``gram`` and ``ratio``: log-probability of its last character if accepted, less that if rejected.

    ``addresses`` has ``address``, ``accepted`` and ``rejected`` (numbers of
    URLs).  The estimate after k characters is smoothed towards the one after
    k - 1, so rare contexts fall back on shorter ones.
    """
    grams = cut_lineage(addresses.select(F.explode(_grams(F.col("address"), order)).alias("gram"), "accepted", "rejected")
                        .groupBy("gram").agg(F.sum("accepted").cast("double").alias("accepted"), F.sum("rejected").cast("double").alias("rejected")))
    counts = [F.sum(c).alias(c) for c in ("accepted", "rejected")]
    shorter = None
    for k in range(order + 1):
        level = cut_lineage(grams.groupBy(F.right("gram", F.lit(k + 1)).alias("gram")).agg(*counts))
        context = F.substring("gram", 1, k)
        seen = cut_lineage(level.groupBy(context.alias("context")).agg(
            F.sum("accepted").alias("all_accepted"), F.sum("rejected").alias("all_rejected"), F.count(F.lit(1)).alias("kinds")))
        level = level.withColumn("context", context).join(seen, "context")
        if shorter is None:
            level = level.withColumn("p_accepted", 1 / F.col("kinds")).withColumn("p_rejected", 1 / F.col("kinds"))
        else:
            level = level.withColumn("tail", F.right("gram", F.lit(k))).join(shorter, "tail")
        shorter = cut_lineage(level.select(F.col("gram").alias("tail"), *(
            ((F.col(c) + smoothing * F.col(f"p_{c}")) / (F.col(f"all_{c}") + smoothing)).alias(f"p_{c}") for c in ("accepted", "rejected"))))
    return shorter.select(F.col("tail").alias("gram"), F.log(F.col("p_accepted") / F.col("p_rejected")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, order: int = ORDER,
               smoothing: float = SMOOTHING) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row of ``pages``.

    The longest rule that fits decides; then ``score`` is the model's mean
    log-likelihood ratio per character, and URLs at or above the threshold are
    allowed.  The threshold lies between the mean scores of URLs accepted and
    rejected by rule, nearer to the one with less spread.  URLs without a host
    and path, and all URLs without a rule if rules accepted none or rejected
    none, are allowed.  Repeated rows are returned as often as they occur.
    """
    split = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path")).select(
        "*", longest_rule("host", "path", rules).alias("found"), F.concat("host", "path").alias("address"))
    marked = lambda verdict: F.count(F.when(F.col("found.verdict") == verdict, 1))
    addresses = cut_lineage(split.where("address != ''").groupBy("address").agg(
        marked("allow").alias("accepted"), marked("block").alias("rejected")))
    ratios = likelihood_ratios(addresses, order, smoothing)
    scores = cut_lineage(addresses.select("address", "accepted", "rejected", F.explode(_grams(F.col("address"), order)).alias("gram"))
                         .join(ratios, "gram").groupBy("address", "accepted", "rejected").agg(F.avg("ratio").alias("score")))
    of = lambda verdict, f: f(F.when(F.col(verdict) > 0, F.col("score")))
    good, bad, good_spread, bad_spread = scores.agg(
        of("accepted", F.avg), of("rejected", F.avg), of("accepted", F.stddev_pop), of("rejected", F.stddev_pop)).first()
    if good is None or bad is None:
        threshold = float("-inf")
    else:
        spread = good_spread + bad_spread
        threshold = (good * bad_spread + bad * good_spread) / spread if spread else (good + bad) / 2
    by_model = F.when(F.col("score") < threshold, "block").otherwise("allow")
    return split.join(scores.select("address", "score"), "address", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_model).alias("verdict"), "score")


def verdicts_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, and by which rule or score."""
    return judge_urls(read(spark, data_dir, "pages"))
