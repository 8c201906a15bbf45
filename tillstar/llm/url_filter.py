"""Judge page addresses by rules and, where none fits, by two Markov models of their characters.

The models are learnt from the addresses that rules decide: one from the allowed, one
from the blocked. Their order varies: a character is judged by the longest context that
is known for it, up to ``ORDER`` - 1 characters, each smoothed with the next shorter one
(Witten-Bell). An address is allowed if its mean log-likelihood ratio per character
reaches a threshold. That is calibrated on a fold of decided addresses that the models
have not seen, so that both kinds of error are about equally frequent.

A context enters only if it makes up 1/``SHARE`` of all characters or more. So there are
at most ``SHARE`` entries of each length for any corpus, and they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.documents import stored

ORDER = 5
SHARE = 65_536
#: One decided address in so many calibrates the threshold.
CALIBRATION = 5
_START = "\x02" * (ORDER - 1)

#: (rule, allowed): a host, and the beginning of a path on it or on its subdomains.
RULES = (("org/", True), ("example.org/es/", False), ("example.org/en/1", False), ("com/fr/", True), ("com/de/", False))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host, and path without query and fragment; empty without a ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, or null."""
    found = [F.lit(None).cast("string")]
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found)


def _characters(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per character of ``address``, with the stretches of 1 to ``ORDER`` characters that end there."""
    padded = F.concat(F.lit(_START), "address", F.lit("\x03"))
    rows = pages.select(*keep, F.explode(F.transform(F.sequence(F.lit(1), F.length("address") + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))).alias("g"))
    return rows.select(*keep, *(F.substring("g", ORDER + 1 - k, k).alias(f"g{k}") for k in range(1, ORDER + 1)))


def train(addresses: DataFrame) -> list[DataFrame]:
    """Log-likelihood ratios of stretches of 1 to ``ORDER`` characters, from ``address`` and ``allowed``."""
    counted = addresses.groupBy("address", "allowed").agg(F.count(F.lit(1)).alias("n"))
    grams = _characters(counted, "allowed", "n").groupBy(f"g{ORDER}").agg(
        F.sum(F.when(F.col("allowed"), F.col("n")).otherwise(0)).alias("yes"), F.sum(F.when(F.col("allowed"), 0).otherwise(F.col("n"))).alias("no")
    )
    grams = stored(grams, "url-characters")
    total = grams.agg(F.sum(F.col("yes") + F.col("no"))).first()[0] or 0
    models: list[DataFrame] = []
    for k in range(1, ORDER + 1):
        own = grams.groupBy(F.substring(f"g{ORDER}", ORDER + 1 - k, k).alias("g")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        own = own.where((F.col("yes") + F.col("no")) * SHARE >= total).withColumn("context", F.substring("g", 1, k - 1))
        seen = own.groupBy("context").agg(
            *(f(c).alias(f"{name}_{c}") for c in ("yes", "no") for name, f in (("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0))))
        )
        own = own.join(F.broadcast(seen), "context")
        if k == 1:
            own = own.withColumns({"lower_yes": F.lit(1 / 256), "lower_no": F.lit(1 / 256)})
        else:
            lower = models[-1].select(F.col("g").alias("shorter"), F.col("p_yes").alias("lower_yes"), F.col("p_no").alias("lower_no"))
            own = own.withColumn("shorter", F.substring("g", 2, k - 1)).join(F.broadcast(lower), "shorter")
        # One more kind than seen keeps every share above zero where a class lacks the context.
        share = lambda c: (F.col(c) + (F.col(f"kinds_{c}") + 1) * F.col(f"lower_{c}")) / (F.col(f"all_{c}") + F.col(f"kinds_{c}") + 1)
        own = own.select("g", share("yes").alias("p_yes"), share("no").alias("p_no"))
        models.append(stored(own.withColumn("ratio", F.ln("p_yes") - F.ln("p_no")), f"url-model-{k}"))
    return models


def likelihood_ratio(pages: DataFrame, models: list[DataFrame], key: str) -> DataFrame:
    """(key, ratio): mean log-likelihood ratio per character of each ``address``; positive speaks for allowed."""
    rows = _characters(pages, key)
    for k, model in enumerate(models, 1):
        rows = rows.join(F.broadcast(model.select(F.col("g").alias(f"g{k}"), F.col("ratio").alias(f"r{k}"))), f"g{k}", "left")
    longest = F.coalesce(*(F.col(f"r{k}") for k in range(len(models), 0, -1)), F.lit(0.0))
    return rows.groupBy(key).agg(F.avg(longest).alias("ratio"))


def calibrated_threshold(ratios: DataFrame) -> float:
    """The ratio that lies equally many standard deviations from the mean of ``allowed`` and of other addresses."""
    about = {r.allowed: r for r in ratios.groupBy("allowed").agg(F.avg("ratio").alias("mean"), F.stddev_pop("ratio").alias("spread")).collect()}
    if True not in about or False not in about:
        return 0.0
    yes, no = about[True], about[False]
    if yes.spread + no.spread == 0:
        return (yes.mean + no.mean) / 2
    return (yes.mean * no.spread + no.mean * yes.spread) / (yes.spread + no.spread)


def judge(pages: DataFrame, rules=RULES) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, or null),
    ``verdict`` (``allow`` or ``block``) and ``ratio`` (null where a rule decides). A url
    that is null or has no ``://`` is judged as an empty address. Repeated rows get the
    same verdict. If rules decide no address, all are allowed.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("address", F.concat("host", "path"))
    allowed = F.col("rule").isin([rule for rule, yes in rules if yes])
    decided = parsed.where("rule IS NOT NULL").select("address", allowed.alias("allowed"))
    unseen = F.pmod(F.xxhash64("address"), F.lit(CALIBRATION)) == 0
    models = train(decided.where(~unseen))
    threshold = calibrated_threshold(likelihood_ratio(decided.where(unseen).distinct().withColumn("of", F.struct("address", "allowed")), models, "of").select("of.allowed", "ratio"))
    numbered = parsed.withColumn("row", F.monotonically_increasing_id())
    open_ = numbered.where("rule IS NULL").withColumn("of", F.struct("row", "page_id", "host", "path"))
    by_model = likelihood_ratio(open_, models, "of").select(
        "of.page_id", "of.host", "of.path", F.lit(None).cast("string").alias("rule"),
        F.when(F.col("ratio") >= threshold, "allow").otherwise("block").alias("verdict"), "ratio",
    )
    by_rule = parsed.where("rule IS NOT NULL").select(
        "page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"), F.lit(None).cast("double").alias("ratio")
    )
    return by_rule.unionAll(by_model)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url"))
