"""URL filters: listed rules first, then association rules mined from labelled addresses.

FP-growth finds the combinations of host and path words that nearly always
lead to unwanted pages.  Each such rule is indexed by its rarest word, so an
address is compared only with rules that share that word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkab.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
UNWANTED = "unwanted page"


@dataclass(frozen=True)
class Listed:
    """``site`` is a host and a path, such as ``example.net/en/``; it also covers subdomains and deeper paths."""

    verdict: str
    site: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.site.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")


@dataclass(frozen=True)
class Mining:
    """A rule needs this number of unwanted addresses, and this share of unwanted ones among those it fits."""

    support: int = 20
    confidence: float = 0.9


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def words_of(host: Column, path: Column) -> Column:
    """The distinct words of an address; those of the host carry a mark, numbers are left out."""
    split = lambda text: F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w.rlike(r"\p{L}"))
    return F.array_distinct(F.concat(F.transform(split(host), lambda w: F.concat(F.lit("host:"), w)), split(path)))


def mine(labelled: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """Rules from rows of ``url`` and ``unwanted``: ``words``, ``confidence``, ``support`` and the rarest word, ``rarest``.

    Rows with a null in either column are ignored.  Without labelled rows
    there are no rules.

    FP-growth takes exponential time in words that keep occurring together, such
    as those of a headline in many addresses.  It gets only words that can
    change a verdict: none that is a rule alone, as it already blocks what longer
    rules with it would, and one of those that have the same addresses.
    """
    addresses = materialize(labelled.where("url IS NOT NULL AND unwanted IS NOT NULL").select(
        words_of(host_of(F.col("url")), path_of(F.col("url"))).alias("words"), "unwanted"), "labelled_addresses")
    total = addresses.count()
    counts = materialize(
        addresses.select(F.explode("words").alias("word"), "unwanted", F.xxhash64("words").cast("decimal(38,0)").alias("place"))
        .groupBy("word").agg(F.count("*").alias("freq"), F.count_if("unwanted").alias("hits"), F.sum("place").alias("places"))
        .where(F.col("hits") >= mining.support), "address_words")
    confidence = F.col("hits") / F.col("freq")
    alone = counts.where(confidence >= mining.confidence).select(
        F.array("word").alias("words"), confidence.alias("confidence"), (F.col("hits") / F.lit(total)).alias("support"), F.col("word").alias("rarest"))

    open_words = counts.where(confidence < mining.confidence).groupBy("freq", "hits", "places").agg(F.min("word").alias("word"))
    kept = (addresses.select("words").distinct().select("words", F.explode("words").alias("word")).join(open_words, "word")
            .groupBy("words").agg(F.collect_list("word").alias("kept")))
    items = F.coalesce("kept", F.array().cast("array<string>"))
    baskets = addresses.join(kept, "words", "left").select(
        F.when(F.col("unwanted"), F.array_append(items, F.lit(UNWANTED))).otherwise(items).alias("items"))
    share = (mining.support - 0.5) / max(total, 1)  # half an address less, as the share is rounded up to whole ones
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, share), minConfidence=mining.confidence).fit(baskets)
    rules = (model.associationRules.where(F.array_contains("consequent", UNWANTED) & (F.col("support") * total > mining.support - 0.5))
             .select(F.array_sort("antecedent").alias("words"), "confidence", "support"))
    return (rules.select("*", F.explode("words").alias("word")).join(counts, "word")
            .groupBy("words", "confidence", "support").agg(F.min_by("word", F.struct("freq", "word")).alias("rarest"))
            .unionByName(alone))


def judge(pages: DataFrame, listed: list[Listed], rules: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the words of a mined rule, ``mined``.

    The longest listed rule that fits decides.  Other addresses are blocked if
    a mined rule fits them and allowed if none does.  A null address has no
    words and is allowed.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for entry in sorted(listed, key=lambda r: len(r.site)):
        fits = entry.fits(F.col("host"), F.col("path"))
        rule = F.when(fits, F.lit(entry.site)).otherwise(rule)
        verdict = F.when(fits, F.lit(entry.verdict)).otherwise(verdict)
    pages = pages.select("*", rule.alias("rule"), verdict.alias("listed"))
    found = (pages.where("listed IS NULL").select("host", "path").distinct()
             .withColumn("own", words_of(F.col("host"), F.col("path")))
             .select("*", F.explode("own").alias("rarest")).join(rules, "rarest")
             .where(F.size(F.array_except("words", "own")) == 0)
             .groupBy("host", "path")
             .agg(F.max(F.struct("confidence", "support", F.array_join("words", " ").alias("mined")))["mined"].alias("mined")))
    return pages.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("listed", F.when(F.col("mined").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("listed").isNull(), F.col("mined")).alias("mined"))
