"""Personal data: identifiers of fixed forms, and the words that would give them away.

Removing an address from a text helps little if the same line still names its
owner.  The corpus shows which words do that.  The share of an identifier's
information that a word discloses is their pointwise mutual information over
the identifier's own information content: 1 if the word never occurs without
it, 0 if the two have nothing to do with each other.

Everything here is Spark column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkab.session import materialize

KINDS = ("email", "ip", "card", "phone", "term")
SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"

#: A run of characters is tried once, from its start or from the end of the match before, so long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: Runs of fewer than 14 digits are no card, nor is a part of a longer run.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
WORD = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class Disclosure:
    """When a word gives an identifier away.

    They share at least ``contexts`` different lines, and the word discloses at
    least ``generalise`` of the identifier's information.  From ``remove`` on it
    is removed; below, it is replaced by a general term.
    """

    contexts: int = 3
    generalise: float = 0.9
    remove: float = 0.99


def located(text: Column, pattern: Column | str, kind: int) -> Column:
    """All matches of a pattern with their places, from the lengths of the matches and of the text between them."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(part["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.regexp_like(text, pattern), F.aggregate(parts, start, add, lambda done: done["spans"])).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_ip(value: Column) -> Column:
    small = lambda part: F.regexp_like(part, F.lit(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return F.forall(F.split(value, r"\."), small)


def is_card(value: Column) -> Column:
    """14 to 19 digits whose weighted sum is a multiple of ten."""
    digits = F.reverse(_digits(value))

    def weighted(i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weighted), F.lit(0), lambda a, b: a + b)
    return F.length(digits).between(14, 19) & (total % 10 == 0)


def is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def identifiers(text: Column) -> Column:
    """The valid identifiers of a text, by start and kind."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(
        located(text, EMAIL, 0),
        F.filter(located(text, IP, 1), lambda s: is_ip(s["value"])),
        F.filter(located(text, CARD, 2), lambda s: is_card(s["value"])),
        F.filter(located(text, PHONE, 3), lambda s: is_phone(s["value"]))))


def _words(text: Column) -> Column:
    return F.filter(F.array_distinct(F.split(F.lower(text), WORD)), lambda w: F.length(w) >= 3)


def disclosing_terms(docs: DataFrame, named: DataFrame, limits: Disclosure) -> DataFrame:
    """Each ``term`` that discloses an identifier, with the largest share it has of one, ``disclosed``.

    ``named`` has the different texts with identifiers.  How often words and
    identifiers occur is counted over all texts of ``docs``.
    """
    lines = named.select("copies", F.explode(F.split("text", "\n")).alias("line"), "base").select(
        "copies", "line", F.filter("base", lambda s: F.contains(F.col("line"), s["value"])).alias("here"))
    bare = F.aggregate("here", F.col("line"), lambda line, s: F.replace(line, s["value"], F.lit(" ")))
    together = (lines.where(F.size("here") > 0)
                .select("copies", F.xxhash64("line").alias("line"), _words(bare).alias("terms"),
                        F.explode(F.array_distinct(F.transform("here", lambda s: s["value"]))).alias("value"))
                .select("copies", "line", "value", F.explode("terms").alias("term"))
                .groupBy("value", "term", "line").agg(F.sum("copies").alias("both"))
                .groupBy("value", "term").agg(F.sum("both").alias("both"), F.count("*").alias("contexts"))
                .where(F.col("contexts") >= limits.contexts))
    term_docs = docs.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    value_docs = (named.select("copies", F.explode(F.array_distinct(F.transform("base", lambda s: s["value"]))).alias("value"))
                  .groupBy("value").agg(F.sum("copies").alias("with_value")))
    total = docs.agg(F.count("*").alias("total"))
    information = F.log(F.col("total") / F.col("with_value"))
    mutual = F.log(F.least("both", "with_term", "with_value") * F.col("total") / (F.col("with_term") * F.col("with_value")))
    return (together.join(term_docs, "term").join(value_docs, "value").join(F.broadcast(total))
            .withColumn("disclosed", F.when(information > 0, mutual / information))
            .where(F.col("disclosed") >= limits.generalise)
            .groupBy("term").agg(F.max("disclosed").alias("disclosed")))


def find(docs: DataFrame, limits: Disclosure = Disclosure()) -> DataFrame:
    """One row per document: ``doc_id``, ``text``, its identifiers ``base``, and ``terms`` that disclose them.

    Both are arrays of start, kind (its place in ``KINDS``), end and value, in
    characters, by start.  A disclosing term is found in every text, also where
    the identifier is missing.  Rows with the same text are treated alike.  A
    null text is empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.md5("text"))
    marked = docs.withColumn("base", identifiers(F.col("text")))
    with_some = materialize(marked.where(F.size("base") > 0), "identifiers")
    named = with_some.groupBy("text_id").agg(F.count("*").alias("copies"), F.first("text").alias("text"), F.first("base").alias("base"))
    terms = materialize(disclosing_terms(docs, named, limits), "disclosing_terms")
    by_text = (docs.select("text_id", F.explode(_words(F.col("text"))).alias("term")).join(terms, "term")
               .groupBy("text_id").agg(F.map_from_entries(F.collect_set(F.struct("term", "disclosed"))).alias("disclosed")))
    any_term = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.map_keys("disclosed"), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    outside = lambda s: ~F.exists("base", lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"]))
    without = docs.where(F.size(identifiers(F.col("text"))) == 0).withColumn("base", F.array().cast(SPANS))
    return (with_some.unionByName(without).join(by_text, "text_id", "left")
            .withColumn("terms", F.when(F.col("disclosed").isNotNull(), F.filter(located(F.col("text"), any_term, 4), outside))
                        .otherwise(F.array().cast(SPANS)))
            .select("doc_id", "text", "base", "terms", "disclosed"))


def sanitise(docs: DataFrame, limits: Disclosure = Disclosure()) -> DataFrame:
    """``doc_id`` and ``text`` with identifiers replaced by their kind, and disclosing terms generalised or removed."""
    found = find(docs, limits).withColumn("spans", F.array_sort(F.concat("base", "terms")))
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    disclosed = lambda s: F.element_at("disclosed", F.lower(s["value"]))
    label = lambda s: F.when((s["kind"] == 4) & (disclosed(s) >= limits.remove), "").otherwise(F.get(names, s["kind"]))

    def replace(done: Column, s: Column) -> Column:
        between = F.substr("text", done["at"] + 1, F.greatest(F.lit(0), s["start"] - done["at"]))
        hidden = F.when(s["start"] >= done["at"], label(s)).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], between, hidden).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    text = F.aggregate("spans", start, replace, lambda done: F.concat(done["text"], F.substr("text", done["at"] + 1)))
    return found.select("doc_id", F.when(F.size("spans") == 0, F.col("text")).otherwise(text).alias("text"))


def joined(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
