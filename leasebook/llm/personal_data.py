"""Personal data in texts: patterns propose spans, weak labelers vote on them.

Strict patterns give spans that always count.  Loose patterns add candidates,
such as phone numbers without a country code.  Three labelers (the pattern,
word lists, and the words around a span) vote on every candidate; expectation
maximisation estimates how reliable each labeler is and how likely each span
is real; and a classifier trained on these estimates decides on the loose ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasebook.llm.common import saved

c = F.col
KINDS = ("email", "ip", "card", "phone")
#: Patterns whose valid matches always count.  Possessive repeats and the look-behinds only save
#: time on long runs: a match begins where a run begins or where the match before it ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_HEX = "[0-9A-Fa-f]{1,4}"
#: Wider patterns; what they match counts if the classifier says so: spelt-out email addresses, IPv6 addresses, card
#: numbers with other signs between the groups, and phone numbers as written inside a country.
LOOSE = {
    "email": r"(?i)\b[a-z0-9][a-z0-9._-]{0,63} ?[\[(]at[\])] ?[a-z0-9-]{1,63}(?: ?[\[(]dot[\])] ?[a-z0-9-]{2,63}){1,4}\b",
    "ip": rf"(?<![0-9A-Za-z:.])(?=[A-Fa-f:]{{0,38}}[0-9])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}(?::{_HEX}){{0,6}})?::(?:{_HEX}(?::{_HEX}){{0,6}})?)"
          r"(?![0-9A-Za-z:])",
    "card": r"(?<![0-9])[0-9]{4}(?:(?:[./_\u00A0\u2007\u2009\u202F\u2010-\u2014]| [ -]{1,2})[0-9]{4,6}){2,4}(?![0-9])",
    "phone": r"(?<![0-9+.-])(?:\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|\(?0[0-9]{1,4}\)?(?:[ ./-]{1,2}[0-9]{2,8}){1,5})(?![0-9]|[.-][0-9])",
}
#: Endings, number blocks, issuer digits and address blocks that real values have.
GAZETTEER = {
    "email": r"(?i)[.)\] ](com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"(?i)^(?:(?!0+\.|127\.|22[4-9]\.|2[3-5][0-9]\.)[0-9]+\.|(?:[23][0-9a-f]{3}|fe80|f[cd][0-9a-f]{2}):)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(\+[1-9]|\(?[2-9][0-9]{2}|\(?0[1-9])",
}
CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(ip|host|server|address|client|from)\b",
    "card": r"(?i)\b(card|visa|mastercard|credit|debit|payment)\b",
    "phone": r"(?i)\b(phone|tel|telephone|call|mobile|fax|contact)\b",
}
OTHER_CONTEXT = r"(?i)\b(version|release|isbn|order|invoice|serial|section|part no)\b"
NEARBY = 40
ROUNDS = 25


def _matches(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Every match with its order, the length of the gap before it and the text around it."""
    gaps = F.split(text, pattern, -1)
    cut = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda value, i: F.struct(
        F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), i.alias("i"), value.alias("value"), F.lit(0).alias("_")))
    gap = F.transform(gaps, lambda x: F.struct(F.length(x).alias("gap"), F.right(x, F.lit(NEARBY)).alias("before"),
                                               F.left(x, F.lit(NEARBY)).alias("after")))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.zip_with(
        F.slice(gap, 1, F.size(cut)), F.zip_with(cut, F.slice(gap, 2, F.size(cut)), lambda m, g: F.struct(m.alias("m"), g["after"].alias("after"))),
        lambda g, m: F.struct(m["m"]["kind"].alias("kind"), m["m"]["strict"].alias("strict"), m["m"]["i"].alias("i"),
                              m["m"]["value"].alias("value"), g["gap"].alias("gap"), g["before"].alias("before"),
                              m["after"].alias("after"))))


def _luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(kind == "ip", value.rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def candidates(docs: DataFrame) -> DataFrame:
    """All spans that a pattern proposes: key (of the row), kind, strict, start, end, value, before, after.

    Positions count code points.  A loose span that overlaps a strict one is left out.
    """
    patterns = [(kind, p, strict) for group, strict in ((STRICT, True), (LOOSE, False)) for kind, p in group.items()]
    found = F.filter(F.array(*(_matches(c("text"), *pattern) for pattern in patterns)), lambda matches: matches.isNotNull())
    # Equal rows have equal keys and give the same spans: one set is enough.
    hits = docs.select("key", F.explode(F.flatten(found)).alias("m")).select("key", "m.*").distinct()
    run = Window.partitionBy("key", "kind", "strict").orderBy("i")
    end = F.sum(c("gap") + F.length("value")).over(run)
    placed = (hits.withColumn("end", end).withColumn("start", c("end") - F.length("value"))
              .where(_valid(c("kind"), c("value")) | (~c("strict") & (c("kind") == "ip"))))
    row = Window.partitionBy("key").orderBy("start", "end")
    last = F.max(F.when(c("strict"), c("end"))).over(row.rowsBetween(Window.unboundedPreceding, -1))
    following = F.min(F.when(c("strict"), c("start"))).over(row.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(last, c("start")) <= c("start")) & (F.coalesce(following, c("end")) >= c("end"))
    return placed.withColumn("free", free).where("strict or free").drop("gap", "i", "free")


def _by_kind(rules: dict[str, str], value: Column) -> Column:
    return reduce(lambda when, kind: when.when(c("kind") == kind, value.rlike(rules[kind])), KINDS, F).otherwise(False)


def with_votes(spans: DataFrame) -> DataFrame:
    """Add ``votes``: 1 for, -1 against, 0 no opinion, from pattern, word lists and context."""
    around = F.concat_ws(" ", "before", "after")
    return spans.withColumn("votes", F.array(
        F.when(c("strict"), 1).otherwise(0), F.when(_by_kind(GAZETTEER, c("value")), 1).otherwise(-1),
        F.when(_by_kind(CONTEXT, around), 1).when(around.rlike(OTHER_CONTEXT), -1).otherwise(0)))


def _belief(state: Column, votes: Column) -> Column:
    """Probability that a span with these votes is real, if labelers are as reliable as ``state`` says."""
    odds = F.aggregate(F.zip_with(votes, state["right"], lambda vote, right: vote * F.ln(right / (1 - right))),
                       F.ln(state["share"] / (1 - state["share"])), lambda a, b: a + b)
    return 1 / (1 + F.exp(-odds))


def reliabilities(spans: DataFrame) -> DataFrame:
    """Per kind, the share of real spans and how often each labeler is right,
    by expectation maximisation over the at most 27 combinations of votes."""
    patterns = (spans.groupBy("kind", "votes").agg(F.count(F.lit(1)).cast("double").alias("n"))
                .groupBy("kind").agg(F.collect_list(F.struct("votes", "n")).alias("seen")))

    def total(items: Column, value) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda a, x: a + value(x))

    def improve(state: Column, _: Column) -> Column:
        judged = F.transform(c("seen"), lambda p: F.struct(p["votes"].alias("votes"), p["n"].alias("n"), _belief(state, p["votes"]).alias("real")))
        # Two spans of prior weight keep shares and reliabilities off 0 and 1.
        return F.struct(
            ((total(judged, lambda p: p["n"] * p["real"]) + 1) / (total(judged, lambda p: p["n"]) + 2)).alias("share"),
            F.transform(F.sequence(F.lit(1), F.lit(3)), lambda k: (
                total(judged, lambda p: p["n"] * F.when(F.element_at(p["votes"], k) == 1, p["real"])
                      .when(F.element_at(p["votes"], k) == -1, 1 - p["real"]).otherwise(0.0)) + 1.6)
                / (total(judged, lambda p: F.when(F.element_at(p["votes"], k) != 0, p["n"]).otherwise(0.0)) + 2)).alias("right"))

    start = F.struct(F.lit(0.5).alias("share"), F.array(*[F.lit(0.8)] * 3).alias("right"))
    return patterns.select("kind", F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, improve).alias("state"))


def _features(value: Column, before: Column, after: Column) -> Column:
    """What the classifier sees of a span: its shape, its length and its neighbours."""
    def ending(text: Column, pattern: str) -> Column:
        return F.when(F.length(text) == 0, "none").when(text.rlike(pattern % "[A-Za-z0-9]"), "word").when(
            text.rlike(pattern % r"\s"), "space").otherwise("sign")

    return F.array(F.concat(F.lit("votes "), F.array_join(c("votes"), " ")),
                   F.concat(F.lit("length "), F.least(F.length(value) / 4, F.lit(12)).cast("int")),
                   F.concat(F.lit("signs "), F.array_join(F.array_sort(F.array_distinct(F.regexp_extract_all(value, F.lit(r"([^A-Za-z0-9])")))), "")),
                   F.concat(F.lit("before "), ending(before, "%s$")), F.concat(F.lit("after "), ending(after, "^%s")))


def classified(spans: DataFrame) -> DataFrame:
    """Add ``real``: the probability from a naive Bayes classifier over span
    features, trained on the labelers' joint estimates of all spans."""
    voted = with_votes(spans).withColumn("features", _features(c("value"), c("before"), c("after")))
    taught = voted.join(reliabilities(voted), "kind").withColumn("belief", _belief(c("state"), c("votes")))
    counts = (taught.select("kind", "belief", F.explode("features").alias("feature")).groupBy("kind", "feature")
              .agg(F.sum("belief").alias("yes"), F.sum(1 - c("belief")).alias("no")))
    share = taught.groupBy("kind").agg(F.sum("belief").alias("all_yes"), F.sum(1 - c("belief")).alias("all_no"))
    # Two spans of prior weight at the feature's overall share: rare features say little.
    usual = 2 * (c("yes") + c("no")) / (c("all_yes") + c("all_no"))
    weight = F.ln((c("yes") + usual) / (c("all_yes") + 2)) - F.ln((c("no") + usual) / (c("all_no") + 2))
    model = (counts.join(share, "kind").groupBy("kind", F.ln((c("all_yes") + 1) / (c("all_no") + 1)).alias("base"))
             .agg(F.map_from_entries(F.collect_list(F.struct("feature", weight))).alias("weights")))
    odds = F.aggregate("features", c("base"), lambda total, feature: total + F.coalesce(c("weights")[feature], F.lit(0.0)))
    return voted.join(model, "kind").withColumn("real", 1 / (1 + F.exp(-odds))).drop("weights", "base", "features", "votes")


def _listed(spans: Column) -> Column:
    """kind:start:end of spans by kind and start, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["place"]), s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text).

    n_email, n_ip, n_card, n_phone and base_sha256 describe the strict spans;
    ``spans`` lists these and the loose ones that the classifier takes for
    real.  A null text is an empty one.  Rows with equal ids are searched apart.
    """
    text = F.coalesce(c("text"), F.lit(""))
    rows = docs.select("doc_id", F.struct("doc_id", F.xxhash64(text)).alias("key"), text.alias("text"))
    spans = saved(candidates(rows), "spans")
    judged = spans.where("strict").select("key", "kind", "start", "end", "strict").union(
        classified(spans).where("not strict and real >= 0.5").select("key", "kind", "start", "end", "strict"))
    place = F.array_position(F.array(*map(F.lit, KINDS)), c("kind")).cast("int").alias("place")
    span = F.struct(place, "start", "end")
    per_row = judged.groupBy("key").agg(
        *(F.count_if(c("strict") & (c("kind") == kind)).alias(f"n_{kind}") for kind in KINDS),
        _listed(F.collect_list(F.when(c("strict"), span))).alias("base"), _listed(F.collect_list(span)).alias("spans"))
    return rows.select("doc_id", "key").join(per_row, "key", "left").select(
        "doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
