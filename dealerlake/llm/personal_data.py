"""Personal data in texts, and terms that give it away.

Patterns find addresses and numbers.  Removing them is not enough when other
words still point to their owner: how often a term occurs together with a
value, against how often it occurs at all, tells how much of the value it
reveals.  Terms above a threshold are treated like the value itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.llm.storage import stored

# Groups are possessive and a match may only start where a run starts, so long runs of signs or digits take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_SPACE = r"[\x20\x09-\x0D]"
_SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def spans(text: Column, pattern: Column, kind: str) -> Column:
    """All matches with their places in code points: the texts between matches tell where each one starts."""
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    found = F.aggregate(
        F.filter(pairs, lambda p: p["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("all")),
        lambda state, p: F.struct(
            (state["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("at"),
            F.concat(state["all"], F.array(F.struct(
                F.lit(kind).alias("kind"), (state["at"] + F.length(p["gap"])).alias("start"), (state["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("end"), p["match"].alias("value"),
            ))).alias("all"),
        ),
    )
    return found["all"]


def base_spans(text: Column) -> Column:
    """Valid e-mail addresses, IP addresses, card numbers and phone numbers, kind by kind in the order of their places.

    A quick look decides whether a text can hold a kind at all.
    """
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    n_digits = lambda s: F.length(digits(s))
    small = lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))
    none = F.array().cast(_SPAN)
    kinds = [
        (text.contains("@"), EMAIL, "email", lambda s: F.lit(True)),
        (text.rlike(r"[0-9]\.[0-9]"), IP, "ip", lambda s: F.forall(F.split(s["value"], r"\."), small)),
        (text.rlike(r"(?:[0-9][\x20-]?){16}"), CARD, "card", lambda s: n_digits(s).between(16, 19) & F.call_function("luhn_check", digits(s))),
        (text.contains("+"), PHONE, "phone", lambda s: n_digits(s).between(8, 15)),
    ]
    return F.concat(*(F.when(maybe, F.filter(spans(text, F.lit(pattern), kind), valid)).otherwise(none) for maybe, pattern, kind, valid in kinds))


def words_of(text: Column) -> Column:
    """The distinct lower-cased words of a text."""
    return F.array_distinct(F.filter(F.split(F.lower(text), _SPACE + "+"), lambda w: w != ""))


def word_places(texts: DataFrame) -> DataFrame:
    """(row, term, start, end, value): every word of each text with its place in code points; ``term`` is the word in lower case."""
    words = texts.select("row", F.posexplode(F.split("text", _SPACE, -1)).alias("n", "value"))
    before = F.sum(F.length("value") + 1).over(Window.partitionBy("row").orderBy("n").rowsBetween(Window.unboundedPreceding, -1))
    placed = words.withColumn("start", F.coalesce(before, F.lit(0)).cast("int")).where("value != ''")
    return placed.select("row", F.lower("value").alias("term"), "start", (F.col("start") + F.length("value")).alias("end"), "value")


def revealing_terms(docs: DataFrame, found: DataFrame, least_texts: int, least_share: float, least_bits: float) -> DataFrame:
    """(row, term): for each document with a value its terms that reveal the value.

    A term reveals a value if both occur together in at least ``least_texts`` different texts, or in all texts of a value
    that has fewer, ``least_share`` of the documents with the term hold the value, and knowing the
    term makes the value ``2 ** least_bits`` times as likely.
    """
    values = found.select("row", F.explode(F.array_distinct(F.transform("base", lambda s: F.lower(s["value"])))).alias("value")).distinct()
    texts = values.groupBy("value").agg(F.count("*").alias("texts"))
    # Values that stand in one text only have the same terms there, so they are judged as one.
    alone = F.when(F.col("texts") == 1, F.concat(F.lit("row "), "row")).otherwise(F.col("value"))
    held = values.join(texts, "value").select("row", alone.alias("value"), F.least("texts", F.lit(least_texts)).alias("needed")).distinct()
    terms = found.select("row", "text").dropDuplicates(["row"]).select("row", F.explode(words_of(F.col("text"))).alias("term"))
    together = held.join(terms, "row").where(F.col("term") != F.col("value"))
    pairs = together.groupBy("value", "term").agg(F.count("*").alias("both"), F.max("needed").alias("needed")).where(F.col("both") >= F.col("needed"))
    everywhere = docs.select(F.explode(words_of(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    copies = docs.groupBy("row").count()
    with_value = held.join(copies, "row").groupBy("value").agg(F.sum("count").alias("with_value"))
    both = together.join(copies, "row").groupBy("value", "term").agg(F.sum("count").alias("both"))
    total = docs.agg(F.count("*").alias("total"))
    share = F.col("both") / F.col("with_term")
    telling = (
        pairs.select("value", "term").join(both, ["value", "term"]).join(everywhere, "term").join(with_value, "value").join(F.broadcast(total))
        .where((share >= least_share) & (F.log2(share * F.col("total") / F.col("with_value")) >= least_bits)).select("value", "term")
    )
    return together.join(telling, ["value", "term"]).select("row", "term").distinct()


def personal_data(docs: DataFrame, least_texts: int = 3, least_share: float = 0.5, least_bits: float = 3.0) -> DataFrame:
    """Spans of each row of ``docs``: doc_id, base, terms; both arrays of (kind, start, end, value).

    ``base`` holds what the patterns find, ``terms`` the words outside of it that reveal one of these values in this document.  Places count code
    points, ends are exclusive.  A null text is empty; exact copies are judged alike and
    count as one text when a term needs several.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("row", F.xxhash64("text"))
    found = stored(rows.select("doc_id", "row", "text", base_spans(F.col("text")).alias("base")).withColumn("text", F.when(F.size("base") > 0, F.col("text"))), "personal-data")
    # Only texts with values are looked at again, so only they are stored.
    holders = found.where("text is not null").select("row", "text", "base")
    terms = stored(revealing_terms(rows, holders, least_texts, least_share, least_bits), "revealing-terms")
    texts = holders.select("row", "text").join(terms.select("row").distinct(), "row", "left_semi").dropDuplicates(["row"])
    span = F.struct(F.lit("term").alias("kind"), "start", "end", "value")
    marked = word_places(texts).join(terms, ["row", "term"]).groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("terms"))
    # A piece of a value, such as the area code of a phone number, goes with the value.
    apart = F.filter("terms", lambda t: ~F.exists("base", lambda s: (s["start"] <= t["start"]) & (t["end"] <= s["end"])))
    return found.join(marked, "row", "left").select("doc_id", "row", "base", F.coalesce(apart, F.array()).cast(_SPAN).alias("terms"))


def redacted(text: Column, found: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; a revealing term goes altogether."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    mark = lambda s: F.when(s["kind"] == "term", F.lit("")).otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
    step = lambda state, s: F.when(s["start"] < state["at"], state).otherwise(
        F.struct(F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), mark(s)).alias("out"), s["end"].alias("at"))
    )
    return F.aggregate(ordered, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
