"""Personal data: fixed forms, and identifiers learned from the contexts of known ones.

DataFrame operations only. Positions are code points from 0, with the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablesense.session import stored

KINDS = ("email", "ip", "card", "phone")
#: Each form begins where a run of its characters does, or where the match before ended, and
#: never gives back what it took, so a very long run is read once.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Any word with a digit may be an identifier.
OTHER = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
_GAP = r"[\x20\x09-\x0D]+"
#: Punctuation around a word isn't part of an identifier.
_LEAD, _TRAIL = r"^[^\p{L}\p{N}]++", r"(?<![^\p{L}\p{N}])[^\p{L}\p{N}]++$"


def _valid(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    luhn = F.expr("""aggregate(sequence(1, length(digits)), 0, (sum, i) -> sum +
        case when i % 2 = 1 then cast(substring(digits, -i, 1) as int)
             else cast(substring(digits, -i, 1) as int) * 2 - if(substring(digits, -i, 1) > '4', 9, 0) end) % 10 = 0""")
    parts = F.forall(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return F.when(kind == "email", True).when(kind == "ip", parts).when(kind == "card", luhn) \
        .when(kind == "phone", F.length(digits).between(9, 15))\
        .otherwise(F.length(F.regexp_replace(F.regexp_replace(found, _LEAD, ""), _TRAIL, "")).between(6, 64))


def mentions(docs: DataFrame) -> DataFrame:
    """Every match of a form, and every other word with a digit (kind ``other``).

    Returns ``row_id, kind, start, end, found`` and ``before`` and ``after``, the two words on
    either side in lower case; two words of more than 64 characters are no context. ``docs`` has ``row_id, text``. The text between matches gives
    the positions: they are running sums of its lengths, one small row for each match.
    """
    text = F.col("text")
    digit = text.rlike("[0-9]")
    asked = {"email": F.contains(text, F.lit("@")), "ip": digit, "card": digit, "phone": digit & F.contains(text, F.lit("+")), "other": digit}
    forms = FORMS | {"other": OTHER}
    scans = F.array(*(F.when(asked[k], F.struct(
        F.lit(k).alias("kind"), F.split(text, form, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("found"))) for k, form in forms.items()))
    each = docs.select("row_id", F.explode(scans).alias("s")).where("size(s.found) > 0").select("row_id", "s.*")
    rows = each.select("row_id", "kind", F.posexplode(F.arrays_zip(
        F.col("found").alias("found"), F.col("between").alias("left"),
        F.expr("slice(between, 2, size(between))").alias("right"))).alias("i", "m")).where("m.found is not null")
    near = lambda side, end: F.lower(F.regexp_extract(side, end, 1))
    rows = rows.select(
        "row_id", "kind", "i", "m.found", F.length("m.left").cast("long").alias("gap"), F.length("m.found").cast("long").alias("size"),
        near(F.right("m.left", F.lit(64)), r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+[\x20\x09-\x0D]*)$").alias("before"),
        near(F.left("m.right", F.lit(64)), r"^([\x20\x09-\x0D]*[^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)").alias("after"))
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row_id", "kind").orderBy("i"))
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")) \
        .withColumn("digits", F.regexp_replace("found", "[^0-9]", "")).where(_valid(F.col("kind"), F.col("found"))) \
        .select("row_id", "kind", "start", "end", "found", "before", "after")


def learned(found: DataFrame, turns: int = 3, min_seeds: int = 5, min_score: float = 0.8) -> DataFrame:
    """Further identifiers, in contexts that known ones of a kind nearly always fill.

    Patterns are the two words before or after an identifier. Known identifiers have a score
    of 1, other words with a digit start with 0. In each turn a pattern's score for a kind is
    the mean score of its distinct instances, if at least ``min_seeds`` identifiers fill it;
    an instance gets the greatest score of its patterns. Instances that reach ``min_score``
    count as identifiers in the next turn, so all their contexts become patterns too. In the
    end every occurrence of such an instance is returned as a mention of its kind, whatever
    its context. Words within known identifiers don't count.
    """
    known = found.where("kind <> 'other'")
    inside = known.select("row_id", F.col("start").alias("s"), F.col("end").alias("e"))
    bare = F.regexp_replace("found", _LEAD, "")
    other = found.where("kind = 'other'").join(
        inside, (found.row_id == inside.row_id) & (F.col("start") < F.col("e")) & (F.col("s") < F.col("end")), "left_anti") \
        .withColumn("start", F.col("end") - F.length(bare)).withColumn("found", F.regexp_replace(bare, _TRAIL, "")) \
        .withColumn("end", F.col("start") + F.length("found"))
    sides = F.explode(F.array(F.concat(F.lit("<"), "before"), F.concat(F.lit(">"), "after")))
    link = lambda rows: rows.select(sides.alias("pattern"), F.xxhash64("found").alias("instance"), "kind") \
        .where("length(pattern) > 1").distinct()
    seeds = stored(link(known).groupBy("pattern", "kind").agg(F.count("*").alias("seeds")), "seeds")
    open_ = stored(link(other).drop("kind"), "patterns")
    filled = open_.groupBy("pattern").agg(F.count("*").alias("others"))
    support = seeds.select("pattern", "kind", "seeds", F.lit(0.0).alias("score"), F.lit(0).alias("sure"))
    for _ in range(turns):
        scores = support.groupBy("pattern", "kind").agg(*(F.sum(c).alias(c) for c in ("seeds", "score", "sure"))) \
            .where(F.col("seeds") + F.col("sure") >= min_seeds).join(filled, "pattern") \
            .select("pattern", "kind", ((F.col("seeds") + F.col("score")) / (F.col("seeds") + F.col("others"))).alias("score"))
        best = stored(open_.join(scores, "pattern").groupBy("instance", "kind").agg(F.max("score").alias("score")), "scores")
        support = seeds.select("pattern", "kind", "seeds", F.lit(0.0).alias("score"), F.lit(0).alias("sure")).unionByName(
            open_.join(best, "instance").select("pattern", "kind", F.lit(0).alias("seeds"), "score",
                                                (F.col("score") >= min_score).cast("int").alias("sure")))
    sure = best.where(F.col("score") >= min_score).groupBy("instance").agg(F.max(F.struct("score", "kind")).alias("best"))
    return other.withColumn("instance", F.xxhash64("found")).drop("kind").join(sure, "instance") \
        .select("row_id", "best.kind", "start", "end")


def personal_data(docs: DataFrame) -> DataFrame:
    """All personal data of every whole text: ``row_id, doc_id, spans`` with one row per input row.

    ``spans`` is an array of (kind, start, end, known), ordered by kind as in ``KINDS`` and by
    start; ``known`` is true for the fixed forms and false for what their contexts taught.
    Null and empty texts have none. Rows that repeat an id and text have the same spans. Other
    columns are ignored.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(mentions(rows.dropDuplicates(["row_id"]).select("row_id", "text")), "mentions")
    spans = found.where("kind <> 'other'").select("row_id", "kind", "start", "end", F.lit(True).alias("known")) \
        .unionByName(learned(found).withColumn("known", F.lit(False)))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    gathered = spans.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct(order.alias("no"), "start", "end", "kind", "known"))).alias("s"))
    return rows.select("row_id", "doc_id").join(gathered, "row_id", "left").select(
        "row_id", "doc_id", F.expr("coalesce(transform(s, x -> struct(x.kind, x.start, x.end, x.known)), array())").alias("spans"))


def redacted(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents with each span of their text replaced by its kind in angle brackets."""
    rows = found.where("size(spans) > 0").groupBy("row_id").agg(F.first("spans").alias("spans"))
    ends = "array_sort(transform(spans, x -> struct(x.start, x.end, x.kind)))"
    text = F.expr(f"""aggregate({ends}, struct('' as done, 0L as at),
        (a, x) -> struct(case when x.start < a.at then a.done
                              else concat(a.done, substring(text, int(a.at + 1), int(x.start - a.at)), '<', x.kind, '>') end as done,
                         greatest(a.at, x.end) as at),
        a -> concat(a.done, substring(text, int(a.at + 1))))""")
    return docs.withColumn("row_id", F.xxhash64("doc_id", "text")).join(rows, "row_id", "left") \
        .withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(text)).select(*docs.columns)
