"""Quality rules within texts and on lines that many documents of a host share.

DataFrame operations only. Words are runs of characters other than blank, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesense.session import stored

BLANKS = " \t\n\x0b\x0c\r"

_WINDOWS = "transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))"
#: If a window of three words repeats, each becomes one number: its hash above, its place in the
#: text below, with as many bits for the place as the text needs. Sorted, equal ones are neighbours.
_SORTED = """if(size(array_distinct(hashes)) = size(hashes), cast(array() as array<bigint>),
    sort_array(transform(hashes, (x, i) -> shiftleft(shiftright(x, bits), bits) | i)))"""
_REPEATED = """sort_array(transform(
    filter(windows, (x, i) -> shiftright(x, bits) = shiftright(get(windows, i - 1), bits)
                           or shiftright(x, bits) = shiftright(get(windows, i + 1), bits)),
    x -> x & (shiftleft(1L, bits) - 1)))"""
#: Three words for each repeated window, less where it overlaps the one before.
_COVERED = """aggregate(places, struct(0L as n, -3L as last),
    (a, p) -> struct(a.n + least(3L, p - a.last) as n, p as last), a -> a.n)"""
#: A line without case, digits and spacing as one number: 44 bits of its hash, then its words.
_HASH = r"shiftright(xxhash64(trim(regexp_replace(lower(line), '[\\x00-\\x20\\d]+', ' '))), 20)"
_PACKED = rf"shiftleft({_HASH}, 20) | least(regexp_count(line, '[^\\x20\\x09-\\x0D]+'), {(1 << 20) - 1})"


def text_statistics(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """Counts within each text, and its lines as ``lines`` (see ``_PACKED``)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.btrim(text, F.lit(BLANKS))
    no_words = F.array().cast("array<string>")
    words = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(host_col).cast("string").alias("host"), text.alias("text"),
        F.when(bare == "", no_words).otherwise(F.split(bare, r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("rows"))
    hashed = words.select(
        "doc_id", "host", F.xxhash64("doc_id", "text").alias("row_id"), F.xxhash64("text").alias("text_id"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("rows") - F.size(F.array_distinct("rows"))).cast("long").alias("n_dup_lines"),
        F.expr(_WINDOWS).alias("hashes"),
        F.expr("cast(ceil(log2(size(words) + 2)) as int)").alias("bits"),
        F.expr(f"transform(rows, line -> {_PACKED})").alias("lines"))
    kept = ["doc_id", "host", "row_id", "text_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "lines"]
    return (hashed.select(*kept, "bits", F.expr(_SORTED).alias("windows"))
            .select(*kept, F.expr(_REPEATED).alias("places"))
            .select(*kept, F.expr(_COVERED).alias("n_repeat_words")))


def common_lines(lines: DataFrame, min_docs: int, min_share: float) -> DataFrame:
    """Lines of a host that more of its documents hold than the limit: ``host, hash``.

    The limit is ``min_docs`` or ``min_share`` of the host's documents, whichever is greater.
    Documents with equal texts count once, both for a line and for the host, so a text isn't
    taken for boilerplate because it was copied often. All different texts count.
    """
    seen = lines.select("host", "hash", "text_id").distinct().groupBy("host", "hash").agg(F.count("*").alias("docs"))
    sizes = lines.select("host", "text_id").distinct().groupBy("host").agg(F.count("*").alias("size"))
    return seen.where(F.col("docs") > min_docs).join(sizes, "host").where(F.col("docs") > F.col("size") * min_share) \
        .select("host", "hash")


def line_quality(docs: DataFrame, host_col: str = "source", min_docs: int = 50, min_share: float = 0.005,
                 most_common: float = 0.5, min_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Judges every whole text by its own repetition and by lines common on its host.

    A text fails by itself with fewer than ``min_words`` words or more than ``most_repeated``
    of them in repeated windows of three. Otherwise the lines above the host's limit (see
    ``common_lines``) are taken out, and the text is rejected if they held more than
    ``most_common`` of its words, each line as often as it occurs. Returns one row for each input row: ``doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, n_common_words,
    common`` (hashes of the lines taken out).

    Null and empty texts have no words and fail. Texts without a host are compared with one
    another. Rows that repeat an id and text share one verdict. Other columns are ignored.
    """
    texts = stored(text_statistics(docs, host_col), "texts")
    lines = texts.select("row_id", "text_id", F.coalesce("host", F.lit("")).alias("host"), F.posexplode("lines").alias("place", "l")) \
        .select("row_id", "text_id", "host", "place", F.shiftright("l", 20).alias("hash"), (F.col("l") % (1 << 20)).alias("words")) \
        .withColumn("words", F.expr(f"words + if(words < 0, {1 << 20}, 0)"))
    removed = lines.join(common_lines(lines, min_docs, min_share), ["host", "hash"]) \
        .select("row_id", "place", "hash", "words").distinct() \
        .groupBy("row_id").agg(F.sum("words").alias("n_common_words"), F.collect_set("hash").alias("common"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * most_repeated)
    return (texts.drop("lines", "host", "text_id").join(removed, "row_id", "left").drop("row_id")
            .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_common_words") <= F.col("n_words") * most_common))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "n_common_words", "common"))


def without_common_lines(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The kept documents with their common lines taken out of the text."""
    verdict = judged.where("kept").groupBy("doc_id").agg(F.first("common", ignorenulls=True).alias("common"))
    clean = F.expr(f"""array_join(filter(split(text, '\\n'), line ->
        common is null or not array_contains(common, {_HASH})), '\\n')""")
    return docs.join(verdict, "doc_id").withColumn("text", clean).drop("common").select(*docs.columns)
