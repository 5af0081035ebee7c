"""Line dedup by winnowing over line hashes, in DataFrame functions only.

A text is the row of hashes of its lines that hold more than white space.  Of
every ``run`` lines in a row the least hash is a fingerprint, so two texts that
share such a run share its fingerprint.  Fingerprints that occur once end there.
The others are joined by value and extended over the lines on both sides of them:
each stretch of ``run`` lines around a fingerprint is looked up, its first place
stays, and the lines of every later one go.  Longer matches are chains of such
stretches.  A line of many words is a passage by itself, so it is a stretch of its
own as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import saved

_BLANK = r"^[\x20\x09-\x0D]*$"
_WORD = r"[^\x20\x09-\x0D]+"


def _stretches(lines: Column, run: int) -> Column:
    """For each stretch of ``run`` lines, and each long line, its first line, size, hash and fingerprint (the hash of its least line)."""

    def stretch(at: Column) -> Column:
        part = F.slice(lines, at + 1, F.lit(run))
        return F.struct(at.alias("at"), F.lit(run).alias("size"), F.xxhash64(F.transform(part, lambda x: x["hash"])).alias("stretch"), F.array_min(part)["hash"].alias("fingerprint"))

    def alone(x: Column, at: Column) -> Column:
        own = F.xxhash64(x["hash"])  # not the hash itself, which the stretches around the line may have as fingerprint
        return F.when(x["long"], F.struct(at.alias("at"), F.lit(1).alias("size"), own.alias("stretch"), own.alias("fingerprint")))

    long = F.filter(F.transform(lines, alone), lambda x: x.isNotNull())
    return F.when(F.size(lines) >= run, F.concat(F.transform(F.sequence(F.lit(0), F.size(lines) - run), stretch), long)).otherwise(long)


def drop_repeated_runs(docs: DataFrame, run: int = 2, order: str = "doc_id", long_words: int = 50) -> DataFrame:
    """``docs`` without lines that lie in a run of ``run`` lines seen before, or have ``long_words`` words and were seen before.

    Before means in a row of smaller ``order`` (null first; of equal ones, that read
    first) or further up in the same text.  Lines match when equal but for white
    space at their ends; lines without other characters neither count nor break a
    run, and stay.  Rows keep all their columns; rows whose every counting line
    went are dropped, so the later of two equal texts goes whole.  Null texts,
    empty texts and texts of fewer than ``run`` lines, none of them long, stay as they are.

    ``docs`` is read twice and must give its rows in the same partitions each time,
    as a table does.
    """
    row, lines = "_row_of_runs", F.split(F.col("text"), "\n")
    numbered = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias(row))
    numbered = numbered.withColumn("text", F.col("doc.text").cast("string"))
    # Only lines with room for that many words have them counted.
    long = lambda x: F.when(F.length(x) >= 2 * long_words - 1, F.regexp_count(x, F.lit(_WORD)) >= long_words).otherwise(F.lit(False))
    hashes = F.filter(
        F.transform(lines, lambda x, i: F.struct(F.xxhash64(F.btrim(x, F.lit("\t\x0b\x0c\r "))).alias("hash"), i.alias("line"), x.rlike(_BLANK).alias("blank"), long(x).alias("long"))),
        lambda x: ~x["blank"],
    )
    rows = numbered.select(row, F.col(f"doc.{order}").alias("order"), hashes.alias("lines"))
    found = rows.select(row, "order", "lines", F.explode(_stretches(F.col("lines"), run)).alias("x")).select(
        row, "order", F.col("x.at").alias("at"), F.col("x.stretch").alias("stretch"), F.col("x.fingerprint").alias("fingerprint"),
        F.transform(F.slice("lines", F.col("x.at") + 1, F.col("x.size")), lambda x: x["line"]).alias("covers"),
    )
    again = found.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    found = saved(found.join(again, "fingerprint").drop("fingerprint"))
    place = F.struct("order", row, "at")
    first = found.groupBy("stretch").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    gone = found.join(first, "stretch").where(place != F.col("first")).select(row, F.explode("covers").alias("line")).distinct()
    # Neighbouring lines become one span, so that a long repeat stays short.
    gone = gone.withColumn("span", F.col("line") - F.row_number().over(Window.partitionBy(row).orderBy("line")))
    gone = gone.groupBy(row, "span").agg(F.min("line").alias("from"), F.max("line").alias("to")).groupBy(row).agg(F.collect_list(F.struct("from", "to")).alias("gone"))
    left = F.filter(lines, lambda x, i: ~F.exists("gone", lambda span: i.between(span["from"], span["to"])))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    kept = numbered.join(gone, row, "left").withColumn("text", text).where(F.col("gone").isNull() | ~F.col("text").rlike(_BLANK))
    return kept.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
