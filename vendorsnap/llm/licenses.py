"""Finding licence notices in documents by MinHash bands over overlapping windows.

Notices and texts are compared by shingles of five words.  For a notice of up to s
shingles (s a power of two) a text is cut into windows of 2s shingles that overlap by
half, so each notice lies whole in some window and makes up at least a quarter of it.
A band is one MinHash value.  With 48 bands, a window that holds a whole notice shares
one with it with a probability of over 1 - 0.75**48 = 0.999999, and one that holds four fifths of it
with over 0.9999.  What a band retrieves is then checked by the exact share of the notice's
shingles, and by the words that tell its licence from others.

Related licences share whole passages.  So each shingle of a text counts only for the notice
that has most shingles there, and a notice must still be found by what counts for it.

A window can only share a band through the very shingle that gave the notice its value.
So windows without any such shingle, which are nearly all, are passed over before their
MinHash values are computed; this loses nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorsnap.llm.license_notices import NOTICES
from vendorsnap.session import materialize
from vendorsnap.sources.tables import read_table

SHINGLE = 5
BANDS = 48
MIN_CONTAINED = 0.8

#: Words of a notice without which a text does not state its licence.
TELLING = re.compile(r"\[\[(.*?)\]\]")


def _shingles(rows: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """The columns `keep` and `shingles`, hashes of every five consecutive words in lower case."""
    words = rows.select(*keep, F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+").alias("words"))
    # Text before the first word and after the last one leaves an empty word.
    ends = F.filter("words", lambda word: word != "")
    words = words.select(*keep, F.when((F.get("words", F.lit(0)) == "") | (F.element_at("words", -1) == ""), ends).otherwise(F.col("words")).alias("words"))
    hashed = F.transform("words", lambda word, i: F.xxhash64(word, *(F.get("words", i + k) for k in range(1, SHINGLE))))
    whole = F.greatest(F.size("words") - (SHINGLE - 1), F.lit(0))
    return words.select(*keep, whole.alias("n"), hashed.alias("all")).select(*keep, F.slice("all", 1, F.col("n")).alias("shingles"))


def _bands(shingles: str) -> Column:
    """(band, value, shingle): for each band the smallest rehashed value and the shingle that gives it."""
    ranked = lambda band: F.array_min(F.transform(shingles, lambda s: F.struct(F.xxhash64(s, band).alias("value"), s.alias("shingle"))))
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.struct(band.alias("band"), ranked(band).alias("least")))


def _telling(text: str) -> list[tuple[int, int]]:
    """For each marked part of a notice, the first of the shingles that hold it whole, and their number."""
    count = lambda part: len(re.findall("[a-z0-9]+", part.lower()))
    spans = [(count(text[:m.start()]), count(m[1])) for m in TELLING.finditer(text)]
    last = count(text) - SHINGLE
    return [(first := max(0, at + size - SHINGLE), min(at, last) - first + 1) for at, size in spans]


def _best_fits(met: DataFrame) -> DataFrame:
    """Of matches with their `hits` (place, shingle and its number in the notice), those that keep MIN_CONTAINED where no other licence fits better."""
    text = ["doc_id", "text_key"]
    match = [*text, "notice", "license_id", "n_own", "contained", "first_word"]
    # Copies of a text under one id give equal rows.
    hits = met.distinct().select(*match, F.inline("hits")).repartition(*text)
    # A window may hold passages of a notice twice, so hits count together only if the notice would start at about the same place.
    start = F.floor(100 * (F.col("at") - F.col("nth")) / F.col("n_own"))
    together = Window.partitionBy(*match).orderBy("start").rangeBetween(-25, 25)
    fits = hits.withColumn("start", start).withColumn("near", F.count("*").over(together))
    fit = F.struct("near", (F.col("near") / F.col("n_own")).alias("share"), "license_id")
    own = fits.withColumn("best", F.max(fit).over(Window.partitionBy(*text, "at"))).where(F.col("best.license_id") == F.col("license_id"))
    left = own.groupBy(*match).agg(F.size(F.collect_set("shingle")).alias("left"))
    return left.where(F.col("left") >= MIN_CONTAINED * F.col("n_own"))


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence found: doc_id, license_id, contained (the best share of a notice's shingles) and first_word.

    `first_word` counts words from 0 at the start of the first window that matched.  A notice needs at least five
    words.  Null and empty texts hold none; rows that repeat an id count as one document, and so do null ids.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(
        [(i, license_id, text, _telling(text)) for i, (license_id, text) in enumerate(notices)],
        "notice int, license_id string, text string, telling array<struct<first: int, n: int>>",
    )
    known = _shingles(known, F.col("text"), ["notice", "license_id", "telling"]).withColumn("own", F.array_distinct("shingles")).where(F.size("own") > 0)
    half = F.pow(F.lit(2), F.ceil(F.log2(F.size("own").cast("double")))).cast("int")
    telling = F.transform("telling", lambda part: F.slice("shingles", part["first"] + 1, part["n"]))
    known = materialize(known.select("notice", "license_id", "own", half.alias("half"), telling.alias("telling"), _bands("own").alias("bands")))
    # At most BANDS rows for each notice in the given list.
    seeds = known.select("half", F.inline("bands")).select("half", "least.shingle").distinct().collect()
    halves = sorted({r["half"] for r in seeds})

    texts = _shingles(docs, F.col(text_col), [F.col(id_col).alias("doc_id")])
    any_seed, of_half = sorted({r["shingle"] for r in seeds}), lambda half: [r["shingle"] for r in seeds if r["half"] == half]
    # No filter here: Spark would move it to where the words are cut and cut them anew for each one.
    places = F.filter(F.transform("shingles", lambda s, i: F.when(s.isin(any_seed), i)), lambda i: i.isNotNull())
    marked = texts.select("doc_id", "shingles", places.alias("places"))
    hits = lambda half: F.filter("places", lambda i: F.get("shingles", i).isin(of_half(half)))
    starts = lambda half: F.flatten(F.transform(hits(half), lambda i: F.array(F.floor(i / half) * half, F.greatest(F.floor(i / half) - 1, F.lit(0)) * half)))

    def windows_of(half: int) -> Column:
        window = lambda at: F.struct(F.lit(half).alias("half"), at.cast("int").alias("first_word"), F.slice("shingles", at.cast("int") + 1, F.lit(2 * half)).alias("window"))
        return F.transform(F.array_distinct(starts(half)), window)

    cut = [windows_of(half) for half in halves]
    # Rows that repeat an id may hold different texts, whose places are not the same.
    text_key = F.when(F.size("places") > 0, F.xxhash64("shingles")).alias("text_key")
    windows = marked.select("doc_id", text_key, F.inline(F.concat(*cut)) if cut else F.inline(F.array().cast("array<struct<half: int, first_word: int, window: array<bigint>>>")))
    values = lambda bands: F.transform(bands, lambda b: b["least"]["value"])
    banded = windows.withColumn("values", values(_bands("window")))
    # The notices are a given list, so every task can have them all; a value holds its band's number.
    notice = F.broadcast(known.select("notice", "license_id", "own", "telling", F.col("half").alias("of_half"), values("bands").alias("of_values")))
    met = banded.join(notice, (F.col("half") == F.col("of_half")) & F.arrays_overlap("values", "of_values"))
    met = met.withColumn("n_own", F.size("own")).withColumn("contained", F.size(F.array_intersect("own", "window")) / F.size("own"))
    met = met.where((F.col("contained") >= MIN_CONTAINED) & F.forall("telling", lambda part: F.arrays_overlap(part, F.col("window"))))
    numbered = F.transform("window", lambda s, i: F.struct((F.col("first_word") + i).alias("at"), s.alias("shingle"), F.array_position("own", s).alias("nth")))
    best = _best_fits(met.select("doc_id", "text_key", "notice", "license_id", "n_own", "contained", "first_word", F.filter(numbered, lambda hit: hit["nth"] > 0).alias("hits")))
    return best.groupBy("doc_id", "license_id").agg(F.max("contained").alias("contained"), F.min("first_word").alias("first_word"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that documents state."""
    return find_notices(read_table(spark, root, "documents"))
