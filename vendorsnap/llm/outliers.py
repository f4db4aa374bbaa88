"""Quality rules: documents whose text statistics lie far from those of their language and source.

Location and spread of four transformed statistics are estimated for each language and
source by the minimum covariance determinant: of all halves (here three quarters) of a
group, the one whose covariance has the smallest determinant.  Starting from medians and
quartiles, each step measures all documents by Mahalanobis distance and re-estimates from
the nearest three quarters, which never raises the determinant, until nothing changes.
Junk of up to a quarter of a group thus has no say in what is normal.

All of it is DataFrame expressions; a step exchanges a few sums for each group.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorsnap.llm.words import SPACE_PATTERN
from vendorsnap.operators.joins import anti_join_checked
from vendorsnap.session import materialize
from vendorsnap.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Share of a group that estimates come from, and what corrects a normal distribution's covariance for it.
CORE = 0.75
CORE_CORRECTION = 1.4866
#: Squared distance that one in 10,000 rows exceeds with four normal statistics.
MAX_DISTANCE = 23.51
#: Smaller groups share estimates with the other small ones of their language; if those are still few, all are kept.
MIN_DOCS = 50
MAX_STEPS = 12
#: Most groups whose estimates (some 200 bytes each) are sent to every task; with more, rows are exchanged by group.
MAX_SENT_GROUPS = 100_000
#: Each transformed statistic with the spread that is always allowed: letters in a word, and symbols, repeated words
#: and repeated lines for each word.
FEATURES = {
    "log_letters": (F.ln, "word_chars", 1, 0.1),
    "log_symbols": (F.log1p, "n_symbols", 10, 0.25),
    "log_repeats": (F.log1p, "n_repeat_words", 10, 0.4),
    "log_lines": (F.log1p, "n_dup_lines", 100, 0.6),
}
NAMES = list(FEATURES)
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]


def text_statistics(docs: DataFrame, keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """The columns `keep`, and n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.trim(text, F.lit(SPACES))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_PATTERN))
    names = [f"_keep{i}" for i in range(len(keep))]
    kept = docs.select(*keep).columns
    cut = docs.select(
        *(F.col(c).alias(n) if isinstance(c, str) else c.alias(n) for c, n in zip(keep, names, strict=True)), words.alias("words"), lines.alias("lines"),
        without(SPACES).alias("word_chars"), (F.length(text) - without(SYMBOLS)).alias("n_symbols"),
    )
    # Each window of three words as a hash with its place; equal hashes stand side by side once sorted.
    rest = ["word_chars", "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), F.size("words").alias("n_words")]
    window = lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
    hashed = cut.select(*names, *rest, F.transform("words", window).alias("hashes"))
    hashed = hashed.withColumn("hashes", F.slice("hashes", 1, F.greatest(F.col("n_words") - 2, F.lit(0))))
    placed = F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = hashed.select(*names, *rest[:2], "n_dup_lines", "n_words", F.sort_array(placed).alias("windows"))
    beside = lambda w, j, step: F.coalesce(w["h"] == F.get("windows", j + step)["h"], F.lit(False))
    twice = F.transform("windows", lambda w, j: F.when(beside(w, j, -1) | beside(w, j, 1), w["i"]))
    repeated = ordered.select(*names, *rest[:2], "n_dup_lines", "n_words", F.sort_array(F.array_compact(twice)).alias("places"))
    # A window adds the words that the one before it does not cover.
    covered = F.aggregate("places", F.struct(F.lit(0).alias("sum"), F.lit(-3).alias("last")), lambda a, p: F.struct((a["sum"] + F.least(p - a["last"], F.lit(3))).alias("sum"), p.alias("last")), lambda a: a["sum"])
    counts = {"n_words": F.col("n_words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"), "n_dup_lines": F.col("n_dup_lines"), "n_repeat_words": F.coalesce(covered, F.lit(0))}
    return repeated.select(*(F.col(n).alias(k) for n, k in zip(names, kept, strict=True)), *(c.cast("long").alias(n) for n, c in counts.items()))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row with its group's centers and triangular root of the covariance."""
    solved: list[Column] = []
    for i, name in enumerate(NAMES):
        rest = F.col(name) - F.col(f"center{i}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"root{i}{j}") * z
        solved.append(rest / F.col(f"root{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _with_root(groups: DataFrame) -> DataFrame:
    """Replace the columns cov<i><j> by the entries root<i><j> of the covariance's Cholesky factor."""
    for i, j in sorted(PAIRS):
        inner = sum((F.col(f"root{i}{k}") * F.col(f"root{j}{k}") for k in range(j)), F.lit(0.0))
        value = F.col(f"cov{i}{j}") - inner
        groups = groups.withColumn(f"root{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"root{j}{j}"))
    return groups.drop(*(f"cov{i}{j}" for i, j in PAIRS))


def fit_groups(rows: DataFrame, sent: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Centers and covariance roots of each `group_key` of stored rows with the columns NAMES.

    `sent` marks a table of one row per group for the join with its rows.
    """
    allowed = [spread for *_, spread in FEATURES.values()]
    quartiles = rows.groupBy("group_key").agg(F.count("*").alias("n"), *(F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(c) for c in NAMES)).where(F.col("n") >= MIN_DOCS)
    spread = lambda i: F.pow((F.col(NAMES[i])[2] - F.col(NAMES[i])[0]) / 1.349, F.lit(2.0)) + allowed[i] ** 2
    start = quartiles.select("group_key", *(F.col(c)[1].alias(f"center{i}") for i, c in enumerate(NAMES)), *((spread(i) if i == j else F.lit(0.0)).alias(f"cov{i}{j}") for i, j in PAIRS))
    groups, before = materialize(_with_root(start)), math.inf
    for _ in range(MAX_STEPS):
        measured = rows.join(sent(groups), "group_key").select("group_key", *NAMES, _distance().alias("distance"))
        limits = measured.groupBy("group_key").agg(F.percentile_approx("distance", CORE).alias("limit"))
        core = measured.join(sent(limits), "group_key").where(F.col("distance") <= F.col("limit"))
        moments = core.groupBy("group_key").agg(
            *(F.avg(c).alias(f"center{i}") for i, c in enumerate(NAMES)),
            *((F.covar_pop(NAMES[i], NAMES[j]) * CORE_CORRECTION + (allowed[i] ** 2 if i == j else 0.0)).alias(f"cov{i}{j}") for i, j in PAIRS),
        )
        groups = materialize(_with_root(moments))
        size = groups.agg(F.coalesce(F.sum(sum((F.ln(f"root{i}{i}") for i in range(len(NAMES))), F.lit(0.0))), F.lit(0.0))).first()[0]
        if size >= before - 1e-3:
            break
        before = size
    return groups


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Per row: doc_id, its statistics, base_failed (too short or mostly repeated), distance and kept.

    Null and empty texts have no words and fail.  Null is a language and a source like others.  A document of a
    group without estimates has a null distance and is kept unless it failed.
    """
    label = lambda *columns: F.to_json(F.struct(*columns))
    found = text_statistics(docs, [F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source")], text_col)
    words = F.greatest("n_words", F.lit(1))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    shapes = [change(F.greatest(F.col(of), F.lit(1 if change is F.ln else 0)) * times / words).alias(name) for name, (change, of, times, _) in FEATURES.items()]
    rows = materialize(found.withColumn("base_failed", failed).select("*", *shapes))
    sizes = rows.where("not base_failed").groupBy("lang", "source").count()
    own = F.when(F.col("count") >= MIN_DOCS, label("lang", "source")).otherwise(label("lang"))
    sizes = materialize(sizes.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), own.alias("group_key")))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    # Rows of a large group stay where they are: the join would otherwise bring them to one task.
    sent = F.broadcast if sizes.count() <= MAX_SENT_GROUPS else lambda groups: groups
    grouped = rows.join(sent(sizes), same & ~F.col("base_failed"), "left").drop("of_lang", "of_source")
    groups = fit_groups(grouped.where("not base_failed"), sent)
    judged = grouped.join(sent(groups), "group_key", "left").withColumn("distance", _distance())
    near = F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & near).alias("kept"), "distance")


def well_formed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns.

    Rows are judged one by one, also those that repeat an id or have none; a hash of what the verdict depends on stands for each.
    """
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text", "lang", "source"))
    rejected = materialize(judge_documents(keyed, id_col="_row_key").where("not kept").select(F.col("doc_id").alias("_row_key")).distinct())
    return anti_join_checked(keyed, rejected, ["_row_key"]).drop("_row_key")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_documents(read_table(spark, root, "documents"))
