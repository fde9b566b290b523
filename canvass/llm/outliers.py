"""Quality rules: documents whose statistics are unlike those around them.

Every document gets a vector of shares: word length, symbols, other marks,
capitals, repeated words. For each language and source, the minimum
covariance determinant method finds centre and spread of the three quarters
of documents that lie closest together: from medians, it takes the nearest
documents, computes their mean and covariance, and repeats until these settle.
A document is rejected if its Mahalanobis distance from there is too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.common import SPACE, let, saved, total, words_of
from canvass.sources.crm import read_table

WINDOW = 8
MIN_WORDS = 20
#: Least spread of each measure; smaller differences are no fault in a text.
SPREAD = {"word_length": 0.12, "symbols": 0.01, "marks": 0.03, "capitals": 0.05, "repeats": 0.08}
MEASURES = list(SPREAD)
CORE = 0.75  # share of a group that centre and spread are taken from
LIMIT = 30.0  # squared distance; 5 measures of clean text exceed it once in 70,000 times
SETTLED = 0.02  # change of a group's log volume from one step to the next that ends the steps
MOST_STEPS = 10  # as the three quarters are found approximately, the volume can keep moving a little
MOST_CELLS = 100_000  # rows of some 200 bytes that are sent to every executor
LEAST_ROWS = 50  # smaller groups are judged together with the others of their language


def _shifted(values: Column, by: int, pair) -> Column:
    """``pair(v[i], v[i + by])`` for every i that has both."""
    rows = F.greatest(F.size(values) - by, F.lit(0))
    return F.zip_with(F.slice(values, 1, rows), F.slice(values, by + 1, rows), pair)


def _windows(words: Column) -> Column:
    """One hash for each run of eight words."""
    joined = lambda values, by: _shifted(values, by, lambda a, b: F.xxhash64(a, b))
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    pairs = let(hashes, lambda h: joined(h, 1))
    fours = let(pairs, lambda h: joined(h, 2))
    return let(fours, lambda h: joined(h, 4))


def _covered(windows: Column) -> Column:
    """Words that lie in a window found more than once."""
    order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(found: Column) -> Column:
        pairs = _shifted(found, 1, lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
        return F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    def step(sofar: Column, start: Column) -> Column:
        return F.struct((sofar.n + F.least(start - sofar.last, F.lit(WINDOW))).alias("n"), start.alias("last"))

    none = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return let(order, lambda found: F.aggregate(starts(found), none, step, lambda s: s.n))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and the counts that the rules use."""
    own = F.coalesce(F.col("row").getField(text), F.lit(""))
    size = lambda pattern: F.length(F.regexp_replace(own, pattern, "")).cast("long")
    lines = F.filter(F.split(own, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counted = (docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
               .withColumns({"words": words_of(own), "lines": lines})
               .withColumn("windows", _windows(F.col("words"))))
    repeats = F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0).otherwise(
        _covered(F.col("windows")))
    return counted.select(
        "row", F.size("words").cast("long").alias("n_words"), size(f"[{SPACE}]+").alias("word_chars"),
        (F.length(own) - size("[#*$%&|<>]+")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"),
        size("[\\p{L}\\p{N}\\s]+").alias("n_marks"), size("[^\\p{Lu}]+").alias("n_capitals"))


def _measures() -> dict[str, Column]:
    """Shares, drawn towards ordinary values in short texts, where they vary by chance."""
    n, chars = F.col("n_words"), F.col("word_chars") + 300
    return {
        "word_length": F.log((F.col("word_chars") + 300) / (n + 60)),
        "symbols": F.col("n_symbols") / chars,
        "marks": (F.col("n_marks") - F.col("n_symbols") + 9) / chars,
        "capitals": (F.col("n_capitals") + 9) / chars,
        "repeats": F.col("n_repeat_words") / (n + 60),
    }


def _distance(centre: str, spread: str) -> Column:
    """Squared Mahalanobis distance from the array columns ``centre`` and
    ``spread``, the rows of the covariance's Cholesky factor in one array."""
    solved: list[Column] = []
    for i, name in enumerate(MEASURES):
        rest = F.col(name) - F.col(centre)[i]
        for j, known in enumerate(solved):
            rest = rest - F.col(spread)[i * (i + 1) // 2 + j] * known
        solved.append(rest / F.col(spread)[i * (i + 1) // 2 + i])
    return total([s * s for s in solved])


def _factor(groups: DataFrame) -> DataFrame:
    """``cell, centre, spread`` from the covariance columns ``c_i_j``."""
    names: list[str] = []
    for i, measure in enumerate(MEASURES):
        for j in range(i + 1):
            value = F.col(f"c_{i}_{j}") + (F.lit(SPREAD[measure] ** 2) if i == j else 0)
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(value) if i == j else value / F.col(f"l_{j}_{j}")
            groups = groups.withColumn(f"l_{i}_{j}", value)
            names.append(f"l_{i}_{j}")
    return groups.select("cell", "centre", F.array(*names).alias("spread"))


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and covariance of ``rows`` by cell."""
    pairs = [(i, j) for i in range(len(MEASURES)) for j in range(i + 1)]
    return _factor(rows.groupBy("cell").agg(
        F.array(*[F.avg(m) for m in MEASURES]).alias("centre"),
        *[F.covar_pop(MEASURES[i], MEASURES[j]).alias(f"c_{i}_{j}") for i, j in pairs]))


def _with_cells(rows: DataFrame, cells: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` joined with the saved ``cells``, which are broadcast if they are
    few, so that a cell with very many rows isn't one task."""
    return rows.join(F.broadcast(cells) if cells.count() <= MOST_CELLS else cells, "cell", how)


def _most_change(before: DataFrame, after: DataFrame) -> float:
    """The largest change of a cell's log volume."""
    volume = total([F.log(F.col("spread")[i * (i + 3) // 2]) for i in range(len(MEASURES))])
    both = before.select("cell", volume.alias("old")).join(after.select("cell", volume.alias("new")), "cell")
    return both.agg(F.max(F.abs(F.col("new") - F.col("old")))).first()[0] or 0.0


def fit(measured: DataFrame) -> DataFrame:
    """``cell, centre, spread`` of the core of every cell of ``measured``."""
    medians = measured.groupBy("cell").agg(
        F.array(*[F.percentile_approx(m, 0.5, 1000) for m in MEASURES]).alias("centre"))
    zeros = {f"c_{i}_{j}": F.lit(0.0) for i in range(len(MEASURES)) for j in range(i + 1)}
    found = saved(_factor(medians.withColumns(zeros)))
    for _ in range(MOST_STEPS):
        near = _with_cells(measured, found).withColumn("distance", _distance("centre", "spread"))
        edge = saved(near.groupBy("cell").agg(F.percentile_approx("distance", CORE, 1000).alias("edge")))
        before, found = found, saved(_estimate(_with_cells(near, edge).where("distance <= edge")))
        if _most_change(before, found) <= SETTLED:
            break
    return found


def judge(docs: DataFrame, keep: list[str] | None = None, text: str = "text", lang: str = "lang",
          source: str = "source") -> DataFrame:
    """``row, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept`` for every row of ``docs``.

    ``row`` holds the columns named in ``keep`` (all, if not given). A text of
    under 20 words, as with NULL, or with over 30% repeated words fails
    without regard to others. A NULL language or source is one of its own.
    """
    keep = keep or docs.columns
    stats = with_statistics(docs.select(F.struct(*[docs[c] for c in keep]).alias("kept_columns"),
                                        docs[text].alias("text"), docs[lang].alias("lang"),
                                        docs[source].alias("source")))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = saved(stats.select(
        F.col("row.kept_columns").alias("row"), F.col("row.lang").alias("lang"),
        F.col("row.source").alias("source"), *[c for c in stats.columns if c != "row"])
        .withColumns({"base_failed": base, **_measures()}))
    cells = stats.where(~F.col("base_failed")).groupBy("lang", "source").agg(F.count("*").alias("rows"))
    own = F.to_json(F.struct("lang", F.when(F.col("rows") >= LEAST_ROWS, F.col("source")).alias("source"),
                             (F.col("rows") < LEAST_ROWS).alias("joint")))
    cells = cells.select(F.col("lang").alias("l"), F.col("source").alias("s"), own.alias("cell"))
    placed = stats.join(cells, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    found = fit(placed.where(~F.col("base_failed")).select("cell", *MEASURES))
    kept = ~F.col("base_failed") & (F.coalesce(_distance("centre", "spread"), F.lit(0.0)) <= LIMIT)
    return _with_cells(placed, found, "left").select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        kept.alias("kept"))


def run_quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge(read_table(spark, data_dir, "documents"), keep=["doc_id"]).select("row.doc_id", "*").drop("row")
