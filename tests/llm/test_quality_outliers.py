"""Verdicts of the quality rules against the same estimate in numpy."""

import numpy as np
from pyspark.sql import functions as F

from canvass.llm import outliers


def test_verdicts_equal_a_plain_estimate(spark):
    pick = np.random.default_rng(4)
    rows = []
    for i in range(900):  # made-up texts; some are full of capitals and marks
        odd = i % 31 == 0
        words = ["".join(pick.choice(list("abcdefgh"), pick.integers(2, 9))) for _ in range(pick.integers(40, 200))]
        words = [w.upper() + "!?;" if odd else w.capitalize() if k % 9 == 0 else w for k, w in enumerate(words)]
        rows.append((i, " ".join(words), "en" if i % 3 else None, "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.row.doc_id: r.kept for r in outliers.judge(docs).collect()}
    measured = outliers.with_statistics(docs).select("row.doc_id", "row.lang", *[
        m.alias(name) for name, m in outliers._measures().items()]).toPandas()
    floor = np.diag([s ** 2 for s in outliers.SPREAD.values()])
    for _, cell in measured.groupby(measured.lang.isna()):
        x = cell[outliers.MEASURES].to_numpy()
        centre, spread = np.median(x, axis=0), floor
        for _ in range(30):
            distance = np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(spread), x - centre)
            core = x[distance <= np.quantile(distance, outliers.CORE)]
            centre, spread = core.mean(axis=0), np.cov(core.T, bias=True) + floor
        distance = np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(spread), x - centre)
        clear = np.abs(distance / outliers.LIMIT - 1) > 0.05  # quantiles are approximate in Spark
        assert clear.mean() > 0.95 and 0 < (distance > outliers.LIMIT).sum() < len(x) / 10
        assert [got[i] for i in cell.doc_id[clear]] == (distance[clear] <= outliers.LIMIT).tolist()


def test_many_cells_are_joined_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(outliers, "MOST_CELLS", 0)
    texts = spark.range(120).select(
        F.col("id").alias("doc_id"), F.expr("repeat(concat('word', id, ' and '), 12) || sha2(cast(id as string), 256)")
        .alias("text"), F.lit("en").alias("lang"), F.lit("a").alias("source"))
    assert outliers.judge(texts).count() == 120
