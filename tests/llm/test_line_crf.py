from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tidyledger.llm import line_crf
from tidyledger.llm.queries import document_quality


def test_marginals_match_the_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    model = line_crf.LineCrf(rng.normal(size=3 * line_crf.N_FEATURES + 1), 0.7)
    features = rng.normal(size=(5, line_crf.N_FEATURES))
    odds = line_crf.with_neighbours(features) @ model.weights
    total, good = 0.0, np.zeros(5)
    for labels in product((0, 1), repeat=5):
        y = np.array(labels)
        weight = np.exp(odds @ y + model.stay * (y[1:] == y[:-1]).sum())
        total, good = total + weight, good + weight * y
    assert np.allclose(model.marginals(features), good / total)


def test_held_out_documents_are_told_apart(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, f"{data_root}/sf0.1").join(labels, "doc_id").where("held_out").groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()
    assert len(rows) == 2 and all(r.right > 0.97 for r in rows)


def test_odd_texts_have_scores(spark):
    model = line_crf.fit([(line_crf.with_neighbours(line_crf.line_features(t)[0]), y) for t, y in (("a b\nc", 1), ("!!!", 0))])
    rows = [(1, None), (None, ""), (2, "\n\n"), (2, "\n\n"), (3, "x" * 100_000), (4, "漢字😀")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, quality string")
    scores = [r.quality_score for r in line_crf.with_quality(docs, model).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    labels = spark.createDataFrame([(1, 1), (3, 1), (4, 0), (None, 1), (9, None)], "doc_id long, quality int")
    assert line_crf.train_quality(docs, labels).weights.any()
    assert not line_crf.train_quality(docs, labels.limit(0)).weights.any()


def test_long_lines_count_as_repeats():
    line = "word " * 400
    assert line_crf.line_features(f"{line}\n{line}")[0][:, -1].tolist() == [0, 1]


def test_training_takes_lines_from_whole_documents():
    parts = line_crf.stretches(np.arange(1000)[:, None], 40)
    assert [(int(p[0, 0]), int(p[-1, 0])) for p in parts] == [(0, 9), (330, 339), (660, 669), (990, 999)]
    assert len(line_crf.stretches(np.arange(40)[:, None], 40)[0]) == 40
