"""The quality model on texts it has not seen."""

import os
import random

import numpy as np

from humus.llm import jobs, positive_unlabelled


def test_scores_of_unseen_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    got = jobs.document_scores(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = got.where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    bad = [r.predicted for r in rows if r.quality == 0]
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.1 and len(good) > 500


def test_prior_and_odd_rows(spark):
    """Texts made up for the test: two in three unlabelled ones are like the trusted ones."""
    draw = random.Random(5)
    def text(bad):
        return " ".join("".join(draw.choices("abcdef", k=5)) + ("##" if bad else "") for _ in range(60))
    rows = [(k, text(k % 3 == 0), "x") for k in range(900)]
    docs = spark.createDataFrame([*rows, (1000, None, "x"), (1001, "", "x"), (None, "one", "x"), rows[1]], "doc_id long, text string, score string")
    good = docs.where("doc_id % 3 > 0 AND doc_id < 600")
    model = positive_unlabelled.train(docs, good)
    got = positive_unlabelled.score_documents(docs, model).collect()
    assert len(got) == 904 and all(0 <= r.score <= 1 for r in got)
    right = [(r.score >= positive_unlabelled.ACCEPTED) == (r.doc_id % 3 > 0) for r in got if r.doc_id is not None and r.doc_id < 900]
    assert np.mean(right) > 0.99
    shapes = positive_unlabelled.shapes(positive_unlabelled.pa.array([r[1] for r in rows]))
    is_good = np.array([r[0] % 3 > 0 for r in rows])
    assert abs(positive_unlabelled.class_prior(shapes[is_good][:300], shapes) - 2 / 3) < 0.05
    nothing = positive_unlabelled.train(docs, good.limit(0))
    assert max(r.score for r in positive_unlabelled.score_documents(docs.limit(5), nothing).collect()) < 1e-9
    assert positive_unlabelled.score_documents(docs.limit(0), model).count() == 0
