"""Quality and language models on documents kept from their training, and on odd rows."""

import numpy as np
import pytest

from tessera.llm.languages import codewords, held_out_languages, predict_languages, train_languages
from tessera.llm.text_quality import (
    WIDTH,
    class_prior,
    fit_quality,
    held_out_quality,
    quality_scores,
    train_quality_model,
)
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(spark):
    texts = [None, "", "  \n", "123 !?", "é", "the end " * 20_000, "日本語"]
    rows = [(t, i, "xx") for i, t in enumerate(texts)] + [("the same", None, None)] * 2
    return spark.createDataFrame(rows, "text string, doc_id long, lang_pred string")


def test_quality_of_unseen_documents(spark, sf_dir):
    labels = read_table(spark, sf_dir, "labels").toPandas()
    found = held_out_quality(spark, sf_dir).toPandas()
    assert found.score.between(0, 1).all() and len(found) == read_table(spark, sf_dir, "documents").count()
    unseen = found[found.held_out].merge(labels, on="doc_id")
    good, bad = unseen[unseen.quality == 1].score.values, unseen[unseen.quality == 0].score.values
    assert (good[:, None] > bad[None, :]).mean() > 0.95
    assert (unseen.predicted == unseen.quality).mean() > 0.92


def test_risk_needs_no_bad_examples():
    draw = np.random.default_rng(3)
    good, bad = draw.normal(1, 1, (3000, WIDTH)), draw.normal(-1, 1, (3000, WIDTH))
    model = fit_quality(good[:1500], np.vstack([good[1500:2500], bad[:500]]), prior=2 / 3)
    assert model.score(good[2500:]).mean() > 0.9 and model.score(bad[500:]).mean() < 0.15


def test_prior_is_the_share_of_good_text():
    draw = np.random.default_rng(4)
    for share in (0.1, 0.5, 0.9):
        many = int(8000 * share)
        unlabelled = np.concatenate([draw.normal(1, 1, many), draw.normal(-2, 1, 8000 - many)])
        assert abs(class_prior(draw.normal(1, 1, 5000), unlabelled) - share) < 0.05
    assert class_prior(np.zeros(0), np.zeros(5)) == 0.5 and 0 < class_prior(np.ones(1), np.zeros(9)) < 1


def test_bad_labels_are_not_read(spark):
    docs = spark.createDataFrame([(i, "a line of words. " * (i % 7 + 1)) for i in range(60)], "doc_id long, text string")
    good = spark.createDataFrame([(i, 1) for i in range(0, 60, 7)], "doc_id long, quality int")
    bad = spark.createDataFrame([(i, 0) for i in range(1, 60, 7)], "doc_id long, quality int")
    models = [train_quality_model(docs, labels) for labels in (good, good.unionByName(bad))]
    assert models[0].prior == models[1].prior and (models[0].inner == models[1].inner).all()


def test_quality_of_odd_rows(spark, odd):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = train_quality_model(odd, none)
    rows = quality_scores(odd, model).collect()
    assert len(rows) == 9 and all(0 <= r.score <= 1 for r in rows)
    assert quality_scores(odd.limit(0), model).count() == 0


def test_codewords_are_far_apart():
    for n in (1, 2, 3, 4, 7, 8, 60):
        codes = codewords(n)
        assert codes.shape[0] == n and set(np.unique(codes)) <= {-1, 1}
        apart = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
        assert not apart or min(apart) >= (1 if n == 2 else codes.shape[1] / 5)


def test_language_of_unseen_documents(spark, sf_dir):
    truth = read_table(spark, sf_dir, "documents").select("doc_id", "lang").toPandas()
    found = held_out_languages(spark, sf_dir).toPandas()
    unseen = found[found.held_out].merge(truth, on="doc_id")
    assert len(found) == len(truth) and (unseen.lang_pred == unseen.lang).mean() > 0.97


def test_language_of_odd_rows(spark, odd):
    learned = spark.createDataFrame([(1, "the end of the day", "en"), (2, "el fin del día", "es"), (3, None, "fr"),
                                     (4, "nothing", None)], "doc_id long, text string, lang string")
    model = train_languages(learned)
    assert model.languages == ["en", "es"]
    got = {r.doc_id: r.lang_pred for r in predict_languages(odd, model).collect()}
    assert [got[i] for i in range(4)] == ["und"] * 4 and got[5] == "en" and got[4] != "und" and got[6] != "und"
    empty = train_languages(learned.limit(0))
    assert {r.lang_pred for r in predict_languages(odd, empty).collect()} == {"und"}
