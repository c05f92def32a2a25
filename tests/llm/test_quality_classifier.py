"""Quality scores on held-out rows, and the fitted densities against direct ones."""

import numpy as np

from hhsurv.llm.quality_classifier import STATISTICS, Discriminant, score_quality


def made_up(rng, label):
    """Prose or junk made up for the test."""
    words = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(rng.integers(30, 200))]
    if label:
        return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))
    return rng.choice([" ".join(w + "$$$" for w in words), " ".join(words[:3] * 40), "!! ".join(words).upper()])


def test_held_out_accuracy(spark):
    rng = np.random.default_rng(0)
    labels = [(i, int(rng.random() < 0.8)) for i in range(1500)]
    texts = [(i, str(made_up(rng, label)), "x") for i, label in labels]
    docs = spark.createDataFrame([*texts, (9000, None, "y"), (None, "", "y"), (3, "", None)], "doc_id long, text string, label string")
    got = score_quality(docs, spark.createDataFrame(labels, "doc_id long, label int")).collect()
    assert len(got) == len(texts) + 3 and all(0 <= r.score <= 1 for r in got)
    truth = dict(labels)
    tested = [(r.score >= 0.3) == truth[r.doc_id] for r in got if r.held_out and r.doc_id in truth]
    assert 200 < len(tested) < 400
    assert np.mean(tested) > 0.97


def test_no_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, label int")
    assert [r.score for r in score_quality(docs, labels).collect()] == [0.5, 0.5]
    assert score_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_score_is_the_ratio_of_normal_densities():
    rng = np.random.default_rng(1)
    size = len(STATISTICS)
    groups = [rng.normal(m, 1 + m, (n, size)) @ rng.normal(size=(size, size)) for m, n in ((0, 400), (1, 900))]
    moments = [(len(g), g.sum(axis=0), g.T @ g) for g in groups]
    model = Discriminant.fit(moments, 0.0, 0.0)
    rows = np.vstack(groups)[::50]
    logs = []
    for g in groups:
        cov, apart = np.cov(g.T, bias=True), rows - g.mean(axis=0)
        logs.append(np.log(len(g)) - np.linalg.slogdet(cov)[1] / 2 - np.einsum("ij,jk,ik->i", apart, np.linalg.inv(cov), apart) / 2)
    assert np.allclose(model.score(rows), 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500))), atol=1e-6)
