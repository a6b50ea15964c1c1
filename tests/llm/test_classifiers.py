import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    collect_by_doc_id,
    create_docs_df,
    generate_text,
    words,
)
from tillhouse.llm.quality_classifier import (
    FactorisationMachine,
    Features,
    fit_quality_model,
    score_quality,
)
from tillhouse.llm.recurrent import RecurrentNetwork, initial_weights
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.llm.training import SampleLimit, sample_labelled_docs

# Synthetic insults for the toxicity tests.
INSULTS = ["grubworm", "snotwick", "blightbag", "mudbrain"]


def create_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, label int")


def test_sample_respects_limits_regardless_of_partitioning(spark):
    rows = [(n, generate_text(n, 20)) for n in range(200)] + [
        (200 + n, "copy") for n in range(50)
    ]
    labels_df = create_labels_df(
        spark, [(n, [0, 1, None, 2][n % 4]) for n in range(250)] * 2
    )
    sample, repartitioned_sample = (
        sample_labelled_docs(create_docs_df(spark, rows, n), labels_df, SampleLimit(10))
        for n in (1, 5)
    )
    assert (
        sample == repartitioned_sample
        and 0 < max(np.bincount(sample["label"].to_numpy())) <= 10
    )
    size_limited_sample = sample_labelled_docs(
        create_docs_df(spark, rows), labels_df, SampleLimit(1000, 1000)
    )
    assert 1000 < sum(map(len, size_limited_sample["text"].to_pylist())) <= 2000
    assert (
        len(
            sample_labelled_docs(
                create_docs_df(spark, rows * 2), labels_df, SampleLimit()
            )
        )
        == 102
    )


def test_sum_of_squares_identity_matches_pairwise_interactions():
    model = FactorisationMachine.initial(rank=4, seed=0)
    model.table[:] = np.random.default_rng(0).normal(0, 0.3, model.table.shape)
    features = Features.of(
        to_binary_array([generate_text(1, 30), None, "a a"]), pa.array([[5], [6], [7]])
    )
    for row, logit in enumerate(model.logits(features)):
        row_features = features.take(np.array([row]))
        terms = model.table[row_features.ids] * row_features.values[:, None]
        pairwise_sum = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        assert logit == pytest.approx(terms[:, 0].sum() + pairwise_sum, abs=1e-3)


def test_quality_model_classifies_held_out_documents(spark):
    formatters = [" ".join] * 3 + [
        " | ".join,
        "!! ".join,
        lambda tokens: " ".join(tokens[:4] * 20),
    ]
    texts = [formatters[n % 6](words(n, 20 + n)) for n in range(300)] + [
        generate_text(0, 60_000),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = create_docs_df(spark, enumerate(texts))
    model = fit_quality_model(
        docs_df, create_labels_df(spark, ((n, int(n % 6 < 3)) for n in range(180)))
    )
    scores = {
        n: row.quality_score
        for n, row in collect_by_doc_id(score_quality(docs_df, model)).items()
    }
    assert all((scores[n] > 0.5) == (n % 6 < 3) for n in range(180, 300))
    assert all(0 <= score <= 1 for score in scores.values())
    assert [scores[n] for n in (301, 302, 303)] == [0, 0, 0]


def test_quality_model_learns_nonlinear_feature_interactions(spark):
    texts = [
        generate_text(n, 30).upper() if n % 2 else generate_text(n, 30)
        for n in range(240)
    ]
    docs_df = create_docs_df(spark, enumerate(texts)).withColumn(
        "form", when(col("doc_id") % 4 < 2, "sign")
    )
    labels = {n: int(n % 4 in (1, 2)) for n in range(240)}
    model = fit_quality_model(
        docs_df, create_labels_df(spark, list(labels.items())[:160]), ["form"]
    )
    rows = collect_by_doc_id(score_quality(docs_df, model, ["form"]))
    assert all((rows[n].quality_score > 0.5) == labels[n] for n in range(160, 240))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        k: rng.normal(0, 0.5, v.shape) for k, v in initial_weights(3, 2, rng).items()
    }
    embeddings = rng.normal(size=(6, 3))
    tokens = rng.integers(0, 5, (4, 3))
    labels = np.array([0, 1, 1])

    def compute_loss():
        logits = RecurrentNetwork(weights, embeddings).logits(tokens)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, embedding_grads = RecurrentNetwork(weights, embeddings).gradients(
        tokens, labels
    )
    for params, grads in [
        (embeddings, embedding_grads),
        *((weights[k], weight_grads[k]) for k in weights),
    ]:
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grads[index], abs=1e-5
            )
            params[index] -= 1e-7


def test_toxicity_model_detects_insults_anywhere_in_held_out_documents(spark):
    rng = random.Random(8)
    vocabulary = words("plain", 300)

    def make_text(length, num_insults):
        tokens = rng.choices(vocabulary, k=length) + rng.choices(INSULTS, k=num_insults)
        return " ".join(rng.sample(tokens, len(tokens)))

    texts = [make_text(rng.randrange(5, 150), 2 * (n % 4 == 0)) for n in range(400)]
    long_text = make_text(50_000, 0)
    texts += [
        long_text,
        f"{long_text} {INSULTS[0].upper()}, {INSULTS[1]}!",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = create_docs_df(spark, enumerate(texts))
    labels_df = create_labels_df(spark, ((n, int(n % 4 == 0)) for n in range(300)))
    rows = collect_by_doc_id(
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df, steps=120))
    )
    assert all((rows[n].toxicity_score >= 0.7) == (n % 4 == 0) for n in range(300, 400))
    assert [n for n in range(400, len(texts)) if rows[n].toxicity_score >= 0.5] == [401]
    assert [rows[n].toxicity_score for n in (402, 403, 404)] == [0, 0, 0]
