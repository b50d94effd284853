from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from tests.llm.corpora import (
    write_archive,
    documents,
    sorted_rows,
    edge_case_rows,
    random_text,
    sample_folder,
    sample_rows,
)
from tunelake.llm import queries
from tunelake.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from tunelake.llm.quality import QualitySettings, fit_quality
from tunelake.sources.archive import read_table

LABELS_SCHEMA = "doc_id long, quality int"


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=9), rng.normal(0, 0.4, (3, 9))
    )
    entries = list(zip([0, 2, 3, 7, 8], rng.normal(size=5)))
    logit = model.bias + sum(
        model.weights[feature] * value for feature, value in entries
    )
    logit += sum(
        model.factors[:, i] @ model.factors[:, j] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    rows = SparseRows(*map(np.array, zip(*entries)), np.array([0, 5]))
    assert model.chances(rows) == pytest.approx(1 / (1 + np.exp(-logit)))


def test_factorization_machine_learns_xor():
    signs = np.random.default_rng(0).choice([-1.0, 1.0], (400, 2))
    rows = SparseRows(np.tile([0, 1], 400), signs.ravel(), np.arange(0, 801, 2))
    labels = signs.prod(axis=1) < 0
    model = fit_factorization_machine(
        rows,
        labels,
        width=2,
        rank=2,
        steps=300,
        penalties=QualitySettings.penalties,
        seed=0,
    )
    assert ((model.chances(rows) > 0.5) == labels).all()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_recall_meets_threshold_for_each_class(spark, size):
    scored = {
        row.doc_id: row
        for row in queries.quality_scores(spark, sample_folder(size)).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scored.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored.values()
    )
    labels = sample_rows(size, "labels", ("doc_id", "quality"))
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        held_out = [
            scored[doc_id]
            for doc_id, quality in labels
            if quality == label and scored[doc_id].held_out
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall


def test_rejects_unseen_combinations_of_quality_defects(spark):
    model = fit_quality(
        *(
            read_table(spark, sample_folder("sf0.01"), name)
            for name in ("documents", "labels")
        )
    )
    spam_texts = ["WIN!! " * 300, "$$$ ### " * 100, "a | b | " * 99]
    assert (
        model.keep_good(documents(spark, list(enumerate(spam_texts)))).collect() == []
    )


def test_scores_ignore_held_out_labels_language_and_source(spark, tmp_path):
    data_dir = sample_folder("sf0.001")
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped_label = when(
        crc32(col("doc_id").cast("string")) % 3 == 1, 1 - col("quality")
    ).otherwise(col("quality"))
    write_archive(labels_df.withColumn("quality", flipped_label), tmp_path, "labels")
    modified_dir = write_archive(
        docs_df.withColumns({"lang": lit("xx"), "source": lit("xx")}).repartition(3),
        tmp_path,
    )
    before, after = (
        sorted_rows(queries.quality_scores(spark, path).collect())
        for path in (data_dir, modified_dir)
    )
    assert before == after


def test_handles_edge_case_rows_and_labels(spark):
    spam_rows = [(200 + i, f"BUY!!! {i} " * 30) for i in range(20)]
    good_rows = [(300 + i, random_text(i, 60)) for i in range(20)]
    docs_df = documents(spark, [*edge_case_rows(), *spam_rows, *good_rows])
    labels = [(doc_id, 0) for doc_id, _ in spam_rows[1:]] + [
        (doc_id, 1) for doc_id, _ in good_rows[1:]
    ]
    labels += [
        (None, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (100, 1),
        (101, 0),
        (101, 1),
        (999, 1),
    ]
    model = fit_quality(
        docs_df,
        documents(spark, labels, LABELS_SCHEMA),
        QualitySettings(metadata=("nullif(size, 'extra')",)),
    )
    scores = docs_df.select("doc_id", model.score()).collect()
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[0] == dict(scores)[1]
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted_rows(
        filtered_df.filter("doc_id BETWEEN 200 AND 400")
        .select("doc_id", "text")
        .collect()
    ) == sorted_rows(good_rows)


def test_learns_metadata_features_and_respects_max_training_rows(spark):
    docs_df = documents(
        spark,
        [(doc_id, "same", doc_id % 2) for doc_id in range(40)],
        "doc_id long, text string, kind int",
    )
    labels_df = docs_df.select("doc_id", col("kind").alias("quality"))

    def get_retained_kinds(max_rows: int) -> set[int]:
        model = fit_quality(
            docs_df,
            labels_df,
            QualitySettings(metadata=("kind",), max_training_rows=max_rows, steps=100),
        )
        return {row.kind for row in model.keep_good(docs_df).collect()}

    assert get_retained_kinds(40) == {1}
    assert get_retained_kinds(1) in (set(), {0, 1})


def test_untrained_model_scores_one_half_and_handles_empty_input(spark):
    docs_df = documents(spark, [(1, "text"), (2, None)])
    empty_df = documents(spark, [])
    model = fit_quality(empty_df, documents(spark, [], LABELS_SCHEMA))
    assert sorted_rows(docs_df.select(model.score()).collect()) == [(0.5,), (0.5,)]
    assert model.keep_good(empty_df).collect() == []
