from __future__ import annotations

from collections import Counter
from itertools import cycle

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import (
    write_archive,
    documents,
    sorted_rows,
    edge_case_rows,
    sample_folder,
    sample_rows,
)
from tunelake.llm.pretokens import tokenizer_file
from tunelake.llm.queries import PIECE_VOCABULARY
from tunelake.session import materialize

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    texts = dict(sample_rows("sf0.01"))
    labels = sample_rows("sf0.01", "labels", ("doc_id", "quality"))
    high_quality_texts = [
        texts[doc_id]
        for doc_id, quality in sorted(labels)
        if quality and len(texts[doc_id]) > 2000
    ]
    # Synthetic documents: spam, an exact duplicate, and a new text that quotes an existing passage.
    spam_id = 5000
    duplicate_id = 5001
    quoting_id = 5002
    passage = high_quality_texts[0][500:1100]
    unique_text = "\n".join(
        " ".join(line.split()[::-1]) + "."
        for line in high_quality_texts[1].splitlines()
    )
    synthetic_rows = [
        (spam_id, "WIN!! " * 300),
        (duplicate_id, high_quality_texts[0]),
        (quoting_id, f"{unique_text} {passage}"),
    ]
    edge_cases = [
        (doc_id if doc_id is None else doc_id + 6000, text)
        for doc_id, text in edge_case_rows()
    ]
    rows = zip(
        [*texts.items(), *synthetic_rows, *edge_cases], cycle(["a", "b", "c", None])
    )
    docs = documents(
        spark,
        [(*row, None, source, len(row[1] or "") or None) for row, source in rows],
        DOCS_SCHEMA,
    )

    stage_dfs = []
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(
                stage(
                    spark, stage_dfs[-1] if stage_dfs else docs, sample_folder("sf0.01")
                ),
                name,
            )
        )
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    filtered, deduped, substring_deduped, mixed = (
        df.select("doc_id", "text").collect() for df in stage_dfs[:-1]
    )

    assert (
        spam_id not in dict(filtered)
        and {duplicate_id, quoting_id} <= dict(filtered).keys()
    )
    assert duplicate_id not in dict(deduped) and set(deduped) <= set(filtered)
    assert len({text for _, text in deduped}) == len(deduped) > 0.7 * len(texts)
    assert (
        passage in dict(deduped)[quoting_id]
        and passage[100:160] not in dict(substring_deduped)[quoting_id]
    )
    assert stage_dfs[2].filter("n_chars <> length(text)").isEmpty()
    assert set(mixed) <= set(substring_deduped) and set(Counter(mixed).values()) == {
        1,
        2,
    }
    processor = SentencePieceProcessor(model_file=tokenizer_file(PIECE_VOCABULARY))
    assert sorted_rows(
        (row.doc_id, processor.decode(row.ids)) for row in stage_dfs[-1].collect()
    ) == sorted_rows(mixed)


def test_run_with_empty_input(spark, tmp_path):
    write_archive(documents(spark, [], "doc_id long, quality int"), tmp_path, "labels")
    assert (
        corpus_pipeline.run(
            spark, write_archive(documents(spark, [], DOCS_SCHEMA), tmp_path)
        ).collect()
        == []
    )
