"""Tests for each corpus pipeline stage using injected test cases. The toxic text and email address are synthetic."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from lexitally.llm.frames import write_table
from tests.helpers import create_df, collect_sorted
from tests.llm.made_up import LABEL_SCHEMA, junk, prose, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, document_rows, label_rows):
    pq.write_table(
        with_conflicting_columns(
            create_df(spark, document_rows, DOCUMENT_SCHEMA)
        ).toArrow(),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        create_df(spark, label_rows, LABEL_SCHEMA).toArrow(),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rng = random.Random(1)
    categories = ["clean"] * 4 + rng.choices(
        ["clean", "toxic", "junk"], [7, 1.5, 1.5], k=596
    )
    texts = [
        (junk if category == "junk" else prose)(rng, 80)
        + " idiot scum" * (category == "toxic")
        for category in categories
    ]
    texts[:4] = (
        texts[0],
        f"{texts[0]} ba",
        f"{texts[2]}{' ba de' * 5} Zyx jo@mail.example",
        prose(rng, 5000),
    )
    rows = [(doc_id, text, None, "web", len(text)) for doc_id, text in enumerate(texts)]
    rows += [
        rows[0],
        (None, prose(rng, 80), None, None, None),
        (600, None, None, None, None),
        (601, "", "", "", 0),
    ]
    label_rows = [
        (doc_id, int(category != "junk"), int(category == "toxic"))
        for doc_id, category in enumerate(categories[:300])
    ]
    data_dir = write_tables(spark, tmp_path, rows, label_rows)

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = write_table(stage(spark, docs_df, data_dir))
        assert stage_name == "packing" or docs_df.dtypes == input_dtypes
        stage_outputs[stage_name] = collect_sorted(docs_df.filter("doc_id < 600"))

    def get_doc_ids(stage_name):
        return [row[0] for row in stage_outputs[stage_name]]

    clean_ids = [
        doc_id for doc_id, category in enumerate(categories) if category == "clean"
    ]
    assert get_doc_ids("toxicity") == [
        0,
        *(doc_id for doc_id, category in enumerate(categories) if category != "toxic"),
    ]
    assert get_doc_ids("quality_classifier") == [0, *clean_ids]
    assert get_doc_ids("near_duplicates") == [0, *clean_ids[2:]]
    redacted_text = texts[2].replace("Zyx jo@mail.example", "[REDACTED] [EMAIL]")
    changed_rows = [
        new
        for old, new in zip(
            stage_outputs["near_duplicates"],
            stage_outputs["personal_data"],
            strict=True,
        )
        if old != new
    ]
    assert [row[:5] for row in changed_rows] == [
        (2, redacted_text, None, "web", len(redacted_text))
    ]
    assert get_doc_ids("packing") == [0, 2, 3, 3, *clean_ids[3:]]
    assert "".join(row[3] for row in stage_outputs["packing"]) == "".join(
        row[1] for row in stage_outputs["personal_data"]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_sorted(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
        )
        == []
    )
