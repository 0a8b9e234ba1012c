"""Tests for the chained corpus pipeline stages and the operators' query plans."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

import corpus_pipeline
from lapwright.llm.licenses import scan_licenses
from lapwright.llm.pseudonyms import pseudonymise_documents
from lapwright.llm.quality_rules import evaluate_quality
from lapwright.llm.settings import PACKING_VOCABULARY
from lapwright.llm.syncmers import with_fingerprints
from lapwright.llm.tokenizing import vocabulary_path
from lapwright.runtime import materialise_as_parquet
from tests.builders import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    make_prose,
    with_conflicting_columns,
    make_words,
)


def write_corpus(docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # The email address is fictitious.
    clean_rows = [
        (doc_id, f"{make_prose(doc_id)} Write to ada@example.com.")
        for doc_id in range(60)
    ]
    duplicate_rows = [(100, clean_rows[0][1]), (101, clean_rows[1][1] + " Thanks.")]
    low_quality_rows = [(200, "Too short."), (201, " | ".join(make_words(99, 80)))]
    docs = make_documents_df(
        spark, clean_rows + duplicate_rows + low_quality_rows
    ).withColumn("source", expr("if(doc_id % 6 = 0, 'books', 'web')"))
    folder = write_corpus(docs, tmp_path)
    outputs = [docs]
    for _, run_stage in corpus_pipeline.STAGES:
        outputs.append(materialise_as_parquet(run_stage(spark, outputs[-1], folder)))
    _, filtered_df, deduplicated_df, pseudonymised_df, mixed_df, packed_df = outputs

    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    assert collect_sorted(filtered_df, "doc_id", "text") == clean_rows + duplicate_rows
    assert collect_sorted(deduplicated_df, "doc_id", "text") == clean_rows
    assert (
        pseudonymised_df.where(
            "length(text) = n_chars AND text NOT LIKE '%ada@%'"
        ).count()
        == 60
    )
    assert dict(collect_sorted(mixed_df.groupBy("source").count())) == {
        "books": 10,
        "web": pytest.approx(38, abs=4),
    }

    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_VOCABULARY))
    ordered_rows = mixed_df.orderBy(
        "_metadata.file_name", "_metadata.row_index"
    ).collect()
    expected_tokens = [
        token for row in ordered_rows for token in [*tokenizer.encode(row.text).ids, 1]
    ]
    packed_rows = collect_sorted(packed_df, "sequence_id", "offset", "ids")
    assert (
        np.frombuffer(b"".join(ids for *_, ids in packed_rows), "<u4").tolist()
        == expected_tokens
    )
    assert collect_sorted(corpus_pipeline.run(spark, folder)) == collect_sorted(
        packed_df
    )


def test_handles_edge_case_rows(spark, odd_docs, tmp_path):
    docs = with_conflicting_columns(
        odd_docs, "kept", "slot", "pseudonyms", "ids"
    ).withColumn("source", lit(None).cast("string"))
    packed_df = corpus_pipeline.run(spark, write_corpus(docs, tmp_path))
    assert collect_sorted(packed_df.where("start = 0"), "doc_id") == [
        (None,),
        (3,),
        (8,),
        (9,),
    ]


def test_handles_empty_input(spark, no_docs, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(no_docs, tmp_path)).collect() == []


@pytest.mark.parametrize(
    "operator",
    [with_fingerprints, scan_licenses, lambda docs: pseudonymise_documents(docs, "k")],
)
def test_sql_operators_avoid_python_udfs_and_shuffles(sample_docs, capsys, operator):
    operator(sample_docs).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "Exchange", "RDD")
    )


def test_filters_are_pushed_down_without_duplicating_udf(sample_docs, capsys):
    evaluate_quality(sample_docs).where("kept AND lang = 'de'").select(
        "doc_id", "n_words"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.split("\n\n")[0].count("ArrowEvalPython") == 1
    assert "EqualTo(lang,de)" in plan and "source" not in plan
