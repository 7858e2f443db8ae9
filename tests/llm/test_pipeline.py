"""Integration tests for the corpus pipeline, where each stage processes the previous stage's output."""

import re
from importlib import resources

import corpus_pipeline
from sensorloom import llm
from sensorloom.storage import snapshot
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows, collect_sorted_rows, table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "This footer was made up for the test in 2025"


def test_each_stage_drops_expected_documents(spark):
    clean_texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(30)}
    texts = {
        **{doc_id: f"{text}\n{FOOTER}" for doc_id, text in clean_texts.items()},
        30: None,
        31: generate_text(31, 300).replace(" ", "### "),
        32: f"{clean_texts[1]}\n{FOOTER[:-1]}6",
        33: clean_texts[2].replace(" ", "  "),
        None: generate_text(34, 300),
    }
    rows = [(doc_id, text, None, "made up", 0) for doc_id, text in texts.items()]
    docs_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, [*rows, rows[3]]))
    outputs = {}
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = outputs[name] = snapshot(stage(spark, docs_df, ""), name)
    dropped_ids = {
        name: set(texts) - {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")}
        for name, df in outputs.items()
    }
    assert list(dropped_ids.values()) == [
        {30, 31},
        {30, 31, 32},
        {30, 31, 32, 33},
        {30, 31, 32, 33},
    ]
    expected_texts = {**clean_texts, 0: texts[0], None: texts[None]}
    deduped_df = outputs["simhash_near_dedup"].select("doc_id", "text", "n_chars")
    assert_rows(
        deduped_df,
        [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_readme_example_runs(spark, stored):
    (code,) = re.findall(
        r"```python\n(.*?)```",
        (resources.files(llm) / "README.md").read_text(),
        re.DOTALL,
    )
    exec(code.replace('"data/', f'"{stored}/'), namespace := {"spark": spark})
    assert collect_sorted_rows(
        namespace["sequences"].selectExpr("length(ids)").distinct()
    ) == [(4 * 2048,)]
