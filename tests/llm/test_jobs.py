"""Test each corpus job against its Python reference, SQL reference or held-out labels."""

import pytest
from tokenizers import Tokenizer

from leasecast.llm import __main__ as command_line
from leasecast.llm import jobs
from tests.llm import plain
from tests.support import (
    area_under_roc,
    assert_same_rows,
    rows_of,
    read_table_rows,
)


def _tokens(texts, _):
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_path())
    return [plain.token_row(tokenizer, text) for text in texts]


def _expected_overlap_rows(texts, data_dir):
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(data_dir, "benchmark")
    ]
    return plain.overlap_rows(texts, items)


EXPECTED = {
    "secret_spans": lambda texts, _: list(map(plain.expected_secret_scan_row, texts)),
    "deduplicated_lines": lambda texts, _: plain.line_rows(texts),
    "repeated_substrings": lambda texts, _: plain.substring_rows(texts),
    "token_digests": _tokens,
    "url_verdicts": lambda _, data_dir: [
        plain.url_row(page["url"], jobs.URL_RULES)
        for page in read_table_rows(data_dir, "pages")
    ],
    "quality_verdicts": lambda texts, _: list(map(plain.quality_row, texts)),
    "benchmark_overlap": _expected_overlap_rows,
    "near_duplicate_groups": lambda texts, _: plain.component_rows(texts),
}
JOBS_WITHOUT_PYTHON_UDFS = {
    "secret_spans",
    "deduplicated_lines",
    "url_verdicts",
    "benchmark_overlap",
}


def test_toxicity_metrics_on_held_out_documents(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }
    rows = jobs.toxicity_scores(spark, large_dir).collect()
    assert len(rows) == len(read_table_rows(large_dir, "documents"))
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert row.held_out == (plain.fold(row.doc_id, 4) == 2)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert area_under_roc([(row.score, labels[row.doc_id]) for row in eval_rows]) > 0.95
    true_positives = sum(row.predicted and labels[row.doc_id] for row in eval_rows)
    # Recall is limited because some documents labelled toxic contain no insult.
    assert true_positives > 0.85 * sum(labels[row.doc_id] for row in eval_rows)
    assert true_positives > 0.9 * sum(row.predicted for row in eval_rows)


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    languages = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(medium_dir, "documents")
    }
    rows = jobs.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(row.held_out == (plain.fold(row.doc_id, 5) == 0) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


@pytest.mark.parametrize(
    "job, table, column, wrong, fold",
    [
        (jobs.toxicity_scores, "labels", "toxic", "1 - toxic", "% 4 = 2"),
        (jobs.document_languages, "documents", "lang", "'xx'", "% 5 = 0"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, small_dir, tmp_path, job, table, column, wrong, fold
):
    for name in ("documents", "labels"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == table:
            corrupted_label_expr = (
                f"if(crc32(string(doc_id)) {fold}, {wrong}, {column}) AS {column}"
            )
            df = df.selectExpr(f"* EXCEPT ({column})", corrupted_label_expr)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(job(spark, str(tmp_path)), job(spark, small_dir))


def test_cli_runs_job(spark, small_dir, out_dir):
    command_line.main(["url_verdicts", "--data-dir", small_dir, "--save-as", out_dir])
    assert spark.read.parquet(out_dir).count() == len(
        read_table_rows(small_dir, "pages")
    )
