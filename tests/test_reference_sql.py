"""Spark queries against their DuckDB reference SQL on the smallest corpus."""

import math
import os

import duckdb
import pytest

from crystalsieve import queries as q
from crystalsieve import reference_sql as sql

TABLES = ("cif_files", "error_log", "generation_runs", "moment_labels")

CASES = [
    ("list_files", q.list_files, sql.LIST_FILES_SQL),
    ("empty_files", q.empty_files, sql.EMPTY_FILES_SQL),
    ("read_error_log", q.read_error_log, sql.CURRENT_ERRORS_SQL),
    ("error_total", q.error_total, sql.ERROR_TOTAL_SQL),
    ("errors_by_source", q.errors_by_source, sql.ERRORS_BY_SOURCE_SQL),
    ("error_trend_daily", q.error_trend_daily, sql.ERROR_TREND_DAILY_SQL),
    ("repeated_failures", q.repeated_failures, sql.REPEATED_FAILURES_SQL),
    ("missing_files", q.missing_files, sql.MISSING_FILES_SQL),
    ("run_source_mismatch", q.run_source_mismatch, sql.RUN_SOURCE_MISMATCH_SQL),
    ("orphan_run_directories", q.orphan_run_directories, sql.ORPHAN_RUN_DIRECTORIES_SQL),
    ("late_files", q.late_files, sql.LATE_FILES_SQL),
    ("moment_label_consensus", q.moment_label_consensus, sql.MOMENT_LABEL_CONSENSUS_SQL),
    ("exact_duplicate_content", q.exact_duplicate_content, sql.EXACT_DUPLICATE_CONTENT_SQL),
    ("checkpoint_copy_audit", q.checkpoint_copy_audit, sql.CHECKPOINT_COPY_AUDIT_SQL),
    ("classify_errors", q.classify_errors, sql.CLASSIFY_ERRORS_SQL),
    ("file_provenance", q.file_provenance, sql.FILE_PROVENANCE_SQL),
    ("encoding_audit", q.encoding_audit, sql.ENCODING_AUDIT_SQL),
    ("compare_runs", q.compare_runs, sql.COMPARE_RUNS_SQL),
    ("errors_by_category", q.errors_by_category, sql.ERRORS_BY_CATEGORY_SQL),
    ("top_categories", q.top_categories, sql.TOP_CATEGORIES_SQL),
    ("example_files", q.example_files, sql.EXAMPLE_FILES_SQL),
    ("diagnosis_compact_report", q.diagnosis_compact_report, sql.DIAGNOSIS_COMPACT_REPORT_SQL),
    ("top_messages", q.top_messages, sql.TOP_MESSAGES_SQL),
    ("category_hints", q.category_hints, sql.CATEGORY_HINTS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,text", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, data_root, scale, name, query, text):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    df = query(spark, folder)
    expected = con.execute(text)
    cols = [d[0] for d in expected.description]
    expected_rows = _rows(expected.fetchall())
    got_rows = _rows(tuple(r[c] for c in cols) for r in df.collect())
    assert got_rows == expected_rows
