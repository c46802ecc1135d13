"""Physical plans: native operators stay in the JVM, scans read only what they need."""

import pytest

from inkwell.plans import dashboard, ingest, topic


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [topic.decode_records, topic.enrich_documents,
                                 ingest.build_records, dashboard.dashboard_refresh,
                                 dashboard.search_documents])
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_prunes_file_bytes(spark, sf001):
    text = plan_text(ingest.scan_files(spark, sf001))
    assert "content" not in text.split("ReadSchema")[1].split("\n")[0]


def test_report_pushes_filter_to_scan(spark, sf001):
    text = plan_text(dashboard.count_by_category(spark, sf001))
    assert "PushedFilters: [IsNotNull(category)]" in text
