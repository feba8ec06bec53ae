"""Compare each named query with its reference SQL on sample, edge-case and empty extracts."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from baytally.plans.catalogue import duckdb_sql, named_queries, sql_files
from tests.support import COLUMN_TYPES, run_duckdb_query, compute_duckdb_totals

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_files()]
FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
)

# Sort keys for each report. A leading minus sign means descending; nulls sort as the lowest value.
SORT_KEYS = {
    "gold_revenue_by_site": "transaction_date canonical_site_id",
    "gold_revenue_by_acquirer": "transaction_date acquirer",
    "gold_payment_method_breakdown": "canonical_site_id transaction_count",
    "gold_discount_analysis": "-transaction_count",
    "gold_financial_summary": "provider",
    "gold_monthly_summary": "month_label canonical_site_id",
    "monthly_settlement": "month_label -monthly_gross_paid",
    "payment_mix": "-total_transactions",
    "provider_control_totals": "provider",
    "legacy_revenue_by_site": "transaction_date canonical_site_id",
    "legacy_revenue_by_acquirer": "transaction_date psp",
    "legacy_payment_breakdown": "canonical_site_id transaction_count",
    "legacy_discount_analysis": "-transaction_count",
    "legacy_monthly_summary": "month_label canonical_site_id",
    "legacy_monthly_settlement": "month_label -monthly_revenue",
    "legacy_payment_mix": "-total_transactions",
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, folder):
    """Yield a (schema, rows, plan) future per selected query, run concurrently as planning dominates at this size."""

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return (
            result_df.schema,
            result_df.collect(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_matches_reference_sql(name, folder, outcomes):
    schema, rows, _ = outcomes[name].result()
    expected_columns, expected_rows = run_duckdb_query(folder, duckdb_sql(name))
    actual = Counter(map(tuple, rows))
    expected = Counter(expected_rows)
    assert schema.names == expected_columns
    assert (list(expected - actual)[:3], list(actual - expected)[:3]) == ([], [])


@pytest.mark.parametrize("name", ["stored_layer_answers"])
def test_stored_layers_match_reference_sql_at_their_vat_rate(name, folder, outcomes):
    vat_replacements = {
        "1.2": "1.05",
        "0.2": "0.05",
        "/ 6": "/ 21",
        "19.95": "4.95",
        "20.05": "5.05",
    }
    vat_pattern = rf"(?:{'|'.join(map(re.escape, vat_replacements))})\b"
    _, rows, _ = outcomes[name].result()
    reference_sql = {row.question: duckdb_sql(row.question) for row in rows}
    adjusted_sql = {
        query_name: re.sub(vat_pattern, lambda match: vat_replacements[match[0]], sql)
        for query_name, sql in reference_sql.items()
    }
    assert len(adjusted_sql) == 9 and Counter(
        map(tuple, rows)
    ) == compute_duckdb_totals(folder, adjusted_sql)


@pytest.mark.parametrize("name", SORT_KEYS)
def test_reports_are_ordered_by_sort_keys(name, outcomes):
    _, rows, _ = outcomes[name].result()
    sorted_rows = list(rows)
    for key in reversed(SORT_KEYS[name].split()):
        column = key.lstrip("-")
        sorted_rows.sort(
            key=lambda row: (row[column] is not None, row[column]),
            reverse=key != column,
        )
    assert rows == sorted_rows


@pytest.mark.parametrize("name", QUERIES)
def test_result_has_expected_schema(name, outcomes):
    assert outcomes[name].result()[0].simpleString() == COLUMN_TYPES[name]


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_cartesian_products_nested_loop_joins_or_python_udfs(
    name, outcomes
):
    _, _, plan = outcomes[name].result()
    assert [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan] == []
