import pytest

from ratefold.operators.reports import duplicate_lines, preview
from tests.inputs import lines_df

SAME, OTHER = "10/01/2024;1;A;USD;1,0;1,0;1,0;1,0", "10/01/2024;2;A;EUR;1,0;1,0;1,0;1,0"


@pytest.mark.parametrize(
    ("report", "rows"),
    [(duplicate_lines, {(1, 1, 2), (2, 2, 6)}), (preview, {(1, 1), (1, 2), (1, 3), *((2, k) for k in range(1, 6))})],
)
def test_lines_are_dealt_by_file_before_they_are_compared(spark, report, rows):
    found = report(lines_df(spark, {1: [SAME, OTHER, SAME], 2: [OTHER, *[SAME] * 6]}))
    names = ["fetch_id", "first_line_no", "copies"] if report is duplicate_lines else ["fetch_id", "line_no"]
    assert {tuple(r) for r in found.select(*names).collect()} == rows
    before_shuffle = found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(fetch_id")[-1]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle and "Window" not in before_shuffle
