"""Property-based tests for invariants that hold for any picks table."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from pickrank.operators.changes import portfolio_changes
from pickrank.operators.consensus import consensus_top_n
from pickrank.operators.picks import broker_coverage
from tests.helpers import make_input_df, collect_rows

PICKS = st.lists(
    st.tuples(
        st.sampled_from(["A", "a", "", None]),
        st.sampled_from(["X", "Y", "Z", "", None]),
        st.sampled_from(["2024-01", "2024-02", "2024-10", "2024-3", "", None]),
    ),
    min_size=10,
    max_size=50,
)

few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)


@few_examples
@given(picks=PICKS)
def test_reports_ignore_duplicates_and_row_order(spark, picks):
    liquidity = make_input_df(spark, "liquidity", [("Y", 5)])
    original_df = make_input_df(spark, "picks", picks)
    duplicated_df = make_input_df(spark, "picks", picks[::-1] + picks[::2])
    for report in (
        broker_coverage,
        portfolio_changes,
        lambda df: consensus_top_n(df, liquidity, n=2),
    ):
        assert collect_rows(report(duplicated_df)) == collect_rows(report(original_df))


@few_examples
@given(picks=PICKS)
def test_change_statuses_reconstruct_current_and_previous_portfolios(spark, picks):
    portfolios = defaultdict(set)
    current = defaultdict(set)
    previous = defaultdict(set)
    for broker, ticker, month in (pick for pick in picks if None not in pick):
        portfolios[broker, month].add(ticker)
    for month, broker, ticker, status in collect_rows(
        portfolio_changes(make_input_df(spark, "picks", picks))
    ):
        if status != "Saída":
            current[broker, month].add(ticker)
        if status != "Entrada":
            previous[broker, month].add(ticker)
    assert current == portfolios
    for broker, month in portfolios:
        earlier_keys = [
            key for key in portfolios if key[0] == broker and key[1] < month
        ]
        assert previous[broker, month] == (
            portfolios[max(earlier_keys)] if earlier_keys else set()
        )
