"""Monthly consensus rankings, lookups and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.operators import consensus
from pickrank.operators.picks import count_brokers_by_month
from pickrank.queries.sql_parts import BALLOTS, RANKINGS
from pickrank.queries.trial import CURRENT_MONTH
from pickrank.sources.inputs import read_input, read_inputs


def ticker_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the brokers that recommend each ticker in each month."""
    return consensus.count_ticker_votes(read_input(spark, data_dir, "picks"))


TICKER_VOTES_SQL = f"WITH {BALLOTS}, {RANKINGS} SELECT * FROM votes"


def consensus_top_n(
    spark: SparkSession, data_dir: str, n: int = consensus.TOP_N
) -> DataFrame:
    """Return each month's `n` most recommended tickers, with ties broken by traded volume."""
    return consensus.consensus_top_n(
        *read_inputs(spark, data_dir, "picks", "liquidity"), n
    )


CONSENSUS_TOP_N_SQL = f"WITH {BALLOTS}, {RANKINGS} SELECT * FROM top_ten"


def consensus_lookup(
    spark: SparkSession, data_dir: str, month: str = CURRENT_MONTH
) -> DataFrame:
    """Return the union of the lookups for `month` and for all months, distinguished by `requested_month`."""
    rankings = consensus_top_n(spark, data_dir)
    one_month, all_months = (
        consensus.consensus_lookup(rankings, requested_month).select(
            F.lit(requested_month).alias("requested_month"), "*"
        )
        for requested_month in (month, "")
    )
    return one_month.union(all_months)


CONSENSUS_LOOKUP_SQL = f"""
WITH {BALLOTS}, {RANKINGS}
SELECT ref_month AS requested_month, ticker, votes, tiebreak_volume FROM top_ten
WHERE ref_month = '{CURRENT_MONTH}'
UNION ALL
SELECT '', ticker, votes, tiebreak_volume FROM top_ten
"""


def _build_flagged_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    picks, liquidity = read_inputs(spark, data_dir, "picks", "liquidity")
    return consensus.flag_unanimous(
        consensus.consensus_top_n(picks, liquidity), count_brokers_by_month(picks)
    )


def flag_unanimous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten, flagging tickers recommended by every broker that published that month."""
    flagged = _build_flagged_consensus(spark, data_dir)
    return flagged.select(
        "ref_month", "rank", "ticker", "votes", "broker_count", "unanimous"
    )


FLAG_UNANIMOUS_SQL = f"""
WITH {BALLOTS}, {RANKINGS}
SELECT ref_month, rank, ticker, votes, broker_count, votes = broker_count AS unanimous
FROM top_ten JOIN months USING (ref_month)
"""


def consensus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each month's top ten for display, with a unanimity label and volumes as currency."""
    return consensus.format_consensus_report(_build_flagged_consensus(spark, data_dir))


CONSENSUS_REPORT_SQL = f"""
WITH {BALLOTS}, {RANKINGS}
SELECT ref_month, '#' || rank AS position, ticker, votes,
       if(votes = broker_count, '(UNANIMIDADE)', '') AS unanimity,
       if(tiebreak_volume > 0, format('R$ {{:t.}},00', tiebreak_volume), '') AS volume_text
FROM top_ten JOIN months USING (ref_month)
"""
