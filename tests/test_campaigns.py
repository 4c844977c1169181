"""Test campaign treatment/control assignment and evaluation."""

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import Line, create_raw_transactions
from tillbook.analyses import campaigns


def test_campaign_split_has_exact_quotas_and_is_deterministic_per_seed(spark, tmp_path):
    buyers_df = spark.range(5003).selectExpr(
        "id AS customer_id",
        "double(id) AS monetary_value",
        "id div 1000 AS m_score",
        "if(id % 10 = 9, 'Loyal', 'At Risk') AS segment",
    )

    def get_control_ids(audience_df) -> set[int]:
        return {
            row.customer_id for row in audience_df.collect() if row.arm == "control"
        }

    stored_df = campaigns.store_campaign(buyers_df, str(tmp_path), seed=1)
    strata_df = stored_df.groupBy(
        "m_score", "stratum_size", "stratum_controls", "arm"
    ).count()
    arms = [("control", 180), ("treatment", 720)]
    expected = [(m_score, 900, 180, *arm) for m_score in range(5) for arm in arms]
    assert_same_rows(collect_rows(strata_df), [*expected, (5, 3, 0, "treatment", 3)])

    control_ids = get_control_ids(stored_df)
    assert (
        get_control_ids(
            campaigns.winback_campaign_split(buyers_df.repartition(7), seed=1)
        )
        == control_ids
    )
    assert (
        120
        < len(
            get_control_ids(campaigns.winback_campaign_split(buyers_df, seed=2))
            & control_ids
        )
        < 240
    )
    assert 380 < sum(customer_id % 1000 < 500 for customer_id in control_ids) < 520


def test_evaluation_counts_distinct_buyers_from_sales_only(spark):
    arm_expr = "if(id < 80, 'treatment', 'control') AS arm"
    audience_df = spark.range(100).selectExpr("id AS customer_id", arm_expr)
    customer_ids = [*range(40), *range(8), *range(80, 85), 500, None]
    lines = [Line(customer_id=customer_id) for customer_id in customer_ids] + [
        Line("C1", customer_id=99)
    ]
    result_df = campaigns.evaluate_campaign(
        audience_df, create_raw_transactions(spark, lines)
    )
    z_score = round(0.25 / (0.45 * 0.55 * (1 / 80 + 1 / 20)) ** 0.5, 4)
    assert collect_rows(result_df) == [(80, 0.5, 6.0, 20, 0.25, 2.5, z_score)]
