"""A/B testing of win-back campaigns for the at-risk segment: arm assignment and evaluation."""

from pyspark.sql import DataFrame

from tillbook.analyses.segments import filter_at_risk
from tillbook.functions.expressions import with_columns, named
from tillbook.functions.money import money_per, ratio, total
from tillbook.model.lines import customer_sales
from tillbook.operators.ranking import with_position
from tillbook.storage.versions import VersionStore


def winback_campaign_split(
    rfm: DataFrame, seed: int = 0, control_one_in: int = 5
) -> DataFrame:
    """Split at-risk customers into treatment and control, with an exact quota per monetary score.

    Each stratum is ordered by a seeded hash of the customer ID and its first rows go to control,
    so sampling is uniform but deterministic across runs and retries with the same seed.
    """
    audience = filter_at_risk(rfm).select("customer_id", "monetary_value", "m_score")
    hashed = with_columns(audience, ticket=f"xxhash64({int(seed)}L, customer_id)")
    control_size = f"group_size div {control_one_in}"
    return with_position(hashed, ["ticket", "customer_id"], ["m_score"]).select(
        *audience.columns,
        *named(
            stratum_size="group_size",
            stratum_controls=control_size,
            arm=f"if(position <= {control_size}, 'control', 'treatment')",
        ),
    )


def store_campaign(rfm: DataFrame, path: str, seed: int = 0) -> DataFrame:
    """Publish the audience split for the campaign and its evaluation; return the stored copy."""
    audience = winback_campaign_split(rfm, seed)
    with VersionStore(rfm.sparkSession, path).publish() as version_dir:
        audience.write.parquet(version_dir)
    return rfm.sparkSession.read.schema(audience.schema).parquet(version_dir)


def evaluate_campaign(audience: DataFrame, campaign_lines: DataFrame) -> DataFrame:
    """Return one row comparing treatment and control on cleaned lines from the campaign period.

    ``z_score`` is the pooled two-proportion z-test statistic for the conversion rates. An absolute
    value above about 2 indicates a significant difference. It is null if an arm is empty or all
    customers have the same conversion outcome.
    """
    spend = (
        customer_sales(campaign_lines)
        .groupBy("customer_id")
        .agg(*named(spent="sum(revenue)"))
    )
    agg_exprs, rates, inverse_sizes = {}, [], []
    for arm in ("treatment", "control"):
        arm_size = f"count_if(arm = '{arm}')"
        arm_spend = f"if(arm = '{arm}', spent, NULL)"
        agg_exprs[f"{arm}_customers"] = arm_size
        agg_exprs[f"{arm}_conversion"] = ratio(f"count({arm_spend})", arm_size)
        agg_exprs[f"{arm}_revenue_per_customer"] = money_per(total(arm_spend), arm_size)
        rates.append(f"try_divide(count({arm_spend}), {arm_size})")
        inverse_sizes.append(f"try_divide(1, {arm_size})")
    standard_error = (
        f"sqrt(var_pop(int(spent IS NULL)) * ({' + '.join(inverse_sizes)}))"
    )
    z_score = f"round(try_divide({' - '.join(rates)}, {standard_error}), 4)"
    return audience.join(spend, "customer_id", "left").agg(
        *named(**agg_exprs, z_score=z_score)
    )
