"""Repurchase propensity and spend forecasts per buyer for the next period.

Both models train on point-in-time snapshots across the full history. At each earlier cutoff,
features come from the buyer's prior purchases and the time of year, and labels come from the next
period, which ends before the holdout. Predictions use the same features as of the holdout's start.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from tillbook.functions.expressions import with_columns, named
from tillbook.functions.money import exact, round_money, total
from tillbook.learning.holdout import HOLDOUT_DAYS, explode_cutoffs, with_holdout_day
from tillbook.model.lines import customer_sales
from tillbook.storage.scratch import materialize, stage

MEMORY_DAYS = 180
REGULARIZATION = 1e-3

_IS_TRAINING = "periods_back > 0"
_FEATURES = (
    "recency_days",
    "tenure_days",
    "purchase_days",
    "recent_purchase_days",
    "spend / purchase_days",
    "recency_days * purchase_days / tenure_days",
)


def buyer_snapshots(lines: DataFrame, days: int, backtest: bool) -> DataFrame:
    """Build one row per buyer and cutoff, with pre-cutoff ``features`` and post-cutoff outcomes.

    ``periods_back`` is 0 for holdout rows and positive for training rows.
    """
    purchases = materialize(
        with_holdout_day(customer_sales(lines), lines, days if backtest else 0)
        .groupBy("customer_id", "holdout_day")
        .agg(*named(revenue="sum(revenue)"))
    )
    purchases = explode_cutoffs(purchases, "holdout_day", days)
    history_filter = "FILTER (WHERE at < 0)"
    in_label_window = f"at BETWEEN 0 AND {days - 1}"
    snapshots = (
        with_columns(purchases, at=f"holdout_day + periods_back * {days}L")
        .groupBy("customer_id", "periods_back")
        .agg(
            *named(
                recency_days=f"-max(at) {history_filter}",
                tenure_days="-min(at)",
                purchase_days=f"count(*) {history_filter}",
                recent_purchase_days=f"sum({exact(f'exp(at / {MEMORY_DAYS})')}) {history_filter}",
                spend=f"sum(revenue) {history_filter}",
                prior_revenue=round_money(
                    total(f"if(at BETWEEN -{days} AND -1, revenue, 0)")
                ),
                actual_revenue=round_money(total(f"if({in_label_window}, revenue, 0)")),
                repurchased=f"bool_or({in_label_window})",
            )
        )
        .filter("purchase_days > 0")
    )
    log_features = ", ".join(f"log1p({feature})" for feature in _FEATURES)
    season_angle = f"2 * pi() * periods_back * {days} / 365.25D"
    return stage(
        with_columns(
            snapshots,
            features=f"array({log_features}, sin({season_angle}), cos({season_angle}))",
        )
    )


def repurchase_propensity(
    lines: DataFrame, days: int = HOLDOUT_DAYS, backtest: bool = True
) -> DataFrame:
    """Return each existing buyer's holdout repurchase ``probability`` and the actual outcome."""
    scored = _with_repurchase_probability(
        buyer_snapshots(lines, days, backtest)
    ).filter(f"NOT {_IS_TRAINING}")
    return scored.selectExpr(
        "customer_id",
        "recency_days",
        "repurchased",
        "round(probability, 6) AS probability",
    )


def customer_value_forecast(
    lines: DataFrame, days: int = HOLDOUT_DAYS, backtest: bool = True
) -> DataFrame:
    """Return each existing buyer's holdout ``predicted_revenue``, with prior and actual revenue.

    Spend is zero-inflated and right-skewed, so this uses a two-part model: the repurchase
    probability multiplied by the expected spend given a purchase.
    """
    snapshots = buyer_snapshots(lines, days, backtest)
    prediction_columns = named(
        predicted_revenue=round_money(f"probability * {_expected_spend(snapshots)}")
    )
    scored = _with_repurchase_probability(snapshots).filter(f"NOT {_IS_TRAINING}")
    return scored.select(
        "customer_id", "prior_revenue", "actual_revenue", *prediction_columns
    )


def _with_repurchase_probability(snapshots: DataFrame) -> DataFrame:
    """Add ``probability`` by logistic regression, or a smoothed base rate if a class is missing."""
    training = with_columns(snapshots.filter(_IS_TRAINING), label="double(repurchased)")
    num_examples, num_positives = training.selectExpr(
        "count(*)", "count_if(repurchased)"
    ).first()
    if not 0 < num_positives < num_examples:
        return with_columns(
            snapshots, probability=f"{num_positives + 1} / {num_examples + 2}"
        )
    model = LogisticRegression(regParam=REGULARIZATION).fit(_with_vectors(training))
    return with_columns(
        snapshots, probability=f"1 / (1 + exp(-{_linear_predictor(model)}))"
    )


def _expected_spend(snapshots: DataFrame) -> str:
    """Return SQL for the expected spend of a repeat buyer, fitted by log-normal regression.

    Falls back to historical spend per purchase day if the training data has no repeat buyers.
    """
    repeat_buyers = snapshots.filter(f"{_IS_TRAINING} AND actual_revenue > 0")
    if repeat_buyers.isEmpty():
        return "double(spend) / purchase_days"
    training = _with_vectors(with_columns(repeat_buyers, label="ln(actual_revenue)"))
    model = LinearRegression(regParam=REGULARIZATION).fit(training)
    variance = round(model.summary.meanSquaredError, 9)
    return f"exp({_linear_predictor(model)} + {variance / 2!r}D)"


def _with_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def _linear_predictor(model: LogisticRegressionModel | LinearRegressionModel) -> str:
    weights = model.coefficients.toArray().tolist()
    terms = (f"{weight!r}D * features[{i}]" for i, weight in enumerate(weights))
    return f"({model.intercept!r}D + {' + '.join(terms)})"
