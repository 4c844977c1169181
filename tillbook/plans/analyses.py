"""Run an analysis or model by name against a stored warehouse.

Each one reads the smallest stored tables that have the data it needs, which avoids recomputing
marts or cleaning sources again.
"""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analyses import (
    audits,
    baskets,
    campaigns,
    estimates,
    markets,
    pricing,
    products,
    retention,
    returns,
    segments,
    trends,
)
from tillbook.errors import SettingError
from tillbook.learning import anomalies, buyers, clusters, demand, recommendations
from tillbook.plans.model import RAW
from tillbook.plans.warehouse import Warehouse
from tillbook.schemas import TABLE_SCHEMAS, column_names

Setting = bool | int | float

_BASKETS = "basket_items"

# Analysis functions, grouped by their input tables.
_ANALYSES_BY_INPUTS = {
    ("monthly_performance",): (trends.revenue_growth, trends.peak_months),
    ("country_performance",): (markets.top_markets, markets.top_international_markets),
    ("product_performance",): (products.top_products, products.product_pareto),
    ("cohort_retention",): (
        retention.early_retention,
        retention.weighted_retention,
        retention.retention_matrix,
        retention.retention_window,
    ),
    ("rfm_segments",): (
        segments.segment_summary,
        segments.segment_profile,
        segments.customer_value_points,
        segments.customer_concentration,
        segments.at_risk_customers,
        campaigns.winback_campaign_split,
        clusters.customer_clusters,
    ),
    ("rfm_segments", RAW): (segments.segments_net_of_returns,),
    (_BASKETS,): (
        baskets.product_pairs,
        baskets.frequent_baskets,
        baskets.product_families,
        baskets.product_centrality,
    ),
    (RAW,): (
        trends.like_for_like_growth,
        trends.rolling_daily_performance,
        trends.sales_cube,
        trends.revenue_bridge,
        trends.trading_hours_profile,
        markets.market_order_economics,
        markets.top_products_per_market,
        products.product_stock_classes,
        products.product_seasonality,
        products.monthly_discounts,
        pricing.price_elasticity,
        products.product_repeat_demand,
        products.product_description_history,
        segments.segment_migration,
        retention.customer_lifecycle_by_month,
        retention.cohort_lifetime_value,
        retention.second_purchase_curve,
        retention.overdue_buyers,
        returns.monthly_returns,
        returns.product_return_rates,
        returns.match_returns_to_sales,
        returns.returns_by_sale_month,
        audits.invoice_integrity_audit,
        audits.repeated_orders,
        audits.price_outlier_lines,
        estimates.approx_product_prices,
        estimates.approx_best_sellers,
        buyers.repurchase_propensity,
        buyers.customer_value_forecast,
        demand.product_demand_forecast,
        recommendations.product_recommendations,
        anomalies.unusual_invoices,
    ),
}

# Sort order overrides. By default, results are sorted ascending by all columns, left to right.
_SORT_ORDERS = {
    "peak_months": ["-revenue", "month"],
    **dict.fromkeys(
        ["top_markets", "top_international_markets"], ["-revenue", "country"]
    ),
    **dict.fromkeys(
        ["top_products", "product_pareto", "product_stock_classes"],
        ["-revenue", "product_id"],
    ),
    **dict.fromkeys(["segment_summary", "segment_profile"], ["-revenue", "segment"]),
    "at_risk_customers": ["-monetary_value", "customer_id"],
}


class Analysis(NamedTuple):
    """An analysis function and the names of its input warehouse tables."""

    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    def defaults(self) -> dict[str, Setting]:
        """Return the configurable numeric and boolean parameters with their default values."""
        params = inspect.signature(self.function).parameters.values()
        return {
            param.name: param.default
            for param in params
            if isinstance(param.default, Setting)
        }

    def order(self, result: DataFrame) -> list[Column]:
        """Return the sort expressions used to present the result."""
        return [
            F.expr(key)
            for key in _SORT_ORDERS.get(self.function.__name__, result.columns)
        ]

    def run(self, warehouse: Warehouse, /, **settings: Setting) -> DataFrame:
        """Run the analysis against a warehouse and return the sorted result."""
        result = self.unordered(warehouse, **settings)
        return result.orderBy(self.order(result))

    def unordered(self, warehouse: Warehouse, /, **settings: Setting) -> DataFrame:
        """Run the analysis without sorting, using the rules the warehouse was built with."""
        defaults = self.defaults()
        for name, value in settings.items():
            if name not in defaults or type(value) is not type(defaults[name]):
                raise SettingError(
                    f"Cannot set {name}={value!r}; the settings are {defaults}."
                )
        tables = [_read_input(warehouse, name) for name in self.inputs]
        if "rules" in inspect.signature(self.function).parameters:
            return self.function(*tables, rules=warehouse.rules(), **settings)
        return self.function(*tables, **settings)


ANALYSES = {
    function.__name__: Analysis(function, inputs)
    for inputs, functions in _ANALYSES_BY_INPUTS.items()
    for function in functions
}


def _read_input(warehouse: Warehouse, name: str) -> DataFrame:
    """Read only a table's schema columns, as extra source columns could clash with derived ones."""
    if name == _BASKETS:
        return baskets.basket_items(_read_input(warehouse, RAW), warehouse.rules())
    return warehouse.table(name).select(column_names(TABLE_SCHEMAS[name]))
