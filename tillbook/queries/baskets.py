"""Market basket analysis and co-purchase graph queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analyses import baskets
from tillbook.queries.inputs import load_cleaned_lines
from tillbook.queries.vocabulary import LINE_CTES

BASKET_ITEMS_SQL = f"{LINE_CTES} SELECT DISTINCT invoice_id, product_id FROM goods"


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their confidence and lift."""
    return baskets.product_pairs(
        baskets.basket_items(load_cleaned_lines(spark, data_dir))
    )


PRODUCT_PAIRS_SQL = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM ({BASKET_ITEMS_SQL})
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) / a.orders AS confidence_a_to_b, count(*) / b.orders AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT invoice_id) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 3"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as bundle candidates."""
    return baskets.frequent_baskets(
        baskets.basket_items(load_cleaned_lines(spark, data_dir))
    )


def _extend_itemsets_sql(itemsets_cte: str) -> str:
    return f"""
    SELECT invoice_id, list_append(products, product_id) AS products
    FROM {itemsets_cte} s JOIN items USING (invoice_id) WHERE product_id > s.products[-1]
    QUALIFY count(*) OVER (PARTITION BY s.products, product_id) >= (SELECT needed FROM totals)"""


FREQUENT_BASKETS_SQL = f"""
WITH items AS ({BASKET_ITEMS_SQL}),
totals AS (
    SELECT count(DISTINCT invoice_id) AS baskets, greatest(5, (baskets + 499) // 500) AS needed
    FROM items
),
singles AS (SELECT invoice_id, [product_id] AS products FROM items),
pairs AS ({_extend_itemsets_sql("singles")}),
triples AS ({_extend_itemsets_sql("pairs")}),
quadruples AS ({_extend_itemsets_sql("triples")})
SELECT products, len(products)::INT AS set_size, count(*) AS shared_orders,
    count(*) / (SELECT baskets FROM totals) AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples) GROUP BY products"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merchandise into families: the connected components of strong co-purchase edges."""
    return baskets.product_families(
        baskets.basket_items(load_cleaned_lines(spark, data_dir))
    )


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM ({PRODUCT_PAIRS_SQL}) WHERE 10 * shared_orders >= orders_a + orders_b - shared_orders
),
reach AS (
    SELECT product_id, product_id AS origin FROM ({BASKET_ITEMS_SQL})
    UNION SELECT other, origin FROM reach JOIN links USING (product_id) WHERE origin < other
)
SELECT product_id, min(origin) AS family_id,
    count(*) OVER (PARTITION BY min(origin)) AS family_size,
    (SELECT count(*) FROM links WHERE links.product_id = reach.product_id) AS links
FROM reach GROUP BY product_id"""


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return baskets.product_centrality(
        baskets.basket_items(load_cleaned_lines(spark, data_dir))
    )
