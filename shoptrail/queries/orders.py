"""Queries for orders, products and affinity analysis."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import affinity, orders, products
from shoptrail.queries.sql_terms import COMMON_CTES
from shoptrail.sources.tables import read_actions


def order_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each ordered product to the user's last click on it within a seven-day lookback window."""
    return orders.order_click_attribution(read_actions(spark, data_dir))


ORDER_CLICK_ATTRIBUTION_SQL = f"""{COMMON_CTES},
    listed AS (SELECT DISTINCT seq, user_id, session_id, moment, action_type, unnest(products) AS product_id FROM timed)
    SELECT bought.seq AS order_seq, bought.product_id, seen.seq AS click_seq,
        bought.moment - seen.moment AS lag_seconds, bought.session_id = seen.session_id AS same_session
    FROM (SELECT * FROM listed WHERE action_type = 'order' AND product_id <> '') AS bought
    LEFT JOIN (SELECT * FROM listed WHERE action_type = 'click') AS seen
        ON seen.user_id = bought.user_id AND seen.product_id = bought.product_id
        AND seen.moment BETWEEN bought.moment - 604800 AND bought.moment
    QUALIFY row_number() OVER (
        PARTITION BY bought.seq, bought.product_id ORDER BY seen.moment DESC, seen.seq DESC) = 1"""


def order_payment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of orders paid within a day and the mean payment delay per category."""
    return orders.order_payment_delays(read_actions(spark, data_dir))


ORDER_PAYMENT_DELAYS_SQL = f"""{COMMON_CTES},
    listed AS (SELECT DISTINCT seq, user_id, moment, action_type, category_id FROM events WHERE moment IS NOT NULL),
    delays AS (
        SELECT bought.seq, bought.category_id, min(paid.moment - bought.moment) AS delay
        FROM (SELECT * FROM listed WHERE action_type = 'order') AS bought
        LEFT JOIN (SELECT * FROM listed WHERE action_type = 'pay') AS paid
            ON paid.user_id = bought.user_id AND paid.category_id = bought.category_id
            AND paid.moment BETWEEN bought.moment AND bought.moment + 86400
        GROUP BY ALL)
    SELECT category_id, count(*) AS orders_placed, count(delay) AS orders_paid,
        (orders_placed - orders_paid) / orders_placed AS abandon_rate, avg(delay) AS mean_delay_seconds
    FROM delays GROUP BY category_id"""


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return affinity.products_ordered_together(read_actions(spark, data_dir))


PRODUCTS_ORDERED_TOGETHER_SQL = f"""{COMMON_CTES},
    baskets AS (
        SELECT *, count(*) OVER (PARTITION BY product) AS orders
        FROM (SELECT DISTINCT seq, unnest(products) AS product FROM actions WHERE action_type = 'order')
        WHERE product <> '')
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_both, a.orders AS orders_a,
        b.orders AS orders_b, count(*) * (SELECT count(DISTINCT seq) FROM baskets) / (a.orders * b.orders) AS lift
    FROM baskets AS a JOIN baskets AS b ON a.seq = b.seq AND a.product < b.product
    GROUP BY a.product, b.product, a.orders, b.orders HAVING count(*) >= 2"""


def category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten matches by Jaccard similarity of the sessions that clicked them."""
    return affinity.category_audience_overlap(read_actions(spark, data_dir))


CATEGORY_AUDIENCE_OVERLAP_SQL = f"""{COMMON_CTES},
    audiences AS (
        SELECT *, count(*) OVER (PARTITION BY category_id) AS size
        FROM (SELECT DISTINCT category_id, session_id FROM clicks)),
    pairs AS (
        SELECT a.category_id, b.category_id AS other_category_id, count(*) AS shared_sessions,
            count(*) / (a.size + b.size - count(*)) AS jaccard
        FROM audiences AS a JOIN audiences AS b ON a.session_id = b.session_id AND a.category_id <> b.category_id
        GROUP BY a.category_id, b.category_id, a.size, b.size)
    SELECT category_id,
        row_number() OVER (PARTITION BY category_id ORDER BY jaccard DESC, other_category_id)::INT AS overlap_rank,
        * EXCLUDE (category_id)
    FROM pairs QUALIFY overlap_rank <= 10"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the category itemsets that appear in at least 0.2% of orders."""
    return affinity.frequent_category_sets(read_actions(spark, data_dir))


def product_click_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the click graph."""
    return products.product_click_rank(read_actions(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products browsed together and compare them with the shop's categories."""
    return products.product_communities(read_actions(spark, data_dir))
