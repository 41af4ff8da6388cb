"""Shared SQL fragments in the DuckDB dialect."""

from shoptrail.sources.schema import FIELD_NAMES

FIELDS = ", ".join(FIELD_NAMES)

KIND = """CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids <> 'null' THEN 'order'
    WHEN pay_category_ids <> 'null' THEN 'pay' ELSE 'other' END"""
KEYWORD = """CASE WHEN search_keyword <> 'null' THEN
    nullif(regexp_replace(trim(lower(search_keyword), ' '), ' +', ' ', 'g'), '') END"""
COUNTS = """count(*) FILTER (action_type = 'click') AS click_count,
    count(*) FILTER (action_type = 'order') AS order_count, count(*) FILTER (action_type = 'pay') AS pay_count"""
ROW_COUNTS = """count(*) AS actions, count(*) FILTER (action_type = 'click') AS click_rows,
    count(*) FILTER (action_type = 'order') AS order_rows, count(*) FILTER (action_type = 'pay') AS pay_rows"""
BY_COUNTS = "click_count DESC, order_count DESC, pay_count DESC"
SESSION_WINDOW = "PARTITION BY session_id ORDER BY action_time, seq"
PERCENT = "ltrim(printf('%.2f', rate * 100), '0') || '%'"
ON_MAIN_PATH = "from_page BETWEEN 1 AND 7 AND to_page = from_page + 1"


def items(column: str) -> str:
    """Return a SQL expression that splits a comma-separated column into an array."""
    return f"""CASE WHEN {column} IS NULL OR {column} = 'null' OR regexp_full_match({column}, ',+') THEN []::VARCHAR[]
        ELSE string_split(regexp_replace({column}, ',+$', ''), ',') END"""


def try_cast_integer(column: str) -> str:
    """Return a SQL expression that casts an integer string to BIGINT, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({column}, '[+-]?[0-9]+') THEN try_cast({column} AS BIGINT) END"


def build_common_ctes(source: str = "visit_actions") -> str:
    """Build the start of a WITH clause that defines the shared CTEs over an action table."""
    return f"""
    WITH RECURSIVE actions AS (
        SELECT *, {KIND} AS action_type,
            CASE action_type WHEN 'click' THEN [click_category_id::VARCHAR]
                WHEN 'order' THEN {items("order_category_ids")} ELSE {items("pay_category_ids")} END AS categories,
            CASE WHEN action_type = 'click' AND click_product_id <> -1 THEN [click_product_id::VARCHAR]
                WHEN action_type = 'order' THEN {items("order_product_ids")}
                WHEN action_type = 'pay' THEN {items("pay_product_ids")} ELSE []::VARCHAR[] END AS products,
            CASE WHEN length(action_date) = 10 AND try_cast(action_date AS DATE)::VARCHAR = action_date
                THEN try_cast(action_date AS DATE) END AS report_date,
            CASE WHEN length(action_time) = 19 AND try_cast(action_time AS TIMESTAMP)::VARCHAR = action_time
                THEN epoch(try_cast(action_time AS TIMESTAMP))::BIGINT END AS moment
        FROM {source}),
    timed AS (SELECT * FROM actions WHERE moment IS NOT NULL),
    clicks AS (SELECT *, click_category_id AS category_id FROM actions WHERE action_type = 'click'),
    events AS (
        SELECT *, unnest(categories) AS category_id, generate_subscripts(categories, 1)::INT AS item_no FROM actions),
    ranking AS (
        SELECT row_number() OVER (ORDER BY {BY_COUNTS}, category_id)::INT AS category_rank, *
        FROM (SELECT category_id, {COUNTS} FROM events GROUP BY category_id)),
    top_ten AS (SELECT * FROM ranking WHERE category_rank <= 10),
    session_ranking AS (
        SELECT category_id,
            row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id)::INT AS session_rank,
            session_id, count(*) AS click_count
        FROM clicks GROUP BY category_id, session_id),
    top_sessions AS (
        SELECT * FROM session_ranking
        WHERE session_rank <= 10 AND category_id::VARCHAR IN (SELECT category_id FROM top_ten)),
    steps AS (
        SELECT *, page_id AS from_page, lead(page_id) OVER ({SESSION_WINDOW}) AS to_page,
            lead(seq) OVER ({SESSION_WINDOW}) AS next_seq, row_number() OVER ({SESSION_WINDOW}) AS place
        FROM actions),
    page_visits AS (SELECT page_id AS from_page, count(*) AS visits FROM actions GROUP BY page_id),
    hops AS (
        SELECT from_page || '->' || to_page AS flow, from_page, to_page, count(*) AS transitions, visits,
            count(*) / visits AS rate
        FROM steps JOIN page_visits USING (from_page) WHERE to_page IS NOT NULL GROUP BY from_page, to_page, visits)"""


COMMON_CTES = build_common_ctes()
