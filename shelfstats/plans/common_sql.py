"""Shared common table expressions (CTEs) used to build the DuckDB SQL for each query."""

ITEMS_CTE = """
items AS (SELECT * FROM product QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY seq) = 1)"""

BOUNDS_CTE = """
bounds AS (SELECT min(date) AS first_date, max(date) AS last_date FROM product_changes),
days AS (SELECT unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS date FROM bounds)"""

FACTS_CTE = f"""{ITEMS_CTE},
facts AS (
    SELECT c.*, i.category, i.name, c.itemsoldcntshow - c.previous_sold AS units, c.price * units AS revenue
    FROM (FROM product_changes QUALIFY row_number() OVER (PARTITION BY itemid, date ORDER BY seq) = 1) c
    LEFT JOIN items i USING (itemid)
    WHERE c.itemsoldcntshow >= c.previous_sold)"""

DAILY_CTE = f"""{FACTS_CTE},
daily AS (
    SELECT date, category, count(*) AS n_items, sum(units)::BIGINT AS sales,
           coalesce(sum(revenue), 0) AS revenue, avg(price) AS avg_price,
           sum(itemsoldcntshow)::BIGINT AS sold_counter
    FROM facts WHERE category IS NOT NULL GROUP BY date, category)"""


def fill_nulls_sql(column: str) -> str:
    """Return SQL that forward-fills, then backward-fills, nulls in ``column`` for each item."""
    window_spec = "PARTITION BY itemid ORDER BY date, seq"
    return f"""coalesce(
        last_value({column} IGNORE NULLS) OVER ({window_spec} ROWS UNBOUNDED PRECEDING),
        first_value({column} IGNORE NULLS) OVER ({window_spec} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    ) AS {column}"""


PANEL_CTE = f"""{ITEMS_CTE}, {BOUNDS_CTE},
aligned AS (
    SELECT * FROM (SELECT * FROM (SELECT DISTINCT itemid FROM product_changes), days)
    LEFT JOIN product_changes USING (itemid, date)
    LEFT JOIN (SELECT itemid, category FROM items) USING (itemid)),
panel AS (
    SELECT itemid, date, count(seq) OVER (PARTITION BY itemid, date ORDER BY seq) AS change_no,
           {fill_nulls_sql("itemsoldcntshow")}, {fill_nulls_sql("price")}, {fill_nulls_sql("previous_price")},
           {fill_nulls_sql("previous_sold")}, category
    FROM aligned)"""

PAGES_CTE = """
pages AS (
    SELECT *,
           CASE WHEN status IS NULL THEN 'request_error'
                WHEN status <> 200 THEN 'http_error'
                WHEN starts_with(content_type, 'text/html') THEN 'html'
                WHEN document IS NULL THEN 'bad_json'
                WHEN json_type(document, '$.mods.listItems') = 'ARRAY' THEN 'ok'
                ELSE 'missing_items' END AS outcome,
           if(outcome = 'ok', json_array_length(document, '$.mods.listItems'), 0)::INT AS n_listings
    FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS document FROM responses))"""

LISTINGS_CTE = f"""{PAGES_CTE},
shown AS (
    SELECT batch_id, term_pos, page, pos::INT AS pos, run_date AS date, term AS category,
           listing ->> '$.itemId' AS itemid, listing ->> '$.price' AS price,
           listing ->> '$.itemSoldCntShow' AS itemsoldcntshow, listing ->> '$.name' AS name,
           if(json_type(listing, '$.inStock') = 'BOOLEAN', (listing ->> '$.inStock') = 'true', NULL) AS instock,
           listing ->> '$.discount' AS discount, listing ->> '$.ratingScore' AS ratingscore,
           listing ->> '$.review' AS review
    FROM (SELECT batch_id, term_pos, page, run_date, term, unnest(range(n_listings)) AS pos,
                 unnest(json_extract(document, '$.mods.listItems[*]')) AS listing
          FROM pages WHERE outcome = 'ok'))"""


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace from ``expr``."""
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a 64-bit integer, yielding null if it is invalid."""
    return f"try_cast(regexp_extract({trim_sql(expr)}, '^[+-]?[0-9]+$') AS BIGINT)"


def _parse_decimal_sql(expr: str) -> str:
    pattern = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
    cast_expr = f"try_cast(regexp_extract({trim_sql(expr)}, '{pattern}') AS DOUBLE)"
    return f"if(isfinite({cast_expr}), {cast_expr}, NULL)"


def parse_compat_count_sql(expr: str) -> str:
    """Return SQL that parses a sold counter in the default (compat) mode."""
    digits = f"replace(replace(replace({expr}, '.', ''), 'K sold', '00'), ' sold', '')"
    return f"if({expr} IS NULL, 0, {parse_integer_sql(digits)})"


def _build_typed_cte(cte_name: str, source: str) -> str:
    return f"""
{cte_name} AS (
    SELECT r.* EXCLUDE (itemid, price, itemsoldcntshow, discount, ratingscore, review), t.*,
           t.itemid IS NULL AS bad_itemid,
           t.price IS NULL AND coalesce(lower({trim_sql("r.price")}), 'nan') !~ '[+-]?nan' AS bad_price,
           t.itemsoldcntshow IS NULL AS bad_itemsoldcntshow, t.discount IS NULL AS bad_discount,
           t.ratingscore IS NULL
               AND coalesce(lower({trim_sql("r.ratingscore")}), 'nan') !~ '[+-]?nan' AS bad_ratingscore,
           t.review IS NULL AS bad_review,
           CASE WHEN bad_itemid THEN 'itemid' WHEN bad_price THEN 'price'
                WHEN bad_itemsoldcntshow THEN 'itemsoldcntshow' WHEN bad_discount THEN 'discount'
                WHEN bad_ratingscore THEN 'ratingscore' WHEN bad_review THEN 'review' END AS reject_reason
    FROM {source} r, LATERAL (
        SELECT {parse_integer_sql("r.itemid")} AS itemid, {_parse_decimal_sql("r.price")} AS price,
               {parse_compat_count_sql("r.itemsoldcntshow")} AS itemsoldcntshow,
               if(r.discount IS NULL, 0, {parse_integer_sql("replace(r.discount, '% Off', '')")}) AS discount,
               if(r.ratingscore = '', 0, {_parse_decimal_sql("r.ratingscore")}) AS ratingscore,
               if(r.review = '', 0, {parse_integer_sql("r.review")}) AS review) t)"""


TYPED_RAW_CTE = _build_typed_cte("typed_raw", "(SELECT DISTINCT * FROM raw_listings)")
TYPED_RAW_LISTINGS = f"{LISTINGS_CTE}, {_build_typed_cte('typed_shown', 'shown')}"

LISTING_COLUMNS = "date, category, itemid, price, itemsoldcntshow, name, instock, discount, ratingscore, review"
CHANGE_COLUMNS = "itemid, date, itemsoldcntshow, price, previous_price, previous_sold"
PAGE_ORDER = "batch_id, term_pos, page, pos"


def change_detection_cte(observations_sql: str, order_by: str) -> str:
    """Build the ``compared`` CTE: observations with their previous state and ``known`` and ``changed`` flags."""
    return f"""
compared AS (
    SELECT *, previous_sold IS NOT NULL
              AND coalesce(price <> previous_price OR itemsoldcntshow <> previous_sold, true) AS changed
    FROM (SELECT o.*, i.itemid IS NOT NULL AS known,
                 lag(o.price, 1, i.price) OVER w AS previous_price,
                 lag(o.itemsoldcntshow, 1, i.itemsoldcntshow) OVER w AS previous_sold
          FROM ({observations_sql}) o LEFT JOIN (SELECT itemid, price, itemsoldcntshow FROM items) i USING (itemid)
          WINDOW w AS (PARTITION BY o.itemid ORDER BY {order_by})))"""


OBSERVATION_CHANGE_CTES = (
    f"{ITEMS_CTE}, {change_detection_cte('SELECT DISTINCT * FROM observations', 'seq')}"
)
RESPONSE_CHANGE_CTES = f"{ITEMS_CTE}, {TYPED_RAW_LISTINGS}, {change_detection_cte('FROM typed_shown WHERE reject_reason IS NULL', PAGE_ORDER)}"


def updated_snapshot_cte(snapshot_sql: str, changes_sql: str, order_by: str) -> str:
    """Build the ``updated`` CTE: the snapshot with changes applied and a ``new_changes`` count per item."""
    return f"""
updated AS (
    SELECT p.* REPLACE (if(c.itemid IS NULL, p.price, c.price) AS price,
                        coalesce(c.itemsoldcntshow, p.itemsoldcntshow) AS itemsoldcntshow),
           coalesce(c.n, 0) AS new_changes
    FROM ({snapshot_sql}) p
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY itemid) AS n FROM ({changes_sql})
               QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY {order_by}) = n) c USING (itemid))"""
