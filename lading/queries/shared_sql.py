"""DuckDB SQL fragments shared by the queries."""

from collections.abc import Iterable

PLACE_COLUMNS_SQL = "market, order_region, order_country, order_state, order_city"

IS_REJECTED_SQL = (
    "coalesce(customer_city = 'Unknown' OR customer_state IN ('95758', '91732'), false)"
)

HAS_NULL_KEY_SQL = """(order_item_id IS NULL OR order_id IS NULL OR customer_id IS NULL
    OR product_card_id IS NULL OR category_id IS NULL OR department_id IS NULL)"""

PII_COLUMNS_SQL = "customer_email, customer_password, customer_street"

REDUNDANT_COLUMNS_SQL = """product_description, product_image, product_status, order_zipcode,
    benefit_per_order, order_item_total, order_item_product_price"""


def parse_timestamp_sql(expr: str) -> str:
    return rf"""CASE
        WHEN regexp_matches({expr}, '^0000|/0000') THEN NULL
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d\d\d\d \d\d?:\d\d')
            THEN try_strptime({expr}, '%m/%d/%Y %H:%M')
        WHEN regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"""


def strip_whitespace_sql(expr: str) -> str:
    whitespace_pattern = r"[\t-\r\x85\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def translate_place_sql(expr: str, kind: str) -> str:
    return f"""coalesce((SELECT min(english_name) FROM place_names
        WHERE kind = '{kind}' AND source_name = {expr}), {expr})"""


def null_if_nan_sql(expr: str) -> str:
    return f"if(isnan({expr}), NULL, {expr})"


def round_to_cents_sql(amount: str) -> str:
    return f"CASE WHEN isfinite({amount}) THEN {amount}::VARCHAR::DECIMAL(30, 2) ELSE 0 END"


def union_all_sql(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(queries)


def cleaned(raw: str) -> str:
    """Build a query that applies all cleaning rules to the relation ``raw``."""
    is_address_shifted = "customer_state IN ('95758', '91732')"
    return f"""
    SELECT * EXCLUDE ({PII_COLUMNS_SQL}, {REDUNDANT_COLUMNS_SQL}) REPLACE (
        {parse_timestamp_sql("order_date")} AS order_date,
        {parse_timestamp_sql("shipping_date")} AS shipping_date,
        if({is_address_shifted}, 'Unknown', customer_city) AS customer_city,
        if({is_address_shifted}, 'CA', customer_state) AS customer_state,
        if({is_address_shifted}, customer_state, customer_zipcode) AS customer_zipcode,
        coalesce(customer_lname, 'Unknown') AS customer_lname,
        {translate_place_sql(strip_whitespace_sql("order_region"), "region")} AS order_region,
        {translate_place_sql("order_country", "country")} AS order_country,
        {translate_place_sql("customer_country", "country")} AS customer_country,
        {translate_place_sql("order_city", "city")} AS order_city
    ), days_real - days_scheduled AS lead_time_deviation
    FROM {raw}"""


def first_per_key_sql(relation: str, key: str) -> str:
    return f"""SELECT * FROM {relation} WHERE {key} IS NOT NULL
        QUALIFY row_seq = min(row_seq) OVER (PARTITION BY {key})"""


def with_line_ctes(query: str, raw: str = "order_lines") -> str:
    """Wrap ``query`` with the following CTEs over the order lines in ``raw``.

    - ``cleaned``: all lines after cleaning.
    - ``placed``: cleaned lines with null geography values filled and the flags ``cancelled``,
      ``shipped``, ``on_time`` and ``flagged`` added.
    - ``geography``: the geography dimension.
    - ``keyed``: lines joined to their geography key.
    - ``accepted``: keyed lines that are not quarantined.
    - ``headers``, ``items``, ``customers``, ``products``, ``categories`` and ``departments``:
      the first accepted line per key.
    """
    coalesce_exprs = ", ".join(
        f"coalesce({name}, 'Unknown') AS {name}"
        for name in PLACE_COLUMNS_SQL.split(", ")
    )
    return f"""
WITH cleaned AS ({cleaned(raw)}),
placed AS (
    SELECT * REPLACE ({coalesce_exprs}),
        delivery_status IS NOT DISTINCT FROM 'Shipping canceled' AS cancelled,
        lead_time_deviation IS NOT NULL AND NOT cancelled AS shipped,
        shipped AND lead_time_deviation <= 0 AS on_time,
        late_delivery_risk IS NOT DISTINCT FROM 1 AS flagged
    FROM cleaned),
geography AS (
    SELECT row_number() OVER (ORDER BY min(row_seq)) AS geography_key, {PLACE_COLUMNS_SQL}
    FROM placed GROUP BY {PLACE_COLUMNS_SQL}),
keyed AS (SELECT * FROM placed JOIN geography USING ({PLACE_COLUMNS_SQL})),
accepted AS (SELECT * FROM keyed WHERE NOT {IS_REJECTED_SQL}),
headers AS ({first_per_key_sql("accepted", "order_id")}),
items AS ({first_per_key_sql("accepted", "order_item_id")}),
customers AS ({first_per_key_sql("accepted", "customer_id")}),
products AS ({first_per_key_sql("accepted", "product_card_id")}),
categories AS ({first_per_key_sql("accepted", "category_id")}),
departments AS ({first_per_key_sql("accepted", "department_id")})
SELECT * FROM ({query})"""


def connected_components_sql(edges: str) -> str:
    """Build a query that labels each ``node`` with its lowest reachable node as ``group_id``.

    ``edges`` is a relation with columns ``a`` and ``b``. It must contain every edge in both
    directions and a self-loop for each node.
    """
    return f"""
    WITH RECURSIVE reach(node, other) AS (
        SELECT a, b FROM {edges}
        UNION SELECT node, b FROM reach JOIN {edges} ON other = a)
    SELECT node, min(other) AS group_id FROM reach GROUP BY node"""
