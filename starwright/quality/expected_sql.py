"""Independent DuckDB reference queries used to test each data-quality report and audit."""

from starwright.campaign import expected_sql as campaign
from starwright.campaign.feeds import CONTACTS
from starwright.functions import expected_sql as sql
from starwright.plans.expected_sql import classified_lines
from starwright.sales import expected_sql as sales
from starwright.sales.feeds import ORDER_ITEMS, ORDERS


def _union_all(queries) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


LOAD_COUNTS = _union_all(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("stg_orders", "stg_order_items", "stg_contacts")
)
REJECTED_LINES = _union_all(
    f"""SELECT '{feed.name}' AS feed, file_id, NULL::VARCHAR AS file_name, line_no,
        received_at, text AS line_text
    FROM ({classified_lines(feed)}) WHERE outcome = 'rejected'"""
    for feed in (ORDERS, ORDER_ITEMS, CONTACTS)
)
PREVIEW = f"""
    SELECT row_number() OVER (ORDER BY loaded_at, {campaign.ascending(campaign.TEXTS)})::INTEGER
        AS row_no, *
    FROM stg_contacts QUALIFY row_no <= 10"""
STAGE_RECONCILIATION = _union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS staged_rows,
        count(*) - count({key}) AS blank_key_rows,
        count({key}) - count(DISTINCT {key}) AS superseded_rows,
        count(DISTINCT {key}) - (SELECT count(*) FROM ({clean_query})) AS invalid_rows,
        (SELECT count(*) FROM ({clean_query})) AS clean_rows
    FROM {table}"""
    for table, key, clean_query in [
        ("stg_orders", sql.filled("order_id"), sales.CLEAN_ORDERS),
        ("stg_order_items", sql.filled("order_item_id"), sales.CLEAN_ORDER_ITEMS),
        ("stg_contacts", f"[{campaign.TEXTS}]", campaign.CLEAN_CONTACTS),
    ]
)
KEY_CONFLICTS = _union_all(
    f"""SELECT '{feed.staging_table}' AS table_name, key_value,
        if(key_value IS NULL, 'missing', 'duplicate') AS violation, count(*) AS row_count,
        count(DISTINCT content) AS versions,
        count(DISTINCT content) FILTER (is_latest) AS latest_versions
    FROM (SELECT {sql.filled(feed.key)} AS key_value, [{", ".join(feed.columns[1:])}] AS content,
            loaded_at = max(loaded_at) OVER (PARTITION BY key_value) AS is_latest
          FROM {feed.staging_table})
    GROUP BY key_value HAVING key_value IS NULL OR count(*) > 1"""
    for feed in (ORDERS, ORDER_ITEMS)
)

_CALL_INTEGER_COLUMNS = {
    "edad": "age",
    "duracion_segundos": "duration",
    "campana_actual_contactos": "campaign",
    "pdays_original": "pdays",
    "contactos_previos": "previous",
}
_CALL_DECIMAL_COLUMNS = {
    "tasa_var_empleo": "emp_var_rate",
    "indice_precios_consumidor": "cons_price_idx",
    "indice_confianza_consumidor": "cons_conf_idx",
    "tasa_euribor_3m": "euribor3m",
    "numero_empleados": "nr_employed",
}


def _column_rules():
    """Yield (table, column, rule name, violation predicate) for each validation rule."""
    for feed in (ORDERS, ORDER_ITEMS, CONTACTS):
        for field in feed.fields:
            yield feed.staging_table, field.name, "too_long", f"len({field.name}) > {field.width}"
    required_columns = {
        "stg_orders": ["order_id", "order_date"],
        "stg_order_items": ["order_item_id", "order_id"],
    }
    for table, columns in required_columns.items():
        for column in columns:
            yield table, column, "required", f"{sql.filled(column)} IS NULL"
    for column in ("signup_date", "order_date"):
        is_malformed = f"{sql.filled(column)} IS NOT NULL AND {sql.day(column)} IS NULL"
        yield "stg_orders", column, "malformed", is_malformed
    numeric_columns = [
        ("stg_orders", "discount_pct", sql.PERCENT_SHAPE, sql.percent("discount_pct")),
        (
            "stg_order_items",
            "quantity",
            sql.INTEGER_SHAPE,
            sales.ORDER_ITEM_COLUMNS["quantity"],
        ),
        (
            "stg_order_items",
            "unit_price",
            sql.DECIMAL_SHAPE,
            sql.decimal("unit_price", 10, 2),
        ),
    ]
    for pattern, column_mapping in [
        (sql.INTEGER_SHAPE, _CALL_INTEGER_COLUMNS),
        (sql.DECIMAL_SHAPE, _CALL_DECIMAL_COLUMNS),
    ]:
        for clean_name, column in column_mapping.items():
            numeric_columns.append(
                ("stg_contacts", column, pattern, campaign.CONTACT_COLUMNS[clean_name])
            )
    for table, column, pattern, parsed_value in numeric_columns:
        text = (
            sql.bare_percent(column)
            if pattern == sql.PERCENT_SHAPE
            else sql.trimmed(column)
        )
        matches_pattern = sql.shaped(text, pattern)
        yield table, column, "malformed", f"{sql.filled(column)} IS NOT NULL AND NOT {matches_pattern}"
        yield table, column, "out_of_range", f"{matches_pattern} AND {parsed_value} IS NULL"


COLUMN_VIOLATIONS = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
        count(*) AS violations FROM {table} WHERE {predicate}"""
    for table, column, rule, predicate in _column_rules()
)
COLLATED_DUPLICATES = f"""
    SELECT * EXCLUDE (alike),
        count(DISTINCT [{campaign.TEXTS}]) OVER (PARTITION BY alike) AS spellings,
        count(*) OVER (PARTITION BY alike) AS row_count
    FROM (SELECT *, [{", ".join(map(sql.collated, CONTACTS.columns))}] AS alike FROM stg_contacts)
    QUALIFY spellings > 1 AND 1 = row_number()
        OVER (PARTITION BY alike ORDER BY loaded_at DESC, {campaign.ascending(campaign.TEXTS)})"""

_IMPUTED_EMAIL_COUNT = "count(*) FILTER (ends_with(email, '@sindatos.com'))"
IMPUTED_EMAILS = sales.over_star(
    f"""
    FROM (SELECT count(*) AS total_clean_orders, {_IMPUTED_EMAIL_COUNT} AS emails_imputados FROM orders)
    POSITIONAL JOIN
        (SELECT count(*) AS total_customers, {_IMPUTED_EMAIL_COUNT} AS customers_imputed FROM customers)"""
)
UNKNOWN_JOBS = campaign.over_star("""
    SELECT trabajo, count(*) AS row_count FROM contacts GROUP BY ALL
    HAVING trabajo = 'Sin Información'""")
SENTINEL_RANGES = campaign.over_star("""
    SELECT es_cliente_nuevo, count(*) AS row_count, min(pdays_original) AS pdays_min,
        max(pdays_original) AS pdays_max
    FROM contacts GROUP BY ALL""")
TARGET_MAPPING = campaign.over_star(
    "SELECT y_original, es_conversion, count(*) AS row_count FROM contacts GROUP BY ALL"
)
CONTACT_RECODES = f"""
    SELECT 'target' AS check_name, y_original AS label, es_conversion AS flag, row_count
    FROM ({TARGET_MAPPING})
    UNION ALL BY NAME
    SELECT 'never_contacted' AS check_name, * RENAME (es_cliente_nuevo AS flag)
    FROM ({SENTINEL_RANGES})
    UNION ALL BY NAME
    SELECT 'unknown_job' AS check_name, * RENAME (trabajo AS label) FROM ({UNKNOWN_JOBS})"""


def _foreign_key_check(table_name: str, child: str, column: str, parent: str) -> str:
    is_orphan = (
        f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent})"
    )
    return f"""
        SELECT '{table_name}' AS child_table, '{column}' AS child_column, count(*) AS child_rows,
            count(*) - count({column}) AS null_references, count(*) FILTER (orphan) AS orphan_rows,
            count(DISTINCT {column}) FILTER (orphan) AS orphan_keys
        FROM (SELECT {column}, {is_orphan} AS orphan FROM {child})"""


_SALES_FOREIGN_KEY_CHECKS = [
    _foreign_key_check("clean_order_items", "items", "order_id", "orders"),
    _foreign_key_check("fact_sales", "fact", "customer_id", "customers"),
    _foreign_key_check("fact_sales", "fact", "product_id", "products"),
    _foreign_key_check("fact_sales", "fact", "date_id", "days"),
]
_CAMPAIGN_FOREIGN_KEY_CHECKS = [
    _foreign_key_check("fact_contacts", "fact", "cliente_id", "profiles"),
    _foreign_key_check("fact_contacts", "fact", "campana_id", "campaigns"),
    _foreign_key_check("fact_contacts", "fact", "contexto_id", "contexts"),
    _foreign_key_check(
        "fact_contacts", "fact", "fecha_id", "range(1, 13) AS months(fecha_id)"
    ),
]
FOREIGN_KEYS = _union_all(
    [
        sales.over_star(_union_all(_SALES_FOREIGN_KEY_CHECKS)),
        campaign.over_star(_union_all(_CAMPAIGN_FOREIGN_KEY_CHECKS)),
    ]
)

_LOST_SALES = """
    SELECT 'clean_orders' AS table_name, order_id AS row_id, 'no_lines' AS reason
    FROM orders ANTI JOIN items USING (order_id)
    UNION ALL
    SELECT 'clean_order_items', order_item_id,
        CASE WHEN order_date IS NULL THEN 'no_order'
            WHEN customer_id IS NULL THEN 'null_customer' ELSE 'null_product' END
    FROM items LEFT JOIN orders USING (order_id) ANTI JOIN lines USING (order_item_id)"""
_LOST_CALLS = f"""
    SELECT 'clean_contacts', contacto_id::VARCHAR,
        CASE WHEN cliente_id IS NULL THEN 'null_profile'
            WHEN campana_id IS NULL THEN 'null_campaign'
            WHEN contexto_id IS NULL THEN 'null_context' ELSE 'unknown_month' END
    FROM contacts NATURAL LEFT JOIN profiles NATURAL LEFT JOIN campaigns NATURAL LEFT JOIN contexts
    ANTI JOIN calls USING (contacto_id)"""
ROWS_LOST_IN_JOINS = _union_all(
    [sales.over_star(_LOST_SALES), campaign.over_star(_LOST_CALLS)]
)

_ORDER_COUNT = "count(DISTINCT order_id)"
_AVG_ORDER_VALUE = sql.ratio("sum(net_revenue)", _ORDER_COUNT)
_VOID_PERCENT = sql.ratio(
    f"100 * {_ORDER_COUNT} FILTER (NOT {sales.VALID})", _ORDER_COUNT
)
_CONVERSION_PERCENT = sql.ratio("100 * sum(es_conversion)", "count(*)")
_SALES_KPI_COMPARISON = _union_all(
    f"""SELECT '{metric}' AS metric,
        (SELECT {agg_expr} FROM fact WHERE {predicate})::DECIMAL(38, 2) AS kpi,
        (SELECT {agg_expr} FROM lines)::DECIMAL(38, 2) AS card"""
    for metric, agg_expr, predicate in [
        ("net_revenue", "sum(net_revenue)", "true"),
        ("orders", _ORDER_COUNT, sales.VALID),
        ("order_value", _AVG_ORDER_VALUE, sales.VALID),
        ("cancellation_pct", _VOID_PERCENT, "true"),
    ]
)
_CAMPAIGN_KPI_COMPARISON = _union_all(
    f"SELECT '{metric}', ({agg_expr})::DECIMAL(38, 2) AS kpi, coalesce(kpi, 0) FROM calls"
    for metric, agg_expr in [
        ("contacts", "count(*)"),
        ("conversions", "sum(es_conversion)"),
        ("conversion_pct", _CONVERSION_PERCENT),
    ]
)
KPI_RECONCILIATION = f"""
    SELECT metric, kpi AS kpi_value, card AS dashboard_value, card - kpi AS difference,
        card IS NOT DISTINCT FROM kpi AS agrees
    FROM ({_union_all([sales.over_star(_SALES_KPI_COMPARISON), campaign.over_star(_CAMPAIGN_KPI_COMPARISON)])})"""


def _audit(table: str, rules: dict[str, str], columns: dict[str, str]) -> str:
    return _union_all(
        f"""SELECT '{clean_name}' AS column_name, {staged_name} AS staged_value,
            ({rules[clean_name]})::VARCHAR AS clean_value, count(*) AS row_count
        FROM {table} GROUP BY 2, 3""" for clean_name, staged_name in columns.items()
    )


def _audit_orders(*columns: str) -> str:
    return _audit("stg_orders", sales.ORDER_COLUMNS, dict(zip(columns, columns)))


def _audit_order_items(*columns: str) -> str:
    return _audit(
        "stg_order_items", sales.ORDER_ITEM_COLUMNS, dict(zip(columns, columns))
    )


def _audit_contacts(**columns: str) -> str:
    return _audit("stg_contacts", campaign.CONTACT_COLUMNS, columns)


KEYED_ORDER_ITEMS = f"""
    FROM (SELECT * REPLACE ({sql.filled("order_item_id")} AS order_item_id,
            {sql.filled("order_id")} AS order_id) FROM stg_order_items)
    WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL"""
LATEST_ORDERS = sales.latest_of("stg_orders", "order_id", sales.ORDER_COLUMNS)
DATED_ORDERS = f"FROM ({LATEST_ORDERS}) WHERE {sql.day('order_date')} IS NOT NULL"
POSITIVE_ORDER_ITEMS = f"""
    FROM ({sales.latest_of("stg_order_items", "order_item_id", sales.ORDER_ITEM_COLUMNS)})
    WHERE {sales.ORDER_ITEM_COLUMNS["quantity"]} > 0"""
NORMALISED_TEXTS = _union_all(
    [
        _audit_orders("customer_id", "country", "status"),
        _audit_order_items("product_id", "product_name"),
    ]
)
CAPITALISED_TEXTS = _audit_orders("first_name", "last_name", "city")
EMAILS = _audit_orders("email")
DEFAULT_LABELS = _union_all(
    [_audit_orders("segment", "status"), _audit_order_items("category")]
)
DATES = _audit_orders("signup_date", "order_date")
DISCOUNTS = _audit_orders("discount_pct")
QUANTITIES_AND_PRICES = _audit_order_items("quantity", "unit_price")
CLIENT_LABELS = _audit_contacts(
    trabajo="job",
    estado_civil="marital",
    nivel_educativo="education",
    tiene_credito_default="default_credito",
    tiene_hipoteca="housing",
    tiene_prestamo_personal="loan",
)
DAYS_SINCE_CONTACT = _audit_contacts(
    es_cliente_nuevo="pdays", dias_desde_ultimo_contacto="pdays"
)
OUTCOMES = _audit_contacts(es_conversion="y")
CALL_NUMBERS = _audit_contacts(**_CALL_INTEGER_COLUMNS, **_CALL_DECIMAL_COLUMNS)
BANDS = _audit(
    "stg_contacts",
    {
        "grupo_etario": campaign.age_band(campaign.CONTACT_COLUMNS["edad"]),
        "categoria_duracion_llamada": campaign.duration_band(
            campaign.CONTACT_COLUMNS["duracion_segundos"]
        ),
    },
    {"grupo_etario": "age", "categoria_duracion_llamada": "duration"},
)
