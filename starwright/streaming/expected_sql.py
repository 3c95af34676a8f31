"""Independent DuckDB reference queries for testing the final results of the staging streams.

The other streams produce the same result as a batch query and reuse its reference SQL.
"""

from starwright.campaign.feeds import CONTACTS
from starwright.functions.expected_sql import day, filled
from starwright.plans.expected_sql import classified_lines
from starwright.sales.feeds import ORDER_ITEMS, ORDERS

LOAD_LOG = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS feed, file_id, max(received_at) AS loaded_at,
        count(*) AS total_lines,
        count(*) FILTER (outcome = 'skipped') AS skipped_lines,
        count(*) FILTER (outcome = 'rejected') AS rejected_lines,
        count(*) FILTER (outcome = 'staged') AS staged_rows
    FROM ({classified_lines(feed)}) GROUP BY file_id"""
    for feed in (ORDERS, ORDER_ITEMS, CONTACTS)
)

DAILY_LOAD_QUALITY = f"""
    SELECT loaded_at::DATE AS load_date, count(*) AS staged_rows,
        count(*) - count({filled("order_id")}) AS blank_key_rows,
        count(*) - count({filled("email")}) AS blank_email_rows,
        count(*) - count({day("order_date")}) AS bad_date_rows,
        max(loaded_at::DATE - {day("order_date")})::INTEGER AS max_delay_days
    FROM stg_orders GROUP BY ALL"""
