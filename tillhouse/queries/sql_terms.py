"""SQL fragments shared across queries."""

DAY = "CAST(make_timestamp(epoch_us(invoicedate)) AS DATE)"
MONTH = f"CAST(date_trunc('month', {DAY}) AS DATE)"
REVENUE = "(quantity * CAST(price AS DECIMAL(21, 2)))"
LINE_KEY = "(coalesce(invoice, '') || '_' || coalesce(stockcode, ''))"

LINE_COLUMNS = """invoice, stockcode, description, quantity, invoicedate, price, customer_id,
    country, desc_low, category, margin, profit"""

KEYED_STAGING = f"(SELECT {LINE_KEY} AS line_item_id, * FROM staging_lines)"

DEDUPED_STAGING = f"""(
    SELECT * FROM {KEYED_STAGING}
    QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY source_file, source_row) = 1
)"""

NEW_STAGED_LINES = f"""(
    SELECT line_item_id, {LINE_COLUMNS} FROM {DEDUPED_STAGING}
    WHERE line_item_id NOT IN (SELECT line_item_id FROM core_lines)
)"""

PURCHASES = """(
    SELECT * FROM core_lines
    WHERE invoicedate IS NOT NULL AND quantity > 0 AND customer_id <> 'Unknown'
)"""
