"""SQL (DuckDB dialect) stating the expected answers of the table jobs, used to test them."""

USER_ROWS_LATEST = """SELECT id, batch_id, nombre, email FROM shop_users WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, email DESC NULLS LAST, nombre DESC NULLS LAST) = 1"""
