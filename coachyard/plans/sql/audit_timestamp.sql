SELECT *, TIMESTAMP '2025-01-15' AS updated_at FROM ${daily_totals} WHERE arrival_date = DATE '2024-12-25'
