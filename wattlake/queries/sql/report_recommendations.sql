-- Every column but the message.
WITH report AS (${period_report})
SELECT series_id, 1 AS ordinal, 'buy' AS code, cheapest_band AS band FROM report WHERE cheapest_band IS NOT NULL
UNION ALL SELECT series_id, 2, 'review_contracts', dearest_band FROM report WHERE dearest_band IS NOT NULL
UNION ALL SELECT series_id, 3, 'monitor', NULL FROM report
