"""DuckDB reference SQL for the fraud features. Model scores are tested on held-out rows."""

from ledgersieve.plans.inputs_sql import WITH_RESULTS

FRAUD_FEATURES = f"""{WITH_RESULTS}
SELECT ingest_seq,
    list_contains(hits, 'RG-003') AS new_busy,
    list_contains(hits, 'RG-004') AS unapproved_currency,
    list_contains(hits, 'RG-005') AS risky_country,
    coalesce(hour(v_time) IN (2, 3, 4), false) AS night,
    new_busy::INT + unapproved_currency::INT + risky_country::INT + night::INT AS signal_count,
    hour(v_time)::INT AS hour_utc,
    CASE WHEN isfinite(amount) AND amount > 0 THEN ln(1 + amount) END AS log_amount,
    CASE WHEN account_id IS NOT NULL AND v_time IS NOT NULL THEN count(*) OVER (
        PARTITION BY account_id ORDER BY v_time
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) END AS prior_tx_24h,
    is_flagged
FROM results
"""
