"""Candidate fraud features, with no leakage from labels or later transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersieve.functions import clock, money
from ledgersieve.functions.sql import named
from ledgersieve.operators import rules
from ledgersieve.operators.normalize import typed, with_typed_values
from ledgersieve.operators.period import ONE_DAY
from ledgersieve.operators.recent_counts import with_recent_count
from ledgersieve.policy import SHIPPED, Policy
from ledgersieve.schema import ARRIVAL_ORDER


def build_risk_indicators(policy: Policy = SHIPPED) -> dict[str, str]:
    """Build SQL for four non-null, rule-based indicators that ignore rule chain short-circuits."""
    frequency, currency, country = rules.build_rule_conditions(
        policy, rules.FREQUENCY, rules.CURRENCY, rules.COUNTRY_RISK
    )
    return {
        "new_busy": frequency,
        "unapproved_currency": currency,
        "risky_country": country,
        "night": f"coalesce({rules.is_night_hour(policy)}, false)",
    }


def build_fraud_features(
    transactions: DataFrame,
    policy: Policy = SHIPPED,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return each row's risk indicators, their count, hour, log amount, recent activity and label.

    ``prior_tx_24h`` counts the account's strictly earlier rows within a 24-hour lookback window.
    """
    indicators = build_risk_indicators(policy)
    typed_exprs = {
        field: typed(field) for field in ("timestamp", "amount", "is_flagged")
    }
    df = with_typed_values(transactions).select(
        *order, "account_id", *named(**typed_exprs, **indicators)
    )
    activity_df = with_recent_count(
        df, "prior_tx_24h", ONE_DAY, order, same_instant=False
    )
    derived_columns = named(
        signal_count=" + ".join(f"int({name})" for name in indicators),
        hour_utc=clock.utc_hour("timestamp"),
        log_amount=f"IF({money.finite_positive_or_zero('amount')} > 0, log1p(amount), NULL)",
    )
    return activity_df.select(
        *order, *indicators, *derived_columns, "prior_tx_24h", "is_flagged"
    )
