import pytest

from tripwire.plans import payments as P
from tripwire.plans import payments_sql as S
from tests.oracle import assert_same, duck

CASES = [
    ("payments_clean", S.CLEAN_PAYMENTS_SQL, ["txid"]),
    ("card_history_features", S.CARD_HISTORY_SQL, ["txid"]),
    ("merchant_history_features", S.MERCHANT_HISTORY_SQL, ["txid"]),
    ("payment_day_key", S.PAYMENT_DAY_KEY_SQL, ["txid"]),
    ("payment_category_codes", S.CATEGORY_CODES_SQL, ["column_name", "value"]),
    ("rare_value_collapse", S.RARE_VALUE_COLLAPSE_SQL, ["txid"]),
    ("class_balance", S.CLASS_BALANCE_SQL, ["label"]),
    ("payment_class_shares", S.CLASS_SHARES_SQL, ["feature", "value", "label"]),
    ("payment_box_stats", S.BOX_STATS_SQL, ["label", "accountcode"]),
    ("stratified_folds", S.STRATIFIED_FOLDS_SQL, ["txid"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql, key):
    root = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, root), duck(root, sql), key)


@pytest.mark.parametrize("history", [P.card_history, P.merchant_history])
def test_running_totals_are_never_broadcast(spark, sf001, history):
    # There are up to ten times as many as payments, however small the file is.
    plan = history(P.clean_payments(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
