"""Fraud rings against a search card by card."""

from collections import defaultdict

import pytest

from tests.oracle import duck
from tripwire.plans import rings as R
from tripwire.plans.payments_sql import CLEAN_PAYMENTS_SQL


def _rings(payments):
    """Card -> smallest card reachable, by walking from card to address to card."""
    at, of = defaultdict(set), defaultdict(set)
    for card, mail, ip in payments:
        for address in (("mail", mail), ("ip", ip)):
            at[address].add(card)
            of[card].add(address)
    ring = {}
    for card in sorted(of):
        waiting = [] if card in ring else [card]
        while waiting:
            c = waiting.pop()
            if c not in ring:
                ring[c] = card
                for address in of[c]:
                    waiting += at.pop(address, ())
    return ring


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rings_match_a_walk(spark, request, which):
    root = request.getfixturevalue(which)
    clean = duck(root, CLEAN_PAYMENTS_SQL)
    clean["ring_id"] = clean["card_id"].map(_rings(clean[["card_id", "mail_id", "ip_id"]].itertuples(index=False)))
    clean["loss"] = clean["amount_eur"] * clean["label"]
    want = clean.groupby("ring_id").agg(cards=("card_id", "nunique"), payments=("txid", "size"), bad=("label", "sum"),
                                        loss=("loss", "sum"))
    got = R.fraud_rings(spark, root).toPandas()
    assert dict(zip(got["card_id"], got["ring_id"])) == dict(zip(clean["card_id"], clean["ring_id"])) and got["card_id"].is_unique
    for row in got.itertuples():
        ring = want.loc[row.ring_id]
        assert (row.ring_cards, row.ring_payments, row.ring_chargebacks) == (ring.cards, ring.payments, ring.bad)
        assert abs(row.ring_loss - ring.loss) < 1e-6 * max(1, ring.loss)


def test_chains_join_and_kinds_stay_apart(spark):
    # Made-up payments: 4 and 2 share mail 7, 2 and 5 share ip 9; mail 8 and ip 8 are different things.
    rows = [(4, 7, 1, 0, 1.0), (2, 7, 9, 1, 5.0), (5, 3, 9, 0, 1.0), (6, 8, 2, 0, 1.0), (7, 6, 8, 1, 2.0),
            (8, None, None, 0, 1.0), (9, None, None, 0, 1.0), (None, 7, 2, 1, 9.0)]
    payments = spark.createDataFrame(rows, "card_id long, mail_id long, ip_id long, label int, amount_eur double")
    got = {r["card_id"]: tuple(r)[1:] for r in R.ring_totals(spark, payments).collect()}
    assert got == {4: (2, 3, 3, 1, 5.0), 2: (2, 3, 3, 1, 5.0), 5: (2, 3, 3, 1, 5.0), 6: (6, 1, 1, 0, 0.0),
                   7: (7, 1, 1, 1, 2.0), 8: (8, 1, 1, 0, 0.0), 9: (9, 1, 1, 0, 0.0)}
    assert R.ring_totals(spark, payments.limit(0)).isEmpty()
