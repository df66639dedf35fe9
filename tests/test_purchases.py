from decimal import Decimal

from loomkit.plans import purchases

SCHEMA = "customer_id bigint, amount decimal(10,2)"


def _purchases(spark):
    return spark.createDataFrame(
        [
            (1, Decimal("10.10")),
            (1, Decimal("20.20")),
            (2, Decimal("5.00")),
            (3, None),
            (4, Decimal("-3.50")),
            (4, Decimal("0.00")),
            (5, Decimal("0.10")),
            (5, Decimal("0.20")),
            (5, Decimal("0.20")),
        ],
        SCHEMA,
    )


def test_customer_spend_ascending_as_double(spark):
    got = [tuple(r) for r in purchases.customer_spend(_purchases(spark)).collect()]
    assert got == [(3, None), (4, -3.5), (5, 0.5), (2, 5.0), (1, 30.3)]


def test_customer_spend_exact_cents(spark):
    df = purchases.customer_spend_exact(_purchases(spark))
    assert df.schema["total_spent"].dataType.simpleString() == "decimal(20,2)"
    got = {r.customer_id: r.total_spent for r in df.collect()}
    assert got[5] == Decimal("0.50") and got[1] == Decimal("30.30") and got[3] is None
