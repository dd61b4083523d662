"""Products bought together, against a count of all pairs."""

import random
from collections import Counter
from itertools import permutations

import pytest

from pawstar.plans import companions
from pawstar.schema import FACT_COLUMNS, ddl


def _facts(spark, bought):
    rows = [dict(sale_id=n, customer_id=c, product_id=p) for n, (c, p) in enumerate(bought)]
    return spark.createDataFrame([tuple(r.get(c) for c in FACT_COLUMNS) for r in rows], ddl(FACT_COLUMNS))


def _plain(bought):
    baskets = {}
    for customer, product in bought:
        if customer is not None and product is not None:
            baskets.setdefault(customer, set()).add(product)
    buyers = Counter(p for basket in baskets.values() for p in basket)
    common = Counter(pair for basket in baskets.values() for pair in permutations(basket, 2))
    rows = set()
    for product in buyers:
        found = sorted((-n, other) for (one, other), n in common.items() if one == product and n > 1)
        rows |= {(product, other, place, -n, -n / buyers[product]) for place, (n, other) in enumerate(found[:5], 1)}
    return rows


@pytest.mark.parametrize("customers, products, bulk", [(0, 1, 0), (3, 20, 2), (40, 60, 3), (60, 50, 12), (0, 30, 4)])
def test_companions_equal_a_count_of_all_pairs(spark, monkeypatch, customers, products, bulk):
    monkeypatch.setattr(companions, "SLICE", 7)  # so that small baskets are dealt out, too
    pick = random.Random(customers + bulk)
    bought = [(c, pick.randrange(products)) for c in range(customers) for _ in range(pick.randrange(1, 6))]
    bought += [(1000 + b, p) for b in range(bulk) for p in range(products) if pick.random() < 0.7]
    bought += [(None, 1), (1, None), (None, None), *bought[:5]]
    found = companions.products_bought_together(_facts(spark, bought)).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == _plain(bought)
