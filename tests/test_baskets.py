"""Product affinity forms few pairs, also in an order with very many products."""

from collections import Counter
from itertools import combinations

from tillhouse import schemas
from tillhouse.operators import baskets


def test_a_huge_order_pairs_few_products(spark, monkeypatch):
    # Made-up sales: one order of 3000 products, and small ones that repeat a few pairs.
    sales = [(0, p) for p in range(3000)] + [(o, p) for o in range(1, 40) for p in (1, 2, 3 + o % 3, 5000 + o)]
    sales += [(41, 7), (41, 7), (41, 8)]
    fact = spark.createDataFrame([(o, p, i, 1, o, 1, 1, None) for i, (o, p) in enumerate(sales)], schemas.FACT_SALES)
    names = {p: f"name {p % 2900}" for _, p in sales}
    products = spark.createDataFrame([(p, n, None) for p, n in names.items()], schemas.DIM_PRODUCT)

    by_order: dict[int, list[int]] = {}
    for order, product in sales:
        by_order.setdefault(order, []).append(product)
    counts = Counter((names[min(a, b)], names[max(a, b)]) for products_ in by_order.values()
                     for a, b in combinations(products_, 2) if a != b)
    expected = sorted(((a, b, n) for (a, b), n in counts.items()), key=lambda r: (-r[2], r[0], r[1]))[:5]

    paired = []
    plain = baskets._top_name_pairs
    monkeypatch.setattr(baskets, "_top_name_pairs", lambda rows, some, k: paired.append(some.count()) or plain(rows, some, k))
    assert [tuple(r) for r in baskets.product_affinity(fact, products).collect()] == expected
    assert max(paired) <= 100
