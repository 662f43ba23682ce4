"""Similar names, near deliveries and demand levels against plain searches, on rows made up here."""

from __future__ import annotations

import itertools
import math
import random

from stocksight import jobs
from stocksight.plans import matching
from stocksight.plans.inventory import demand_levels
from tests.tables import D, tables, ts


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def made_up_names() -> list[str]:
    rnd = random.Random(3)
    names = ["", "a", "b", "ab", "xyz", "محل", "محلات", "سوق"]
    for size in (1, 3, 5, 12, 30, 31, 32, 33, 34, 35, 36, 60, 200):
        for _ in range(4):
            name = "shop " * (size > 9) + "".join(rnd.choices("abخ", k=size))
            names.append(name)
            for _ in range(3):
                changed = list(name)
                for _ in range(rnd.randint(1, 3)):
                    at = rnd.randrange(len(changed) + 1)
                    changed[at:at + rnd.randint(0, 1)] = rnd.choice(("", "c", "ق"))
                names.append("".join(changed))
    return names


def test_no_similar_name_is_missed(spark):
    names = made_up_names()
    owners = [dict(AccountID=i, CustomerID=i // 2) for i in range(len(names))]
    texts = [dict(LabelKind="Account", LabelID=i, LanguageID=2, Description=f" {n.upper()} \t")
             for i, n in enumerate(names)]
    customers: dict[str, set] = {}
    for i, name in enumerate(names):
        if name := name.upper().lower().strip():
            customers.setdefault(name, set()).add(i // 2)
    expected = {(n, n, 0, len(c), len(c)) for n, c in customers.items() if len(c) > 1}
    for a, b in itertools.combinations(sorted(customers), 2):
        if abs(len(a) - len(b)) <= 2 and (apart := edits(a, b)) <= 2:
            expected.add((a, b, apart, len(customers[a]), len(customers[b])))
    found = matching.similar_customer_names(tables(spark, account_owner=owners, language_text=texts)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_remainders_of_names_are_not_broadcast(spark):
    owners = [dict(AccountID=i, CustomerID=i) for i in range(3)]
    texts = [dict(LabelKind="Account", LabelID=i, LanguageID=2, Description=f"shop {i}") for i in range(3)]
    found = matching.similar_customer_names(tables(spark, account_owner=owners, language_text=texts))
    assert found.count() == 3
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_deliveries_far_apart_and_at_one_place(spark):
    day, other = ts("2024-05-01 08:00:00"), ts("2024-05-02 08:00:00")
    places = [(1, 0, 179.9999), (2, 0, -179.9999), (3, 89.9, 10), (4, -60, 30), (5, -60, 30), (6, -60, 30),
              (7, -60, 30), (8, -60, 30.0001), (9, 0, 5)]
    orders = [dict(OrderID=i, DesiredDeliveryDate=day, GPSLatitude=D(a), GPSlongitude=D(str(b))) for i, a, b in places]
    orders += [dict(OrderID=20, DesiredDeliveryDate=other, GPSLatitude=D(1), GPSlongitude=D(1)),
               dict(OrderID=21, DesiredDeliveryDate=other, GPSLatitude=D(0), GPSlongitude=D(0))]

    def metres(a, b):
        (_, p, x), (_, q, y) = ((i, math.radians(u), math.radians(v)) for i, u, v in (a, b))
        h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2
        return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))))

    expected = {(a[0], rank, m, i) for a in places for rank, (m, i) in enumerate(
        sorted((metres(a, b), b[0]) for b in places if b != a)[:3], 1)}
    found = matching.nearest_deliveries(tables(spark, sales_order=orders)).collect()
    assert {(r.OrderID, r.Rank, r.Metres, r.NeighbourID) for r in found} == expected and len(found) == len(expected)


def test_deliveries_are_searched_in_blocks(spark, monkeypatch):
    stored, store = [], matching.stored_once
    monkeypatch.setattr(matching, "stored_once", lambda df, label: (stored.append(df), store(df, label))[1])
    monkeypatch.setattr(matching, "BLOCK_ORDERS", 8, raising=False)
    rnd = random.Random(5)
    days = [ts("2024-05-01 08:00:00"), ts("2024-05-02 08:00:00")]
    # Towns of very different density, with some orders at one place.
    orders = [dict(OrderID=i, DesiredDeliveryDate=days[i % 7 == 0],
                   GPSLatitude=D(str(30 + town + rnd.randint(0, 9) * size)),
                   GPSlongitude=D(str(31 - town + rnd.randint(0, 9) * size)))
              for i in range(150) for town, size in [rnd.choice([(0, 0.00001), (0.5, 0.001), (2, 0.1)])]]

    def metres(a, b):
        p, q, x, y = (math.radians(o[c]) for c in ("GPSLatitude", "GPSlongitude") for o in (a, b))
        h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2
        return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))))

    expected = {(a["OrderID"], rank, *near) for a in orders for rank, near in enumerate(sorted(
        (metres(a, b), b["OrderID"]) for b in orders
        if b is not a and a["DesiredDeliveryDate"] == b["DesiredDeliveryDate"])[:3], 1)}
    found = matching.nearest_deliveries(tables(spark, sales_order=orders)).collect()
    assert {(r.OrderID, r.Rank, r.Metres, r.NeighbourID) for r in found} == expected and len(found) == len(expected)
    # No pass copies every place to all the cubes around it.
    assert not any("Generate explode" in df._jdf.queryExecution().toString() for df in stored)


def plain_levels(values):
    """The best way to cut ``values``, of all ways."""
    n = len(values)
    steps = [(a - b) ** 2 for a, b in zip(values, values[1:], strict=False)]
    penalty = 3 * math.log(n) * sum(steps) / len(steps) / 2 if steps else 0

    def cost(cuts):
        parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n), strict=True)]
        apart = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts)
        return round(apart + penalty * len(parts), 6), len(parts), cuts
    return min(cost(c) for k in range(n) for c in itertools.combinations(range(1, n), k))[2]


def test_levels_are_the_best_cut():
    rnd = random.Random(8)
    for _ in range(60):
        values = [float(rnd.choice((0, 1, 1, 2, 30)) + 20 * (i > 4)) for i in range(rnd.randint(1, 9))]
        levels = demand_levels(values)
        assert tuple(first for first, _, _ in levels[1:]) == plain_levels(values)
        assert demand_levels([v * 7 for v in values])[-1][:2] == levels[-1][:2]
    assert demand_levels([3.3] * 40) == [(0, 39, 3.3)]
    assert [level[:2] for level in demand_levels([10.0, 11, 10, 9, 10, 11] * 3 + [50.0, 51, 49, 50] * 3)] == [
        (0, 17), (18, 29)]


def test_levels_cover_every_item(spark, odd):
    rows = jobs.item_demand_levels(spark, odd).orderBy("ItemID", "FromMonth").collect()
    forecast = {r.ItemID for r in jobs.item_demand_forecast(spark, odd).collect()}
    assert {r.ItemID for r in rows} == forecast
    month = lambda text: 12 * int(text[:4]) + int(text[5:])
    for a, b in itertools.pairwise(rows):
        assert a.ItemID != b.ItemID or month(a.ToMonth) + 1 == month(b.FromMonth)
