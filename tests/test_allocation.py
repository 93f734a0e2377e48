import random
from decimal import Decimal

from erp_rows import d, job, mtl, offer, shop_case
from pyspark.sql import Window
from pyspark.sql import functions as F

from mfgplan.operators.ranges import fill_in_order
from mfgplan.operators.scan import running_sums, trailing_rows
from mfgplan.plans import allocation


def test_allocation_fills_in_need_order_and_flags_late_supply(spark):
    plan = allocation.plan_supply(shop_case(spark))
    got = sorted((r.JobNum, r.MtlSeq, r.SourceType, r.SourceRef, r.AllocQty, r.Late)
                 for r in plan.allocations.collect())
    assert got == [
        ("J1", 10, "PO", "1-1-1", Decimal("25"), False),
        ("J1", 10, "PO", "1-1-2", Decimal("35"), True),
        ("J1", 10, "STOCK", None, Decimal("30"), False),
        ("J1", 20, "PO", "2-1-1", Decimal("5"), False),
        ("J1", 20, "PO", "2-1-2", Decimal("5"), False),
        ("J1", 20, "STOCK", None, Decimal("10"), False),
        ("J2", 10, "PO", "1-1-2", Decimal("5"), False),
    ]
    to_order = sorted((r.PartNum, r.ShortQty, r.ShortLines, r.FirstNeedDate)
                      for r in allocation.components_to_order(plan).collect())
    assert to_order == [("BOLT-01", Decimal("35"), 1, d("03-20")), ("GEAR-01", Decimal("30"), 1, d("03-05")),
                        ("SEAL-01", Decimal("8"), 1, d("03-10"))]
    late = allocation.late_supply_allocations(plan.allocations).collect()
    assert [(r.JobNum, r.DaysLate) for r in late] == [("J1", 5)]


def test_ongoing_jobs_are_the_third_source(spark):
    erp = shop_case(spark, extra_jobs=[job("J9", part="SEAL-01", prod=3, done=0, due="03-12")])
    plan = allocation.plan_supply(erp)
    seal = [(r.SourceType, r.SourceRef, r.AllocQty, r.Late) for r in plan.allocations.collect()
            if r.PartNum == "SEAL-01"]
    assert seal == [("JOB", "J9", Decimal("3"), True)]
    short = {r.PartNum: r.ShortQty for r in allocation.components_to_order(plan).collect()}
    assert short["SEAL-01"] == Decimal("5")


def test_purchase_targets_and_orders(spark):
    erp = shop_case(spark, extra_lines=[mtl("J2", 20, "PIN-0001", 4, cost=None)])
    plan = allocation.plan_supply(erp)
    targets = allocation.purchase_targets(plan).collect()
    assert [(r.PartNum, r.ShortValue, r.CostMissingLines) for r in targets] == [
        ("BOLT-01", Decimal("35"), 0), ("GEAR-01", Decimal("30"), 0), ("SEAL-01", Decimal("8"), 0),
        ("PIN-0001", Decimal("0"), 1)]
    offers = spark.createDataFrame([
        offer("BOLT-01", 20002, 2, 0.10, 10), offer("BOLT-01", 20001, 1, 0.02, 30),
        offer("BOLT-01", 20003, 1, 0.02, 30), offer("GEAR-01", 20004, 3, None, 5)],
        "PartNum string, VendorNum bigint, UnitCost decimal(18,4), RejectRate double, LeadDays int")
    drafts = {r.PartNum: r for r in allocation.propose_purchase_orders(allocation.components_to_order(plan),
                                                                       offers).collect()}
    # Both cheap offers score 0.5 (best reject rate, worst lead time) against 0.5 for the dear one;
    # the tie goes to the lowest cost, then the lowest vendor number.
    assert drafts["BOLT-01"].VendorNum == 20001
    assert drafts["BOLT-01"].OrderValue == Decimal("35.00000000")
    assert drafts["GEAR-01"].VendorNum is None and drafts["GEAR-01"].OrderValue is None


def sequential_fill(demand, supply):
    """Brute force: walk each key's demand in order and take from supply in order."""
    out = {}
    for key in {k for k, *_ in demand}:
        need = [[i, q] for k, i, q in sorted(x for x in demand if x[0] == key)]
        have = [[j, q] for k, j, q in sorted(x for x in supply if x[0] == key)]
        s = 0
        for item in need:
            while item[1] > 0 and s < len(have):
                take = min(item[1], have[s][1])
                if take > 0:
                    out[(key, item[0], have[s][0])] = out.get((key, item[0], have[s][0]), 0) + take
                item[1] -= take
                have[s][1] -= take
                if have[s][1] == 0:
                    s += 1
    return out


def test_fill_in_order_matches_sequential_fill_with_a_hot_key(spark):
    rng = random.Random(7)
    keys = ["HOT"] * 6 + ["A", "B", "C"]
    demand = [(rng.choice(keys), i, rng.randint(1, 9)) for i in range(300)]
    supply = [(rng.choice(keys), j, rng.randint(1, 12)) for j in range(120)]
    d_df = spark.createDataFrame(demand, "k string, i int, need int")
    s_df = spark.createDataFrame(supply, "k string, j int, qty int")
    allocated, _, _ = fill_in_order(d_df, s_df, ["k"], [F.col("i")], [F.col("j")], "need", "qty")
    got = {(r.k, r.i, r.j): r.AllocQty for r in allocated.collect()}
    assert got == sequential_fill(demand, supply)
    for key in set(keys):
        total = sum(v for (k, _, _), v in got.items() if k == key)
        assert total == min(sum(q for k, _, q in demand if k == key), sum(q for k, _, q in supply if k == key))


def test_running_sums_equal_a_plain_window_whatever_the_skew(spark):
    rng = random.Random(3)
    data = [("HOT" if rng.random() < 0.5 else rng.choice(["x", "y", None]), i, rng.randint(-5, 20))
            for i in range(2000)]
    df = spark.createDataFrame(data, "k string, o int, v int")
    got = running_sums(df, ["k"], [F.col("o")], {"rs": F.col("v")}, partitions=7)
    want = df.withColumn("rs", F.sum("v").over(Window.partitionBy("k").orderBy("o")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    framed = trailing_rows(df, ["k"], [F.col("o")], F.col("v"), 30, "s", "n", partitions=5)
    frame = Window.partitionBy("k").orderBy("o").rowsBetween(-29, 0)
    want = df.withColumn("s", F.sum("v").over(frame)).withColumn("n", F.count(F.lit(1)).over(frame))
    assert framed.exceptAll(want).count() == 0
