"""Property tests: allocation equals the sequential fill, and results do not depend on partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from erp_rows import job, mtl, shop_case
from mfgplan.operators.ranges import fill_in_order
from mfgplan.plans import allocation, planning
from test_allocation import sequential_fill

KEYS = st.sampled_from(["HOT", "HOT", "HOT", "A", "B"])
demand_rows = st.lists(st.tuples(KEYS, st.integers(1, 20)), min_size=1, max_size=40)
supply_rows = st.lists(st.tuples(KEYS, st.integers(1, 30)), min_size=0, max_size=25)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(demand=demand_rows, supply=supply_rows, slices=st.integers(1, 6))
def test_fill_in_order_equals_the_sequential_fill(spark, demand, supply, slices):
    spark.conf.set("spark.sql.shuffle.partitions", str(slices))
    try:
        d = [(k, i, q) for i, (k, q) in enumerate(demand)]
        s = [(k, j, q) for j, (k, q) in enumerate(supply)]
        d_df = spark.createDataFrame(d, "k string, i int, need int")
        s_df = spark.createDataFrame(s, "k string, j int, qty int")
        allocated, _, _ = fill_in_order(d_df, s_df, ["k"], [F.col("i")], [F.col("j")], "need", "qty")
        got = {(r.k, r.i, r.j): r.AllocQty for r in allocated.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert got == sequential_fill(d, s)


def test_planning_results_do_not_depend_on_partition_counts(spark):
    extra = [job(f"X{i}", prod=3 + i, due=f"03-{1 + i % 28:02d}") for i in range(12)]
    lines = [mtl(f"X{i}", 10 * (1 + k), "BOLT-01" if k % 2 else f"PART-{k}", 2 + i + k) for i in range(12)
             for k in range(3)]
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            erp = shop_case(spark, extra_jobs=extra, extra_lines=lines)
            plan = allocation.plan_supply(erp)
            results.append([sorted(map(tuple, df.collect())) for df in (
                planning.material_shortages(erp), planning.open_demand_summary(erp),
                planning.remaining_moving_sum(erp, 30), plan.allocations, allocation.components_to_order(plan))])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]
