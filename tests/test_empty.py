"""Every planning step accepts tables without rows and returns an empty result with its columns."""

from erp_rows import make_erp

from mfgplan.plans import allocation, demand, planning


def test_planning_steps_on_empty_tables(spark):
    erp = make_erp(spark)
    plan = allocation.plan_supply(erp)
    frames = {
        "shortages": planning.material_shortages(erp),
        "summary": planning.open_demand_summary(erp),
        "history": planning.demand_history(erp),
        "moving": planning.remaining_moving_avg(erp, 7),
        "allocations": plan.allocations,
        "to_order": allocation.components_to_order(plan),
        "targets": allocation.purchase_targets(plan),
        "orders": allocation.propose_purchase_orders(allocation.components_to_order(plan), erp.offers),
        "coverage": allocation.supply_coverage_summary(plan),
        "trend": demand.demand_trend(erp),
    }
    for name, df in frames.items():
        assert df.count() == 0, name
        assert df.columns, name
