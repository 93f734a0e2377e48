import datetime as dt
import random
from mfgplan.sources import snapshots

RUNS = "Program string, TestArea string, Result string, TestDuration_Minutes double, Year int, Month int, Quarter int"


def planted_runs(spark, n=1500, seed=5):
    """Made-up test runs whose duration depends on program and area, plus noise."""
    rng = random.Random(seed)
    base = {"Alpha": 10.0, "Beta": 40.0, "Gamma": 90.0}
    area = {"RF": 0.0, "Thermal": 30.0}
    rows = []
    for _ in range(n):
        p, a = rng.choice(list(base)), rng.choice(list(area))
        month = rng.randint(1, 12)
        rows.append((p, a, rng.choice(["Pass", "Fail", None]), base[p] + area[a] + rng.gauss(0, 2),
                     rng.choice([2018, 2019]), month, (month - 1) // 3 + 1))
    return spark.createDataFrame(rows, RUNS)


def test_saved_versions_replace_each_other(spark, tmp_path):
    root = str(tmp_path / "versions")
    snapshots.replace_parquet(spark.range(3), root)
    snapshots.replace_parquet(spark.range(5), root)
    assert spark.read.parquet(snapshots.current_file(spark, root)).count() == 5
