"""Stages that several jobs of a session ask for at once."""

import time
from concurrent.futures import ThreadPoolExecutor

from flowguard.plans import harmonize
from flowguard.stages import cached_stage


def test_a_stage_is_built_once(spark, tmp_path):
    built = []

    def build():
        built.append(1)
        time.sleep(1)
        return spark.range(10)

    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(lambda _: cached_stage(spark, "asked_at_once", str(tmp_path), build).count(), range(4)))
    assert found == [10] * 4 and len(built) == 1


def test_unsw_flows_are_mapped_once(spark, monkeypatch, tiny_dir, tmp_path):
    """Bounds and the scaled table share the table before scaling."""
    spark.read.parquet(f"{tiny_dir}/unsw_records.parquet").limit(200).write.parquet(str(tmp_path / "unsw_records.parquet"))
    mapped, build = [], harmonize.harmonized_unsw_unscaled
    monkeypatch.setattr(harmonize, "harmonized_unsw_unscaled", lambda *a: mapped.append(1) or build(*a))
    flows = harmonize.harmonize_unsw_flows(spark, str(tmp_path))
    first = flows.where("split = 'T0'").agg({"f_src_bytes": "min"}).first()[0]
    assert first == 0 and len(mapped) == 1
