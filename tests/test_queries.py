"""Every job with reference SQL, on the copy of the tables with NULLs, repeats and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from starmart.plans import cube, publish, quality
from starmart.sources.snapshots import snapshot_path


def test_validation_routes_every_row_once(spark, odd_dir, tmp_path):
    out = str(tmp_path / "validated")
    quality.validate_accidents(spark, odd_dir, output_dir=out)
    clean = spark.read.parquet(f"{out}/clean")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    total = spark.read.parquet(f"{odd_dir}/accidents.parquet").count()
    assert clean.count() + quarantine.count() == total
    assert "reasons" not in clean.columns and quarantine.where("size(reasons) = 0").count() == 0


def test_export_rerun_replaces_the_whole_export(spark, odd_dir, tmp_path):
    out = str(tmp_path / "export")
    first = sorted(map(tuple, publish.export_accidents_by_year(spark, odd_dir, out).collect()), key=repr)
    second = sorted(map(tuple, publish.export_accidents_by_year(spark, odd_dir, out).collect()), key=repr)
    assert first == second
    # The export folder itself can't be misread as both exports together.
    with pytest.raises(AnalysisException):
        spark.read.parquet(out)
    assert spark.read.parquet(snapshot_path(spark, out)).count() == sum(n for _, n in first)
