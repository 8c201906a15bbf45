"""The command line lists jobs and runs one."""

from tillstar.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == job_names()
    assert "region_category_revenue" in printed and "full_refresh" in printed


def test_job_writes_its_result(spark, small_dir, scratch):
    assert main(["job", "basket_size_distribution", small_dir, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
