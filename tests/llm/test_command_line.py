from moodmill.llm.__main__ import main


def test_cli_writes_job_output(spark, sample, sample_rows, tmp_path):
    main(["secret_findings", "--data", sample.folder, "--out", str(tmp_path / "found")])
    assert spark.read.parquet(str(tmp_path / "found")).count() == len(
        sample_rows("documents")
    )
