from skyledger.llm.__main__ import main
from tests.llm.corpus import make_documents


def test_cli_runs_job_by_name_and_writes_output(spark, tmp_path):
    make_documents(spark, ["Released under the MIT License."]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["license_labels", str(tmp_path), "--output", str(tmp_path / "labels")], spark)
    assert [
        row.labels for row in spark.read.parquet(str(tmp_path / "labels")).collect()
    ] == ["mit"]
