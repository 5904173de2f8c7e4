"""Test the corpus query CLI."""

from tallygrove.llm.__main__ import main
from tallygrove.llm.queries_sql import URL_VERDICTS
from tests.support import assert_same_rows


def test_cli_runs_query_and_writes_output(spark, small, tmp_path):
    main(["url_verdicts", small.data_dir, str(tmp_path / "out")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), small.sql(URL_VERDICTS)[1]
    )
