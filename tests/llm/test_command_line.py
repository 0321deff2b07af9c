from __future__ import annotations

from pathlib import Path

from kerbstone.llm.__main__ import main
from kerbstone.sources.tables import Outputs
from tests.comparing import read_rows


def test_job_writes_archives_and_result_to_output_dir(spark, small_dir, output_dir):
    main(["archived_pages", "--data", small_dir, "--output", output_dir])
    assert Outputs(spark, output_dir).read("result").count() == len(
        read_rows(small_dir, "pages")
    )
    assert list(Path(output_dir).glob("archives/*/*.warc.gz"))
