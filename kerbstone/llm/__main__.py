"""Command-line interface for the corpus jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from kerbstone.cli import discover_jobs
from kerbstone.llm import queries
from kerbstone.session import build_session
from kerbstone.sources.tables import Outputs


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs(queries)
    parser = argparse.ArgumentParser(prog="kerbstone.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", default=".", help="folder of the input tables")
    parser.add_argument("--output", required=True, help="folder for the results")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    options = parser.parse_args(argv)

    job = jobs[options.job]
    outputs = Outputs(build_session(options.master), options.output)
    job_kwargs = (
        {"output_dir": outputs.folder}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    outputs.write("result", job(outputs.spark, options.data, **job_kwargs)).show(
        truncate=40
    )
    print(f"Stored in {outputs.folder}")


if __name__ == "__main__":
    main()
