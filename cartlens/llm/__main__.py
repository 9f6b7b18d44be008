"""Command-line interface for the corpus jobs: ``python -m cartlens.llm``."""

import argparse
from collections.abc import Sequence

from cartlens.cli import add_job_commands
from cartlens.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """List the corpus jobs or run one."""
    parser = argparse.ArgumentParser(
        "cartlens.llm", description="Audits of a text corpus."
    )
    add_job_commands(parser, {job.__name__: job for job in JOBS})
    arguments = parser.parse_args(argv)
    arguments.command(arguments)


if __name__ == "__main__":
    main()
