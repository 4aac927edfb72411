"""Run a corpus operator on the tables of a data folder: ``python -m feedloom.llm --help``."""

import sys

from feedloom.catalog import discover_jobs
from feedloom.cli import main
from feedloom.llm import queries

if __name__ == "__main__":
    sys.exit(main(offered=discover_jobs(queries)))
