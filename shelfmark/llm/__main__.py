"""Command-line entry point for corpus jobs: ``python -m shelfmark.llm``."""

from shelfmark.cli import discover_jobs, main
from shelfmark.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
