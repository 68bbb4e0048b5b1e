"""Command-line entry point for the corpus jobs: ``python -m cellweek.llm JOB DATA_DIR [--out DIR] ...``."""

from cellweek.__main__ import main
from cellweek.jobs import discover_jobs
from cellweek.llm import jobs as corpus_jobs

if __name__ == "__main__":
    main(catalogue=discover_jobs([corpus_jobs]))
