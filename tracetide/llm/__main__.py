"""Run a corpus job on a data folder."""

from tracetide.cli import main
from tracetide.llm import queries
from tracetide.plans import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
