"""Command-line entry point: ``python -m platewear.llm JOB FOLDER [options]``."""

from platewear.cli import get_module_jobs, main
from platewear.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
