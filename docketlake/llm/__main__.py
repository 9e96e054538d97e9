"""Run a corpus job from the command line."""

from docketlake.cli import get_module_jobs, main
from docketlake.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
