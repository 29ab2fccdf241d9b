"""Run one corpus job from the command line."""

from gleanmill.cli import main
from gleanmill.llm.jobs import CORPUS_JOBS

if __name__ == "__main__":
    main(jobs=CORPUS_JOBS)
