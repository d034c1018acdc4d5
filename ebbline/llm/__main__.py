"""Command-line entry point: ``python -m ebbline.llm <job> --data <folder>``."""

from ebbline import cli
from ebbline.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs])
