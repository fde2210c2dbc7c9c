"""Command line: ``python -m marketloom.llm JOB --data-dir DIR [options]``."""

from marketloom.cli import main
from marketloom.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
