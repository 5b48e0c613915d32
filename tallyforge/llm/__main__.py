"""Command-line entry point: ``python -m tallyforge.llm JOB ...``."""

from tallyforge.cli import main
from tallyforge.llm import queries

main(jobs={name: getattr(queries, name) for name in queries.__all__})
