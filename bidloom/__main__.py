"""CLI entry point for `python -m bidloom`."""

from bidloom.cli import main

main()
