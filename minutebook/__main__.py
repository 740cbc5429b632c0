"""Entry point for ``python -m minutebook``."""

from minutebook.cli import main

main()
