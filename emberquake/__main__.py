"""Entry point for ``python -m emberquake``."""

from emberquake.cli import main

main()
