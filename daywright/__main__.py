"""CLI entry point for ``python -m daywright``."""

import sys

from daywright.cli import main

if __name__ == "__main__":
    sys.exit(main())
