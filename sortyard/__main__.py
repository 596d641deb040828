"""CLI entry point for ``python -m sortyard`` and ``spark-submit sortyard/__main__.py``."""

import sys

from sortyard.cli import main

if __name__ == "__main__":
    sys.exit(main())
