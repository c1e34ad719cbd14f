"""Entry point for ``python -m ridetide`` and for ``spark-submit``."""

import sys

from ridetide.cli import main

if __name__ == "__main__":
    sys.exit(main())
