"""Entry point for ``python -m pitchlake`` and ``spark-submit``."""

import sys

from pitchlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
