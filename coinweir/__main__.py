"""Entry point for ``python -m coinweir`` and ``spark-submit``."""

import sys

from coinweir.cli import main

if __name__ == "__main__":
    sys.exit(main())
