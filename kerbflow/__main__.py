"""Entry point for ``python -m kerbflow`` and ``spark-submit``."""

import sys

from kerbflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
