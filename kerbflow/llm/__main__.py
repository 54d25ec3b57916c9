"""``python -m kerbflow.llm``; this file can also be given to ``spark-submit``."""

import sys

from kerbflow.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
