"""CLI entry point for ``python -m ranksieve`` and ``spark-submit``."""

import sys

from ranksieve.cli import main

sys.exit(main())
