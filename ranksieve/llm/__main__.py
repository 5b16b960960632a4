"""Entry point for running corpus queries with ``python -m ranksieve.llm`` or ``spark-submit``."""

import sys

from ranksieve.llm.cli import main

sys.exit(main())
