"""CLI entry point for ``python -m caretally`` and ``spark-submit``."""

import sys

from caretally.cli import main

sys.exit(main())
