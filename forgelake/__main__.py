"""CLI entry point. Run ``python -m forgelake`` or pass this file to ``spark-submit``."""

import sys

from forgelake.cli import main

sys.exit(main())
