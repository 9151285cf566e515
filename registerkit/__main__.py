"""Entry point for ``python -m registerkit`` and ``spark-submit``."""

import sys

from registerkit.cli import main

sys.exit(main())
