"""Entry point for ``python -m sortdesk`` and ``spark-submit``."""

import sys

from sortdesk.cli import main

sys.exit(main())
