"""``python -m stocksight``: see :mod:`stocksight.cli`."""

import sys

from stocksight.cli import main

sys.exit(main())
