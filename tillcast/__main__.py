"""``python -m tillcast``: see ``tillcast.cli``."""

import sys

from tillcast.cli import main

sys.exit(main())
