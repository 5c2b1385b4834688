"""`python -m tidemark` runs the scheduled refresh (see `tidemark.cli`)."""

import sys

from tidemark.cli import main

sys.exit(main())
