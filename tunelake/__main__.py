"""Entry point for `python -m tunelake` and `spark-submit`."""

import sys

from tunelake.cli.main import main

sys.exit(main())
