"""CLI entry point. Run `python -m eventlake`, or pass this file to `spark-submit`."""

import sys

from eventlake.cli import main

sys.exit(main())
