"""Entry point for running a job with `python -m bellgap` or `spark-submit`."""

import sys

from bellgap.cli import main

sys.exit(main())
