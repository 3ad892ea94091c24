"""Run a job: ``python -m creditloom JOB ...``, or pass this file to ``spark-submit``."""

import sys

from creditloom.cli import main

sys.exit(main())
