"""CLI entry point script for spark-submit, which cannot run a Python module directly.

spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER submit.py daily --data DATA --out OUT
"""

from cohortmail.cli import main

raise SystemExit(main())
