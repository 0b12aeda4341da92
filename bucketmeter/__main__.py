"""Entry point for ``python -m bucketmeter`` and ``spark-submit``."""

import logging
import sys

from bucketmeter.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    sys.exit(main())
