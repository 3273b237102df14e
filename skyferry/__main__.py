import sys

from skyferry.cli import main

sys.exit(main())
