import sys

from callwatch.cli import main

sys.exit(main())
