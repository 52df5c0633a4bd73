import sys

from nightwatt.cli import main

sys.exit(main())
