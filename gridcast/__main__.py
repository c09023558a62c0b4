import sys

from gridcast.cli import main

sys.exit(main())
