import sys

from staffbook.cli import main

sys.exit(main())
