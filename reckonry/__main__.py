import sys

from reckonry.cli import main

sys.exit(main())
