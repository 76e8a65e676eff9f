import sys

from shelftide.cli import main

sys.exit(main())
