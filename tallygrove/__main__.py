import sys

from tallygrove.cli import main

sys.exit(main())
