import sys

from candlemill.cli import main

sys.exit(main())
