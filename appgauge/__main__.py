import sys

from appgauge.cli import main

sys.exit(main())
