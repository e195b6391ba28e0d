import sys

from kerbstone.cli import main

sys.exit(main())
