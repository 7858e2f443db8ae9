import sys

from sensorloom.cli import main

sys.exit(main())
