import os
from pathlib import Path

# Python tasks import the package from this repository; the setting is read when the session starts.
ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])
