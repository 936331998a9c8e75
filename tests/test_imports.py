"""Every module imports without a running Spark session."""

from __future__ import annotations

import os
import pkgutil
import subprocess
import sys

import oddsflow

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(oddsflow.__path__, "oddsflow.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    result = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert result.returncode == 0, result.stderr
    assert len(names) > 20
