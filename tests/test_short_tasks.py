"""Tests for per-task overhead in tree training, which runs many short tasks."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

WORKER_SCRIPT = """
import gc
from couponcast.shipping import settle_worker

imported = len(gc.get_objects())
settle_worker()
assert len(gc.get_objects()) < imported / 100
later = [[] for _ in range(1000)]
settle_worker()
assert len(gc.get_objects()) >= len(later)
"""


def test_gc_tracks_only_objects_created_after_worker_setup():
    subprocess.run(
        [sys.executable, "-c", WORKER_SCRIPT],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=120,
    )
