"""Runnable jobs: ``job(spark, tables_dir) -> DataFrame``.

:func:`jobs` lists every job by name for the command-line runner.
"""

from __future__ import annotations

import inspect
