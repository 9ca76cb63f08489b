"""Run ``python -m formbook``, or pass this file to ``spark-submit``."""

from formbook.cli import main

raise SystemExit(main())
